"""Row counts for combined conditions, from stored id bitmaps alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.layout import id_bitmap_keys
from fleetlens.session import new_work_dir, read_table

CONDITION = ["position", "column_name", "value"]


def write_bitmaps(df: DataFrame, columns: Sequence[str], id_col: str, path: str) -> DataFrame:
    """Store one bitmap of ids per column, value and range of ids; ``position`` is the column's place in ``columns``.

    All columns are taken from one scan. NULL values have no bitmap.
    """
    bucket, bit = id_bitmap_keys(id_col)
    conditions = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    rows = df.where(F.col(id_col).isNotNull()).select(bucket.alias("bucket"), bit.alias("_bit"), F.inline(conditions)).where(F.col("value").isNotNull())
    rows.groupBy(*CONDITION, "bucket").agg(F.bitmap_construct_agg("_bit").alias("bitmap")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def combined_counts(bitmaps: DataFrame) -> DataFrame:
    """Counts of ids that meet both, at least one, or only the first of two conditions on different columns.

    Bitmaps of the same range of ids meet in one task, where they are combined
    and counted, so only counts travel further.
    """
    totals = bitmaps.groupBy(*CONDITION).agg(F.sum(F.bitmap_count("bitmap")).alias("ids"))
    last = bitmaps.agg(F.max("position")).first()[0] or 0

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed({"column_name": f"column_{name}", "value": f"value_{name}", "ids": f"ids_{name}", "bitmap": f"bitmap_{name}"})

    def with_later(df: DataFrame) -> DataFrame:
        """Repeat each condition for every later column, to join on that column's position."""
        return df.where(F.col("position") < last).withColumn("position", F.explode(F.sequence(F.col("position") + 1, F.lit(last))))

    pair = ["column_a", "value_a", "column_b", "value_b"]
    shared = (
        side(with_later(bitmaps), "a").join(side(bitmaps, "b"), ["bucket", "position"])
        .select("bucket", *pair, F.explode(F.array("bitmap_a", "bitmap_b")).alias("bitmap"))
        .groupBy("bucket", *pair).agg(F.bitmap_count(F.bitmap_and_agg("bitmap")).alias("ids"))
        .groupBy(*pair).agg(F.sum("ids").alias("both_count"))
    )
    counted = side(with_later(totals), "a").join(side(totals, "b"), "position").join(shared, pair, "left")
    both = F.coalesce("both_count", F.lit(0))
    return counted.select(
        *pair, both.alias("both_count"), (F.col("ids_a") + F.col("ids_b") - both).alias("either_count"), (F.col("ids_a") - both).alias("only_a_count")
    )


def run_bitmap_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of employees for all pairs of conditions on status, job title and department."""
    path = f"{new_work_dir(spark, 'bitmap_filter_counts')}/bitmaps"
    return combined_counts(write_bitmaps(read_table(spark, data_dir, "employees"), ["status", "job_title", "department_id"], "employee_id", path))


BITMAP_FILTER_COUNTS_SQL = """
WITH c AS (SELECT employee_id AS e, unnest([{'p': 0, 'c': 'status', 'v': status}, {'p': 1, 'c': 'job_title', 'v': job_title},
                                            {'p': 2, 'c': 'department_id', 'v': CAST(department_id AS VARCHAR)}], recursive := true) FROM employees),
t AS (SELECT p, c, v, count(*) AS n FROM c WHERE v IS NOT NULL GROUP BY ALL),
b AS (SELECT a.c AS ca, a.v AS va, b.c AS cb, b.v AS vb, count(*) AS n FROM c a JOIN c b ON a.e = b.e AND a.p < b.p GROUP BY ALL)
SELECT a.c AS column_a, a.v AS value_a, b.c AS column_b, b.v AS value_b, coalesce(x.n, 0) AS both_count,
       a.n + b.n - coalesce(x.n, 0) AS either_count, a.n - coalesce(x.n, 0) AS only_a_count
FROM t a JOIN t b ON a.p < b.p LEFT JOIN b x ON x.ca = a.c AND x.va = a.v AND x.cb = b.c AND x.vb = b.v
"""

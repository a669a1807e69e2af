"""Column statistics jobs: profiles, histograms and stale-profile refresh.

A profile is one aggregate pass over the table (partial aggregation per
task), reshaped into one row per column. Histograms rank values with a
distributed prefix sum: the value-frequency table is range-partitioned, each
partition sums its own rows, and the per-partition totals (one row per
partition) give every partition its offset. No step gathers a whole column in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, MapType, StringType, StructType

from fleetlens.functions.exprs import DEC0, idiv
from fleetlens.session import new_work_dir, read_table

PROFILE_COLUMNS = ["column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "avg_length"]


def _profile(df: DataFrame, cols: Sequence[str], distinct=None) -> DataFrame:
    """One aggregate pass for rows, NULLs, min, max and text length of every
    column, reshaped into one row per column. ``distinct(col)`` adds an
    inline distinct-count aggregate (sketches); without it distinct_count is
    NULL, to be filled from ``_distinct_counts``."""
    schema = df.schema
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"_nn{i}"),
            (distinct(col) if distinct else F.lit(None)).cast("long").alias(f"_d{i}"),
            F.min(col).cast("string").alias(f"_mn{i}"),
            F.max(col).cast("string").alias(f"_mx{i}"),
        ]
        if isinstance(schema[c].dataType, StringType):
            aggs.append(F.sum(F.length(col).cast("long")).alias(f"_len{i}"))
    one = df.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        if isinstance(schema[c].dataType, StringType):
            avg_len = F.when(F.col(f"_nn{i}") > 0, F.col(f"_len{i}").cast("double") / F.col(f"_nn{i}"))
        else:
            avg_len = F.lit(None).cast("double")
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                F.col(f"_d{i}").alias("distinct_count"),
                F.col(f"_mn{i}").alias("min_value"),
                F.col(f"_mx{i}").alias("max_value"),
                avg_len.alias("avg_length"),
            )
        )
    return one.select(F.inline(F.array(*items)))


def _value_key(col, data_type) -> Column:
    """Text that two values share exactly when Spark counts them as one
    distinct value: -0.0 and 0.0 are one, binary is hex-encoded, nested
    values are JSON; every other type has a one-to-one text form."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double")).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(col)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(col)
    return col.cast("string")


def _distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact non-NULL distinct count per column, one row per column.

    One scan turns each row into (column index, value key) pairs; the
    distinct over those pairs is combined on the map side, so only each
    task's distinct pairs are shuffled, and a second tiny aggregate counts
    them per column. Several distinct aggregates in one ``agg`` would
    instead copy every row once per column, with all columns, before the
    shuffle.
    """
    schema = df.schema
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("_i"), _value_key(F.col(f"`{c}`"), schema[c].dataType).alias("_v"))
                for i, c in enumerate(cols)
            ]
        )
    )
    names = F.array(*[F.lit(c) for c in cols])
    return (
        df.select(pairs.alias("_p"))
        .select("_p._i", "_p._v")
        .where(F.col("_v").isNotNull())
        .distinct()
        .groupBy("_i")
        .agg(F.count(F.lit(1)).alias("_exact"))
        .select(F.element_at(names, F.col("_i") + 1).alias("column_name"), "_exact")
    )


def _with_exact(profiled: DataFrame, exact: DataFrame) -> DataFrame:
    return (
        profiled.join(exact, "column_name", "left")
        .withColumn("distinct_count", F.coalesce(F.col("_exact"), F.col("distinct_count")))
        .select(*PROFILE_COLUMNS)
    )


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact per-column statistics: rows, NULLs, distinct values, min, max
    (as text, in the column's own order) and mean text length."""
    cols = list(cols or df.columns)
    return _with_exact(_profile(df, cols), _distinct_counts(df, cols))


def profile_columns_approx(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """The same statistics with HyperLogLog++ distinct counts (relative standard
    deviation ``rsd``), cheap for very large tables.

    Columns whose estimate is below 2000 are recounted exactly, so
    low-cardinality columns are always exact. Only column names come back to
    the driver.
    """
    cols = list(cols or df.columns)
    approx = _profile(df, cols, lambda c: F.approx_count_distinct(c, rsd)).checkpoint()
    small = [r["column_name"] for r in approx.where(F.col("distinct_count") < 2000).select("column_name").collect()]
    if not small:
        return approx
    return _with_exact(approx, _distinct_counts(df, small))


def profile_sql(table: str, schema: StructType, table_column: bool = False) -> str:
    """Reference SQL for ``profile_columns`` over one table."""
    parts = []
    for f in schema.fields:
        c = f'"{f.name}"'
        avg = (
            f"CAST(sum(length({c})) AS DOUBLE) / NULLIF(count({c}), 0)"
            if isinstance(f.dataType, StringType)
            else "CAST(NULL AS DOUBLE)"
        )
        lead = f"'{table}' AS table_name, " if table_column else ""
        parts.append(
            f"SELECT {lead}'{f.name}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value, {avg} AS avg_length FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------- histograms


def _ranked_values(values: DataFrame, partitions: int) -> DataFrame:
    """Distinct values with count, rank and cumulative count, by prefix sums.

    The range-partitioned values are written to the checkpoint folder, so that
    totals and running sums see the same partition borders.
    """
    freq = values.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = freq.repartitionByRange(partitions, "v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_cum", F.sum("cnt").over(local)).withColumn("_rank", F.count(F.lit(1)).over(local))
    totals = ranged.groupBy("_pid").agg(F.sum("cnt").alias("_pc"), F.count(F.lit(1)).alias("_pr"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_pr").over(before), F.lit(0)).alias("_or"),
    )
    return ranged.join(F.broadcast(offsets), "_pid").select(
        "v", "cnt", (F.col("_cum") + F.col("_oc")).alias("cum"), (F.col("_rank") + F.col("_or")).alias("rank")
    )


def column_histogram(df: DataFrame, column: str = "rows_examined", buckets: int = 254, partitions: int = 64) -> DataFrame:
    """Exact histogram: value frequencies when there are at most ``buckets``
    distinct values, else equal-height buckets whose endpoint is the value at
    position ceil(b N / B)."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    ranked = _ranked_values(values, partitions)
    n = ranked.select(F.sum("cnt")).scalar()
    d = ranked.select(F.count(F.lit(1))).scalar()
    freq = ranked.where(d <= buckets).select(
        F.lit("FREQUENCY").alias("histogram_type"), F.col("rank").cast("int").alias("bucket"),
        F.col("v").cast("long").alias("endpoint_value"), F.col("cum").cast("long").alias("cumulative_count"),
    )
    lo = idiv((F.col("cum") - F.col("cnt")).cast(DEC0) * buckets, n.cast(DEC0)).cast("long") + 1
    hi = idiv(F.col("cum").cast(DEC0) * buckets, n.cast(DEC0)).cast("long")
    height = (
        ranked.where(d > buckets)
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            F.lit("HEIGHT BALANCED").alias("histogram_type"),
            F.explode(F.sequence(F.col("_lo").cast("int"), F.col("_hi").cast("int"))).alias("bucket"),
            F.col("v").cast("long").alias("endpoint_value"),
            F.col("cum").cast("long").alias("cumulative_count"),
        )
    )
    return freq.unionByName(height)


def column_histogram_approx(
    df: DataFrame, column: str = "rows_examined", buckets: int = 254, accuracy: int = 1000
) -> DataFrame:
    """Equal-height histogram from estimated quantiles for very large tables.

    The frequency/height choice is exact: an approximate distinct count far
    above ``buckets`` decides at once, otherwise the (then small) value table
    is counted exactly. Endpoints come from a ``percentile_approx`` sketch of the same pass
    (rank error at most N / ``accuracy``); their cumulative counts are exact,
    from one more pass over the values.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    fractions = [b / buckets for b in range(1, buckets + 1)]
    est, quantiles = values.agg(F.approx_count_distinct("v", 0.01), F.percentile_approx("v", fractions, accuracy)).first()
    if est <= 2 * buckets:
        exact = column_histogram(df, column, buckets)
        if exact.where(F.col("histogram_type") == "FREQUENCY").limit(1).count() > 0:
            return exact
    if not est:
        return column_histogram(df, column, buckets)
    ends = [int(e) for e in quantiles]
    # One exact count per distinct endpoint, all in one pass; only the counts come back.
    borders = sorted(set(ends))
    counts = values.agg(*[F.count_if(F.col("v") <= F.lit(e)) for e in borders]).first()
    upto = dict(zip(borders, counts))
    rows = [("HEIGHT BALANCED", b + 1, e, upto[e]) for b, e in enumerate(ends)]
    return df.sparkSession.createDataFrame(rows, "histogram_type string, bucket int, endpoint_value long, cumulative_count long")


COLUMN_HISTOGRAM_SQL = """
WITH v AS (SELECT rows_examined AS v FROM statement_log WHERE rows_examined IS NOT NULL),
f AS (SELECT v, count(*) AS cnt FROM v GROUP BY v),
r AS (SELECT v, cnt, sum(cnt) OVER (ORDER BY v) AS cum, row_number() OVER (ORDER BY v) AS rk FROM f),
s AS (SELECT count(*) AS d, sum(cnt) AS n FROM f),
b AS (SELECT CAST(g.b AS BIGINT) AS b, CAST(ceil(g.b * s.n / 254.0) AS BIGINT) AS pos FROM s, range(1, 255) g(b))
SELECT 'FREQUENCY' AS histogram_type, CAST(rk AS INTEGER) AS bucket, CAST(v AS BIGINT) AS endpoint_value,
       CAST(cum AS BIGINT) AS cumulative_count FROM r, s WHERE s.d <= 254
UNION ALL
SELECT 'HEIGHT BALANCED', CAST(b.b AS INTEGER), CAST(r.v AS BIGINT), CAST(r.cum AS BIGINT)
FROM b JOIN r ON b.pos > r.cum - r.cnt AND b.pos <= r.cum, s WHERE s.d > 254
"""


def refresh_stale_profiles(
    tables: Mapping[str, DataFrame], stored: DataFrame, stale: Sequence[str], path: str
) -> DataFrame:
    """Recompute profiles of the stale tables only and keep the stored rows of
    the others; the refreshed profile table is written to ``path`` (a new
    folder) and read back."""
    fresh = [
        profile_columns(tables[t]).select(F.lit(t).alias("table_name"), *PROFILE_COLUMNS) for t in stale
    ]
    kept = stored.where(~F.col("table_name").isin(list(stale))).select("table_name", *PROFILE_COLUMNS)
    out = kept
    for f in fresh:
        out = out.unionByName(f)
    out.write.mode("errorifexists").parquet(path)
    return stored.sparkSession.read.parquet(path)


BUSINESS_TABLES = ["employees", "departments", "customers", "customer_orders"]


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, data_dir, "statement_log"))


def run_profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns_approx(read_table(spark, data_dir, "statement_log"))


def run_column_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_histogram(read_table(spark, data_dir, "statement_log"))


def run_column_histogram_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_histogram_approx(read_table(spark, data_dir, "statement_log"))


def run_refresh_stale_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in BUSINESS_TABLES}
    work = new_work_dir(spark, "refresh_stale_profiles")
    stored = None
    for t, df in tables.items():
        p = profile_columns(df).select(F.lit(t).alias("table_name"), *PROFILE_COLUMNS)
        stored = p if stored is None else stored.unionByName(p)
    stored.write.parquet(f"{work}/stored")
    stored = spark.read.parquet(f"{work}/stored")
    return refresh_stale_profiles(tables, stored, ["employees", "customer_orders"], f"{work}/refreshed")


def _declared(name: str) -> StructType:
    from fleetlens.sources.tables import SCHEMAS

    return SCHEMAS[name]


PROFILE_COLUMNS_SQL = profile_sql("statement_log", _declared("statement_log"))
REFRESH_STALE_PROFILES_SQL = "\nUNION ALL\n".join(
    profile_sql(t, _declared(t), table_column=True) for t in BUSINESS_TABLES
)

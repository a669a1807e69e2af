"""Table layout jobs: clustered copies, narrow and partial projections, stored
expression keys, compaction, file-layout checks, id bitmaps and version vacuum.

Parquet has no indexes; what an index buys a database (skipping rows that
cannot match) comes from layout: rows range-partitioned and sorted on the
lookup keys give each file and row group a narrow min/max range, so pushed
filters skip them. Writers always go to a new folder and refuse to write over
their own input; they return the written copy read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir, new_work_dir, read_table

BITMAP_BITS = 32768


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    return os.path.normpath(p) if "://" not in p else p


def check_destination(df: DataFrame, dst: str) -> None:
    """Refuse a destination that holds (or is) any input file of ``df``.

    Overwriting a Parquet folder that is also being read deletes the input
    before it is read.
    """
    target = _norm(dst)
    for f in df.inputFiles():
        src = _norm(f)
        if src == target or src.startswith(target.rstrip("/") + "/"):
            raise ValueError(f"destination {dst} is the source of the data being written")


def _clustered_write(df: DataFrame, keys: Sequence[str], path: str, files: int, bloom: Sequence[str] = (),
                     split_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` in files that follow one another in ``keys``. A key goes to one
    file, unless ``split_by`` names columns by which a hot key can be divided."""
    check_destination(df, path)
    ties = [F.xxhash64(*split_by)] if split_by else []
    w = df.repartitionByRange(files, *keys, *ties).sortWithinPartitions(*keys).write.mode("errorifexists")
    for c in bloom:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _full_files_write(df: DataFrame, keys: Sequence[str], path: str, files: int, rows_per_file: int) -> DataFrame:
    """Write ``df`` so that every file but the last holds exactly ``rows_per_file`` rows.

    Rows are numbered from their place in a partition and the sizes of the
    partitions before it. The partitions are kept in the checkpoint folder, so
    a lost executor cannot change a number already given.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(files, *keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys) if keys else df
    placed = dealt.withColumn("_at", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    row = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # One small row per partition is broadcast.
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn("_row", row)
    numbered = numbered.withColumn("_file", F.floor(F.col("_row") / rows_per_file))
    whole = numbered.repartitionByRange(files, "_file").sortWithinPartitions("_row").select(*df.columns)
    whole.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_table(df: DataFrame, keys: Sequence[str], path: str, files: int = 64, bloom: Sequence[str] = ()) -> DataFrame:
    """Write a copy range-partitioned into ``files`` files and sorted on ``keys``.

    Equal keys land in one partition, so files do not overlap on the full key;
    row-group statistics then let key filters skip most of the copy. Columns
    in ``bloom`` also get Parquet Bloom filters for point lookups.
    """
    return _clustered_write(df, keys, path, files, bloom)


def covering_projection(df: DataFrame, keys: Sequence[str], include: Sequence[str], path: str, files: int = 64) -> DataFrame:
    """Narrow clustered copy holding only key and included columns. A key with
    many rows is spread over neighbouring files."""
    cols = list(dict.fromkeys([*keys, *include]))
    return _clustered_write(df.select(*cols), keys, path, files, split_by=cols)


def partial_projection(df: DataFrame, keys: Sequence[str], predicate: Column, path: str, files: int = 64) -> DataFrame:
    """Clustered copy of only the rows meeting ``predicate`` (NULL does not match)."""
    return _clustered_write(df.where(predicate), keys, path, files)


def expression_key_table(df: DataFrame, name: str, expr: Column, path: str, files: int = 16) -> DataFrame:
    """Copy with a stored computed key, clustered on it, so lookups on the
    expression become plain equality filters pushed to the scan."""
    return _clustered_write(df.withColumn(name, expr), [name], path, files)


def compact_table(
    df: DataFrame, dst: str, keys: Sequence[str] | None = None, files: int = 8, rows_per_file: int | None = None
) -> DataFrame:
    """Rewrite into at most ``files`` files: re-sorted on ``keys`` (rebuild) or
    only merged (reorganize), optionally with a row cap per file."""
    check_destination(df, dst)
    if rows_per_file:
        total = df.count()
        if -(-total // rows_per_file) > files:
            raise ValueError(f"{total} rows do not fit in {files} files of {rows_per_file} rows")
        return _full_files_write(df, keys or [], dst, files, rows_per_file)
    if keys:
        return _clustered_write(df, keys, dst, files)
    df.repartition(files).write.mode("errorifexists").parquet(dst)
    return df.sparkSession.read.parquet(dst)


def layout_report(spark: SparkSession, path: str, key: str = "source_id") -> DataFrame:
    """Per data file: rows, key range and whether it overlaps an earlier file.

    Only file metadata and the key column are read; the running maximum runs
    over one row per file.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(key).cast("long").alias("min_key"),
        F.max(key).cast("long").alias("max_key"),
    )
    earlier = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("max_key").over(earlier)
    return per_file.select(
        "file_name", "row_count", "min_key", "max_key",
        F.coalesce(F.col("min_key") < prior_max, F.lit(False)).alias("overlaps"),
    ).orderBy("file_name", "min_key")


def id_bitmap_keys(id_col: str) -> tuple[Column, Column]:
    """The range of 32768 ids that an id lies in, and its bit within that range."""
    bit = f"pmod(`{id_col}`, {BITMAP_BITS})"
    return F.expr(f"(`{id_col}` - {bit}) div {BITMAP_BITS}"), F.expr(bit).cast("long")


def bitmap_summary(df: DataFrame, column: str = "status", id_col: str = "order_id") -> DataFrame:
    """Id bitmaps per value of a low-cardinality column and bucket of 32768 ids.

    ``bitmap_construct_agg`` builds each 4096-byte bitmap with partial
    aggregation, so a common value is OR-ed map-side before the shuffle.
    """
    bucket, pos = id_bitmap_keys(id_col)
    g = (
        df.where(F.col(id_col).isNotNull())
        .select(F.col(column).alias(column), bucket.alias("bucket"), pos.alias("_pos"))
        .groupBy(column, "bucket")
        .agg(F.bitmap_construct_agg("_pos").alias("bitmap"))
    )
    return g.select(column, "bucket", "bitmap", F.bitmap_count("bitmap").alias("n_ids"))


BITMAP_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT status, order_id // 32768 AS bucket, order_id - 32768 * (order_id // 32768) AS pos
           FROM customer_orders WHERE order_id IS NOT NULL),
b AS (SELECT status, bucket, pos // 8 AS i, bit_or(CAST(1 AS INTEGER) << CAST(pos % 8 AS INTEGER)) AS v FROM d GROUP BY ALL),
k AS (SELECT status, bucket, count(*) AS n FROM d GROUP BY ALL),
f AS (SELECT k.status, k.bucket, k.n, g.i, coalesce(b.v, 0) AS v FROM k CROSS JOIN range(4096) g(i)
      LEFT JOIN b ON b.status IS NOT DISTINCT FROM k.status AND b.bucket = k.bucket AND b.i = g.i)
SELECT status, CAST(bucket AS BIGINT) AS bucket, from_hex(string_agg(printf('%02x', v), '' ORDER BY i)) AS bitmap,
       CAST(any_value(n) AS BIGINT) AS n_ids
FROM f GROUP BY status, bucket
"""


def vacuum_versions(
    df: DataFrame,
    key: Sequence[str],
    version: str,
    deleted: Column | None = None,
    snapshot_scope: Sequence[str] | None = None,
) -> DataFrame:
    """Reduce an append-only history to each key's newest version.

    The newest row per key is chosen with ``max_by`` over a struct of the row
    (partial aggregation, so a key with many versions is reduced map-side). A
    key is dropped when ``deleted`` holds on its newest row, or, with
    ``snapshot_scope``, when its newest version is older than the newest
    version within its scope (the key was missing from the last capture).
    """
    cols = df.columns
    newest = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r")).select("_r.*")
    if deleted is not None:
        newest = newest.where(~F.coalesce(deleted, F.lit(False)))
    if snapshot_scope:
        scope = list(snapshot_scope)
        tops = df.groupBy(*scope).agg(F.max(version).alias("_top"))
        newest = newest.join(tops, scope, "inner").where(F.col(version) == F.col("_top")).drop("_top")
    return newest.select(*cols)


VACUUM_VERSIONS_SQL = f"""
WITH n AS (SELECT * FROM table_stats QUALIFY row_number() OVER (PARTITION BY source_id, schema_name, table_name
                                                                ORDER BY captured_at DESC) = 1)
SELECT n.* FROM n JOIN (SELECT source_id AS s, max(captured_at) AS m FROM table_stats GROUP BY 1) t
  ON n.source_id = t.s AND n.captured_at = t.m
"""

# ---------------------------------------------------------------- bound to stored tables


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "statement_log")


def run_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_table(_log(spark, data_dir), ["source_id", "event_time"], new_work_dir(spark, "cluster_table"), 64)


def run_covering_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return covering_projection(
        _log(spark, data_dir), ["source_id", "sql_id"], ["timer_wait", "rows_examined"],
        new_work_dir(spark, "covering_projection"),
    )


def run_partial_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return partial_projection(
        _log(spark, data_dir), ["source_id", "event_time"], F.col("used_index") == F.lit(False),
        new_work_dir(spark, "partial_projection"),
    )


def run_expression_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return expression_key_table(
        read_table(spark, data_dir, "employees"), "email_key", F.upper("email"), new_work_dir(spark, "expression_key")
    )


def run_compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_table(_log(spark, data_dir), new_work_dir(spark, "compact_table"), files=8)


def run_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "layout_report")
    cluster_table(_log(spark, data_dir), ["source_id", "event_time"], path, 64)
    return layout_report(spark, path, "source_id")


def run_bitmap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmap_summary(read_table(spark, data_dir, "customer_orders"))


def run_vacuum_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacuum_versions(
        read_table(spark, data_dir, "table_stats"),
        ["source_id", "schema_name", "table_name"],
        "captured_at",
        snapshot_scope=["source_id"],
    )



CLUSTER_TABLE_SQL = "SELECT * FROM statement_log"
COVERING_PROJECTION_SQL = "SELECT source_id, sql_id, timer_wait, rows_examined FROM statement_log"
PARTIAL_PROJECTION_SQL = "SELECT * FROM statement_log WHERE used_index = false"
EXPRESSION_KEY_TABLE_SQL = "SELECT *, upper(email) AS email_key FROM employees"
COMPACT_TABLE_SQL = "SELECT * FROM statement_log"

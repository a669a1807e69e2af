"""Capacity and statistics-freshness reports over table and storage captures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.exprs import DEC0, MB, latest_rows, round_ratio
from fleetlens.functions.sqltext import latest, rr
from fleetlens.session import read_table

MICROS_PER_DAY = 86400 * 10**6


def stats_staleness(table_stats: DataFrame, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Per table: last statistics gathering and whole days since, never-analysed first.

    Days are the exact elapsed time (not midnights crossed), rounded half away
    from zero.
    """
    at = dt.datetime.fromisoformat(as_of)
    t = latest_rows(table_stats, "captured_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("last_analyzed"), F.lit(at).cast("timestamp_ntz"))
    return t.select(
        "source_id", "table_name", "num_rows", "blocks", "last_analyzed",
        round_ratio(micros, F.lit(MICROS_PER_DAY), 0).cast("long").alias("days_since_analyzed"),
        "stale_stats",
    ).orderBy(F.desc_nulls_first("days_since_analyzed"), "source_id", "table_name")


STATS_STALENESS_SQL = f"""
SELECT source_id, table_name, num_rows, blocks, last_analyzed,
       CAST({rr("date_diff('microsecond', last_analyzed, TIMESTAMP '2027-01-01 00:00:00')", str(MICROS_PER_DAY), 0)} AS BIGINT)
         AS days_since_analyzed, stale_stats
FROM {latest('table_stats', 'captured_at', 't')}
"""


def tablespace_usage(storage_files: DataFrame, keep_full: bool = False) -> DataFrame:
    """Per tablespace at the latest capture: total, used and free MB and percent used.

    A tablespace whose files report no free space at all is full; it is left
    out unless ``keep_full``, as the inner join of the classic report does.
    """
    f = latest_rows(storage_files, "captured_at")
    g = f.groupBy("source_id", "tablespace_name").agg(
        F.sum(F.col("bytes").cast("decimal(20,0)")).alias("_total"),
        F.sum(F.col("free_bytes").cast("decimal(20,0)")).alias("_free"),
    )
    if keep_full:
        g = g.withColumn("_free", F.coalesce(F.col("_free"), F.lit(0).cast(DEC0)))
    else:
        g = g.where(F.col("_free").isNotNull())
    used = F.col("_total") - F.col("_free")
    return g.select(
        "source_id", "tablespace_name",
        round_ratio("_total", F.lit(MB), 2).alias("total_mb"),
        round_ratio(used, F.lit(MB), 2).alias("used_mb"),
        round_ratio("_free", F.lit(MB), 2).alias("free_mb"),
        round_ratio(used * 100, "_total", 2, zero_as_one=False).alias("pct_used"),
    ).orderBy(F.desc_nulls_last("pct_used"), "source_id", "tablespace_name")


TABLESPACE_USAGE_SQL = f"""
WITH g AS (SELECT source_id, tablespace_name, sum(bytes) AS t, sum(free_bytes) AS f
           FROM {latest('storage_files', 'captured_at', 'x')} GROUP BY ALL)
SELECT source_id, tablespace_name, {rr('t', '1048576', 2)} AS total_mb, {rr('t - f', '1048576', 2)} AS used_mb,
       {rr('f', '1048576', 2)} AS free_mb, {rr('100 * (t - f)', 't', 2, zero_as_one=False)} AS pct_used
FROM g WHERE f IS NOT NULL
"""


def table_sizes(table_stats: DataFrame, schema: str = "companydb") -> DataFrame:
    """Per table of one schema (compared without case): data, index and total MB, largest first."""
    t = latest_rows(table_stats, "captured_at").where(F.lower("schema_name") == schema.lower())
    return t.select(
        "source_id", "schema_name", "table_name",
        round_ratio("data_bytes", F.lit(MB), 2).alias("data_mb"),
        round_ratio("index_bytes", F.lit(MB), 2).alias("index_mb"),
        round_ratio(F.col("data_bytes").cast(DEC0) + F.col("index_bytes").cast(DEC0), F.lit(MB), 2).alias("total_mb"),
        "num_rows",
    ).orderBy(F.desc_nulls_last("total_mb"), "source_id", "table_name")


TABLE_SIZES_SQL = f"""
SELECT source_id, schema_name, table_name, {rr('data_bytes', '1048576', 2)} AS data_mb,
       {rr('index_bytes', '1048576', 2)} AS index_mb,
       {rr('CAST(data_bytes AS HUGEINT) + index_bytes', '1048576', 2)} AS total_mb, num_rows
FROM {latest('table_stats', 'captured_at', 't')} WHERE lower(schema_name) = 'companydb'
"""


def tablespace_growth_rate(storage_files: DataFrame) -> DataFrame:
    """Per tablespace: used bytes at the first and last capture and growth per day.

    Used bytes are summed per capture first (one row per tablespace and
    capture), then the first and last are picked with ``min_by``/``max_by``.
    """
    used = (F.col("bytes") - F.coalesce(F.col("free_bytes"), F.lit(0))).cast("decimal(20,0)")
    per_capture = storage_files.groupBy("source_id", "tablespace_name", "captured_at").agg(F.sum(used).alias("_used"))
    g = per_capture.groupBy("source_id", "tablespace_name").agg(
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.min_by("_used", "captured_at").alias("_u0"),
        F.max_by("_used", "captured_at").alias("_u1"),
    )
    days = F.timestamp_diff("MICROSECOND", F.col("first_capture"), F.col("last_capture")).cast("double") / MICROS_PER_DAY
    return g.select(
        "source_id", "tablespace_name", "first_capture", "last_capture",
        F.col("_u0").cast("long").alias("used_first"),
        F.col("_u1").cast("long").alias("used_last"),
        F.when(F.col("last_capture") > F.col("first_capture"), (F.col("_u1") - F.col("_u0")).cast("double") / days).alias(
            "growth_per_day"
        ),
    )


TABLESPACE_GROWTH_RATE_SQL = f"""
WITH p AS (SELECT source_id, tablespace_name, captured_at, sum(bytes - coalesce(free_bytes, 0)) AS u
           FROM storage_files GROUP BY ALL),
g AS (SELECT source_id, tablespace_name, min(captured_at) AS first_capture, max(captured_at) AS last_capture,
             arg_min(u, captured_at) AS u0, arg_max(u, captured_at) AS u1 FROM p GROUP BY ALL)
SELECT source_id, tablespace_name, first_capture, last_capture, CAST(u0 AS BIGINT) AS used_first,
       CAST(u1 AS BIGINT) AS used_last,
       CASE WHEN last_capture > first_capture THEN CAST(u1 - u0 AS DOUBLE)
            / (CAST(date_diff('microsecond', first_capture, last_capture) AS DOUBLE) / {MICROS_PER_DAY}) END
         AS growth_per_day
FROM g
"""


def tablespace_days_to_full(storage_files: DataFrame) -> DataFrame:
    """Per tablespace, days until its free space runs out at the growth rate
    measured between its first and last capture, soonest first.

    Used and total bytes are summed per capture (one row per tablespace and
    capture); the last capture's free space over the growth per day gives the
    days left. A tablespace that does not grow has NULL days; one already
    full has 0.
    """
    used = (F.col("bytes") - F.coalesce(F.col("free_bytes"), F.lit(0))).cast("decimal(20,0)")
    per_capture = storage_files.groupBy("source_id", "tablespace_name", "captured_at").agg(
        F.sum(used).alias("_used"), F.sum(F.col("bytes").cast("decimal(20,0)")).alias("_total")
    )
    g = per_capture.groupBy("source_id", "tablespace_name").agg(
        F.min("captured_at").alias("_first"),
        F.max("captured_at").alias("last_capture"),
        F.min_by("_used", "captured_at").alias("_u0"),
        F.max_by("_used", "captured_at").alias("_u1"),
        F.max_by("_total", "captured_at").alias("_t1"),
    )
    days = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("last_capture")).cast("double") / MICROS_PER_DAY
    growth = F.when(F.col("last_capture") > F.col("_first"), (F.col("_u1") - F.col("_u0")).cast("double") / days)
    free = F.greatest(F.col("_t1") - F.col("_u1"), F.lit(0).cast(DEC0)).cast("double")
    return (
        g.select(
            "source_id", "tablespace_name", "last_capture",
            F.col("_t1").cast("long").alias("total_bytes"),
            F.col("_u1").cast("long").alias("used_bytes"),
            growth.alias("growth_per_day"),
            F.when(growth > 0, free / growth).alias("days_to_full"),
        )
        .orderBy(F.asc_nulls_last("days_to_full"), "source_id", "tablespace_name")
    )


TABLESPACE_DAYS_TO_FULL_SQL = f"""
WITH p AS (SELECT source_id, tablespace_name, captured_at, sum(bytes - coalesce(free_bytes, 0)) AS u,
                  sum(bytes) AS t FROM storage_files GROUP BY ALL),
g AS (SELECT source_id, tablespace_name, min(captured_at) AS f, max(captured_at) AS last_capture,
             arg_min(u, captured_at) AS u0, arg_max(u, captured_at) AS u1, arg_max(t, captured_at) AS t1
      FROM p GROUP BY ALL),
r AS (SELECT source_id, tablespace_name, last_capture, CAST(t1 AS BIGINT) AS total_bytes, CAST(u1 AS BIGINT) AS used_bytes,
             CASE WHEN last_capture > f THEN CAST(u1 - u0 AS DOUBLE)
                  / (CAST(date_diff('microsecond', f, last_capture) AS DOUBLE) / {MICROS_PER_DAY}) END AS growth_per_day,
             t1 - u1 AS free FROM g)
SELECT source_id, tablespace_name, last_capture, total_bytes, used_bytes, growth_per_day,
       CASE WHEN growth_per_day > 0 THEN CAST(greatest(free, 0) AS DOUBLE) / growth_per_day END AS days_to_full
FROM r
"""


def dead_pct() -> Column:
    """Dead rows of a table as a percentage of its live rows."""
    return round_ratio(F.col("dead_rows").cast("decimal(38,0)") * 100, "num_rows", 2)


def has_dead_rows() -> Column:
    """Whether a table can be vacuumed: only PostgreSQL keeps dead rows."""
    return (F.col("platform") == "postgresql") & (F.col("dead_rows") > 0)


def vacuum_due(above_pct: float = 20) -> Column:
    return F.coalesce(has_dead_rows() & (dead_pct() > above_pct), F.lit(False))


def vacuum_candidates(table_stats: DataFrame, above_pct: float = 20) -> DataFrame:
    """PostgreSQL tables with dead rows at each source's latest capture: their
    share of the live rows, and whether it is above ``above_pct``."""
    return (
        latest_rows(table_stats, "captured_at")
        .where(has_dead_rows())
        .select(
            "source_id", "schema_name", "table_name", "num_rows", "dead_rows", dead_pct().alias("dead_pct"),
            vacuum_due(above_pct).alias("vacuum_due"),
        )
        .orderBy(F.desc_nulls_last("dead_pct"))
    )


VACUUM_CANDIDATES_SQL = """
WITH t AS (SELECT * FROM table_stats QUALIFY rank() OVER (PARTITION BY source_id ORDER BY captured_at DESC) = 1),
p AS (SELECT *, CASE WHEN num_rows = 0 THEN 1 ELSE num_rows END AS live FROM t
      WHERE platform = 'postgresql' AND dead_rows > 0),
d AS (SELECT *, CAST((2 * CAST(100 * dead_rows AS HUGEINT) * 100 + live) // (2 * live) AS DOUBLE) / 100.0 AS dead_pct FROM p)
SELECT source_id, schema_name, table_name, num_rows, dead_rows, dead_pct, coalesce(dead_pct > 20, false) AS vacuum_due FROM d
"""


def run_vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacuum_candidates(read_table(spark, data_dir, "table_stats"))


def run_stats_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_staleness(read_table(spark, data_dir, "table_stats"))


def run_tablespace_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tablespace_usage(read_table(spark, data_dir, "storage_files"))


def run_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_sizes(read_table(spark, data_dir, "table_stats"))


def run_tablespace_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tablespace_growth_rate(read_table(spark, data_dir, "storage_files"))


def run_tablespace_days_to_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return tablespace_days_to_full(read_table(spark, data_dir, "storage_files"))

"""One health line per database, combining the fleet reports.

Each part is a report of its own, reduced to one row per source before the
parts are joined, so every join is on one row per source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.exprs import latest_rows
from fleetlens.operators.capacity import tablespace_usage
from fleetlens.operators.indexes import unused_indexes
from fleetlens.operators.sessions import distinct_samples
from fleetlens.operators.waits import top_wait_events
from fleetlens.operators.workload import slow_statements
from fleetlens.session import new_work_dir, read_table


def fleet_health_report(
    wait_events: DataFrame,
    samples: DataFrame,
    log: DataFrame,
    index_stats: DataFrame,
    catalog: DataFrame,
    table_stats: DataFrame,
    storage_files: DataFrame,
) -> DataFrame:
    """Per source: top wait event, blocked sessions at the latest sample, slow
    statements, unused indexes, stale tables and the fullest tablespace."""
    sources = None
    for df in (wait_events, samples, log, index_stats, catalog, table_stats, storage_files):
        ids = df.select("source_id").distinct()
        sources = ids if sources is None else sources.unionByName(ids)
    sources = sources.distinct()

    top = top_wait_events(wait_events, k=1).select("source_id", F.col("event_name").alias("top_wait_event"))
    blocked = (
        latest_rows(distinct_samples(samples, "blocking_session"), "sample_time")
        .where(F.col("blocking_session").isNotNull())
        .groupBy("source_id")
        .agg(F.count_distinct("sid").alias("blocked_sessions"))
    )
    slow = slow_statements(log).groupBy("source_id").agg(F.count(F.lit(1)).alias("slow_statements"))
    unused = unused_indexes(index_stats, catalog).groupBy("source_id").agg(F.count(F.lit(1)).alias("unused_indexes"))
    stale = (
        latest_rows(table_stats, "captured_at")
        .where((F.col("stale_stats") == "YES") | F.col("last_analyzed").isNull())
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("stale_tables"))
    )
    fullest = tablespace_usage(storage_files).groupBy("source_id").agg(F.max("pct_used").alias("max_pct_used"))
    out = sources
    for part in (top, blocked, slow, unused, stale, fullest):
        out = out.join(part, "source_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_id",
        "top_wait_event",
        F.coalesce("blocked_sessions", zero).alias("blocked_sessions"),
        F.coalesce("slow_statements", zero).alias("slow_statements"),
        F.coalesce("unused_indexes", zero).alias("unused_indexes"),
        F.coalesce("stale_tables", zero).alias("stale_tables"),
        "max_pct_used",
    )


def write_dated_report(report: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Write the report under ``root/report_date=<as_of>`` and read it back.

    Each run has its own folder, named by its start, so a second run on the same
    day stands beside the first; readers of the history take a day's last run.
    """
    path = f"{root.rstrip('/')}/report_date={as_of.isoformat()}/run={dt.datetime.now(dt.timezone.utc):%H%M%S.%f}"
    report.write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def run_fleet_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {n: read_table(spark, data_dir, n) for n in (
        "wait_events", "session_samples", "statement_log", "index_stats", "index_catalog", "table_stats", "storage_files")}
    report = fleet_health_report(
        t["wait_events"], t["session_samples"], t["statement_log"], t["index_stats"], t["index_catalog"],
        t["table_stats"], t["storage_files"],
    )
    return write_dated_report(report, new_work_dir(spark, "fleet_health"), dt.date.today())


def _fleet_sql() -> str:
    from fleetlens.functions.sqltext import latest
    from fleetlens.operators.capacity import TABLESPACE_USAGE_SQL
    from fleetlens.operators.indexes import UNUSED_INDEXES_SQL
    from fleetlens.operators.waits import TOP_WAIT_EVENTS_SQL
    from fleetlens.operators.workload import SLOW_STATEMENTS_SQL

    names = ["wait_events", "session_samples", "statement_log", "index_stats", "index_catalog", "table_stats", "storage_files"]
    sources = " UNION ".join(f"SELECT source_id FROM {n}" for n in names)
    top = TOP_WAIT_EVENTS_SQL.replace(") <= 15", ") <= 1")
    return f"""
WITH src AS ({sources}),
top AS (SELECT source_id, event_name AS top_wait_event FROM ({top})),
blk AS (SELECT source_id, count(DISTINCT sid) AS n FROM {latest('session_samples', 'sample_time', 's')}
        WHERE blocking_session IS NOT NULL GROUP BY ALL),
slow AS (SELECT source_id, count(*) AS n FROM ({SLOW_STATEMENTS_SQL}) GROUP BY ALL),
unu AS (SELECT source_id, count(*) AS n FROM ({UNUSED_INDEXES_SQL}) GROUP BY ALL),
stl AS (SELECT source_id, count(*) AS n FROM {latest('table_stats', 'captured_at', 't')}
        WHERE stale_stats = 'YES' OR last_analyzed IS NULL GROUP BY ALL),
ful AS (SELECT source_id, max(pct_used) AS m FROM ({TABLESPACE_USAGE_SQL}) GROUP BY ALL)
SELECT src.source_id, top.top_wait_event, coalesce(blk.n, 0) AS blocked_sessions, coalesce(slow.n, 0) AS slow_statements,
       coalesce(unu.n, 0) AS unused_indexes, coalesce(stl.n, 0) AS stale_tables, ful.m AS max_pct_used
FROM src LEFT JOIN top USING (source_id) LEFT JOIN blk USING (source_id) LEFT JOIN slow USING (source_id)
LEFT JOIN unu USING (source_id) LEFT JOIN stl USING (source_id) LEFT JOIN ful USING (source_id)
"""


FLEET_HEALTH_REPORT_SQL = _fleet_sql()

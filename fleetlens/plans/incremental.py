"""Incremental jobs: current-state upserts, running summaries and health history.

Each job compares its input with the rows already committed and commits what
is new. A re-run changes nothing; late rows and new sources are picked up
whenever they arrive.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.exprs import digest_text, round_ratio, schema_key
from fleetlens.operators.indexes import INDEX_KEY
from fleetlens.operators.workload import _DIGEST_CTE
from fleetlens.plans.commitlog import CommitLog, merge_latest, merge_totals
from fleetlens.session import new_work_dir, read_table

TABLE_KEY = ["source_id", "schema_name", "table_name"]
DIGEST_KEY = ["source_id", "schema_key", "digest_text"]


def merge_table_stats_latest(table_stats: DataFrame, target: str) -> DataFrame:
    """Upsert each capture of ``table_stats`` into a current-state table at
    ``target`` holding the newest row per table; returns the target.

    Rows of a source and capture not merged before are committed, then the
    table is compacted to one row per key.
    """
    log = CommitLog(table_stats.sparkSession, target)
    log.commit_new(table_stats, [*TABLE_KEY, "captured_at"])
    return log.compact(merge_latest(TABLE_KEY, "captured_at"), table_stats.schema)


MERGE_TABLE_STATS_LATEST_SQL = """
SELECT * FROM table_stats QUALIFY row_number() OVER (PARTITION BY source_id, schema_name, table_name
                                                     ORDER BY captured_at DESC) = 1
"""

_SUMMARY_HOW = {
    "executions": "sum",
    "sum_timer_wait": "sum",
    "max_timer_wait": "max",
    "first_seen": "min",
    "last_seen": "max",
}


def upsert_digest_summary(log_rows: DataFrame, target: str) -> DataFrame:
    """Merge newly arrived statements into a running per-pattern summary.

    The ids of merged statements are kept in a sibling log, so a statement
    that is shipped again counts once and one that arrives late still counts.
    Copies are removed on narrow rows; each distinct text is normalised once.
    """
    summary = CommitLog(log_rows.sparkSession, target)
    seen = CommitLog(log_rows.sparkSession, f"{target}/seen_ids")
    rows = log_rows.select("statement_id", "source_id", "schema_name", "sql_id", "timer_wait", "event_time").distinct()
    merged = seen.read_log(batches=summary.batches())
    if merged is not None:
        rows = rows.join(merged.select("statement_id"), "statement_id", "left_anti")
    patterns = log_rows.select("sql_id", "sql_text").dropDuplicates(["sql_id"]).select("sql_id", digest_text("sql_text").alias("digest_text"))
    arrived = rows.join(patterns, "sql_id").withColumn("schema_key", schema_key("schema_name")).drop("sql_id", "schema_name")
    # The statements are written first and summed from there. A stop before the
    # summary commit leaves a batch that the summary does not name, and that
    # is ignored above.
    batch = f"run-{uuid4().hex}"
    if merged is None or not rows.isEmpty():
        seen.commit(arrived, batch)
        totals = seen.read_log(batches={batch}).groupBy(*DIGEST_KEY).agg(
            F.count(F.lit(1)).alias("executions"),
            F.sum("timer_wait").alias("sum_timer_wait"),
            F.max("timer_wait").alias("max_timer_wait"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        summary.commit(totals, batch)
    return summary.compact(merge_totals(DIGEST_KEY, _SUMMARY_HOW))


UPSERT_DIGEST_SUMMARY_SQL = f"""
WITH {_DIGEST_CTE}
SELECT source_id, schema_key, digest_text, executions, CAST(st AS BIGINT) AS sum_timer_wait, max_timer_wait,
       first_seen, last_seen FROM g
"""


def index_health_history(catalog: DataFrame, index_stats: DataFrame, history: str) -> DataFrame:
    """Append the health sweep of every capture not yet recorded to an
    append-only history at ``history``; returns the whole history.

    Index rows of a capture that are already in the history are skipped, so
    re-runs and restarts add no rows twice.
    """
    log = CommitLog(catalog.sparkSession, history)
    valid = catalog.where(F.col("status") == "VALID").select(*INDEX_KEY).distinct()
    sweep = index_stats.join(valid, INDEX_KEY, "inner").select(
        "source_id", "captured_at", "table_name", "index_name", "height", "leaf_rows", "deleted_leaf_rows",
        round_ratio(F.col("deleted_leaf_rows").cast("decimal(38,0)") * 100, "leaf_rows", 2).alias("pct_deleted"),
    )
    log.commit_new(sweep, ["source_id", "captured_at", "table_name", "index_name"])
    return log.read_log()


INDEX_HEALTH_HISTORY_SQL = """
SELECT s.source_id, s.captured_at, s.table_name, s.index_name, height, leaf_rows, deleted_leaf_rows,
       CAST((2 * CAST(100 * deleted_leaf_rows AS HUGEINT) * 100 + (CASE WHEN leaf_rows = 0 THEN 1 ELSE leaf_rows END))
            // (2 * (CASE WHEN leaf_rows = 0 THEN 1 ELSE leaf_rows END)) AS DOUBLE) / 100.0 AS pct_deleted
FROM index_stats s JOIN (SELECT DISTINCT source_id, table_name, index_name FROM index_catalog WHERE status = 'VALID') c
  ON s.source_id = c.source_id AND s.table_name = c.table_name AND s.index_name = c.index_name
"""


def run_merge_table_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_table_stats_latest(read_table(spark, data_dir, "table_stats"), new_work_dir(spark, "table_stats_latest"))


def run_upsert_digest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_digest_summary(read_table(spark, data_dir, "statement_log"), new_work_dir(spark, "digest_summary"))


def run_index_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_health_history(
        read_table(spark, data_dir, "index_catalog"), read_table(spark, data_dir, "index_stats"),
        new_work_dir(spark, "index_health_history"),
    )

"""Ingestion of raw exports into clean, partitioned tables.

Exports are read with their declared schemas. Rows that break a table's
rules go to a quarantine folder with the reason; re-shipped copies are
dropped, also across runs (anti join against what is already written). Every
write goes through a commit log, so a stopped run leaves nothing visible and
the next run redoes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.commitlog import CommitLog
from fleetlens.session import new_work_dir, table_path
from fleetlens.sources.tables import SCHEMAS, load_snapshot

_REQUIRED = ["statement_id", "source_id", "event_time", "sql_id", "sql_text"]
_NON_NEGATIVE = ["timer_wait", "rows_examined", "rows_sent", "disk_reads", "buffer_gets"]


def statement_log_problems():
    """Comma-separated reasons a statement-log row is invalid, or NULL when valid."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in _REQUIRED]
    reasons += [F.when(F.col(c) < 0, F.lit(f"{c} is negative")) for c in _NON_NEGATIVE]
    text = F.concat_ws(", ", *reasons)
    return F.when(text != "", text)


def _quarantine(log: CommitLog, bad: DataFrame) -> None:
    """Add the rejected rows that are not in quarantine yet, repeated ones as often as they came."""
    known = log.read_log()
    if known is not None:
        bad = bad.exceptAll(known.select(*bad.columns))
    if not bad.isEmpty():
        log.commit(bad, f"run-{uuid4().hex}")


def ingest_statement_log(spark: SparkSession, raw: str | list[str], target: str, fmt: str = "parquet") -> DataFrame:
    """Load raw statement-log exports into a clean table partitioned by event date.

    Invalid rows are written to ``target/_quarantine`` with their reason.
    Valid rows are reduced to one per ``statement_id`` and rows whose id is
    already in the table are skipped, so re-shipped statements and re-runs add
    nothing, while new files in a known folder are loaded. Late rows land in
    the partition of their own event date.
    """
    rows = load_snapshot(spark, raw, SCHEMAS["statement_log"], fmt).withColumn("_problem", statement_log_problems())
    clean = CommitLog(spark, f"{target}/table")
    _quarantine(CommitLog(spark, f"{target}/_quarantine"), rows.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason"))
    good = rows.where(F.col("_problem").isNull()).drop("_problem").dropDuplicates(["statement_id"])
    clean.commit_new(good.withColumn("event_date", F.to_date("event_time")), ["statement_id"], partition_by=["event_date"])
    cols = [f.name for f in SCHEMAS["statement_log"].fields] + ["event_date"]
    return clean.read_log().select(*cols)


INGEST_STATEMENT_LOG_SQL = """
SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM statement_log
WHERE statement_id IS NOT NULL AND source_id IS NOT NULL AND event_time IS NOT NULL AND sql_id IS NOT NULL
  AND sql_text IS NOT NULL AND coalesce(timer_wait, 0) >= 0 AND coalesce(rows_examined, 0) >= 0
  AND coalesce(rows_sent, 0) >= 0 AND coalesce(disk_reads, 0) >= 0 AND coalesce(buffer_gets, 0) >= 0
"""

# Identifying columns of each telemetry export: a row missing any is rejected.
TELEMETRY_IDS: dict[str, list[str]] = {
    "session_samples": ["source_id", "sample_time", "sid"],
    "wait_events": ["source_id", "snap_time", "snap_id", "event_name"],
    "index_catalog": ["source_id", "captured_at", "table_name"],
    "index_stats": ["source_id", "captured_at", "table_name"],
    "table_stats": ["source_id", "captured_at", "table_name"],
    "storage_files": ["source_id", "captured_at", "file_no"],
    "missing_index_hints": ["source_id", "captured_at", "index_handle"],
}


def _ingest_one(spark: SparkSession, name: str, path: str, target: str) -> tuple:
    rows = load_snapshot(spark, path, SCHEMAS[name])
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in TELEMETRY_IDS[name]])
    rows = rows.withColumn("_problem", F.when(missing != "", missing))
    bad = rows.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    kept = rows.where(F.col("_problem").isNull()).drop("_problem").distinct()
    _quarantine(CommitLog(spark, f"{target}/_quarantine/{name}"), bad)
    clean = CommitLog(spark, f"{target}/{name}")
    known = clean.read_log()
    fresh = kept if known is None else kept.subtract(known.select(*kept.columns))
    if known is None or not fresh.isEmpty():
        clean.commit(fresh, f"run-{uuid4().hex}", partition_by=["source_id"])
    rows_read, rejected, written = rows.count(), bad.count(), kept.count()
    return name, rows_read, rejected, rows_read - rejected - written, written


def ingest_telemetry_exports(
    spark: SparkSession, exports: Mapping[str, str], target: str, parallel: int = 8
) -> DataFrame:
    """Load each export with its declared schema, reject incomplete rows, drop
    repeated copies and write each clean table partitioned by ``source_id``.

    Returns one count row per table, over all rows of its export. Rows already
    in a clean table are not written again. Tables are independent, so up to
    ``parallel`` of them are ingested at once as concurrent Spark jobs; the
    scheduler shares the executors between them.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(exports)))) as pool:
        counts = list(pool.map(lambda item: _ingest_one(spark, item[0], item[1], target), exports.items()))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_rejected bigint, rows_duplicate bigint, rows_written bigint"
    )


def _telemetry_report_sql() -> str:
    parts = []
    for name, ids in TELEMETRY_IDS.items():
        ok = " AND ".join(f"{c} IS NOT NULL" for c in ids)
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM {name} WHERE NOT ({ok})) AS rows_rejected, "
            f"(SELECT count(*) FROM {name} WHERE {ok}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) "
            f"AS rows_duplicate, (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) AS rows_written"
        )
    return "\nUNION ALL\n".join(parts)


INGEST_TELEMETRY_EXPORTS_SQL = _telemetry_report_sql()


def run_ingest_statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_statement_log(spark, table_path(data_dir, "statement_log"), new_work_dir(spark, "statement_table"))


def run_ingest_telemetry_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = {name: table_path(data_dir, name) for name in TELEMETRY_IDS}
    return ingest_telemetry_exports(spark, exports, new_work_dir(spark, "telemetry"))

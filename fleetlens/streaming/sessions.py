"""Structured Streaming jobs over arriving session samples: blocking alerts and blocking incidents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.intervals import join_overlapping
from fleetlens.operators.sessions import INCIDENTS_WITH_BLOCKER_SQL, incident_samples, incidents_with_blocker
from fleetlens.plans.commitlog import CommitLog, merge_latest
from fleetlens.session import ensure_checkpoint_dir, new_work_dir, stream_glob
from fleetlens.sources.tables import SCHEMAS

BLOCKER_KEY = ["source_id", "sample_time", "blocking_sid"]
INCIDENT_KEY = ["source_id", "started_at"]
ALERTS = "source_id bigint, sample_time timestamp_ntz, blocking_sid bigint, waiter_count bigint, max_wait_seconds bigint"
INCIDENTS = (
    "source_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, duration_secs double, blocked_sessions bigint, main_blocker bigint, "
    "blocker_serial_no bigint, blocker_username string, blocker_program string, blocker_sql_id string"
)
SESSION_COLUMNS = ["source_id", "sample_time", "sid", "serial_no", "username", "program", "sql_id", "seconds_in_wait", "blocking_session"]


def _read_samples(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["session_samples"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).withColumn("sample_day", F.to_date("sample_time"))


def _run(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _of_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows of the listed days; other day folders are not read."""
    return stored.where(F.col("sample_day").isin([r[0] for r in days.distinct().collect()]))


def _newest(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """The newest version of each row, without removed ones."""
    return lambda rows: merge_latest(key, "version")(rows).where("NOT removed")


def _current(table: CommitLog, key: list[str], schema: str) -> DataFrame:
    state = table.read_state(_newest(key))
    return table.spark.createDataFrame([], schema) if state is None else state.drop("version", "removed")


def _replace(table: CommitLog, key: list[str], before: DataFrame, after: DataFrame, batch_id: int) -> None:
    """Write the rows of `after` that are new or changed, and mark those that only `before` has as removed."""
    gone = before.join(after.select(*key), key, "left_anti").withColumn("removed", F.lit(True))
    changed = after.select(*before.columns).exceptAll(before).withColumn("removed", F.lit(False))
    table.commit(changed.unionByName(gone).withColumn("version", F.lit(batch_id).cast("long")), f"epoch-{batch_id}")


def _finish(table: CommitLog, key: list[str], schema: str) -> DataFrame:
    """Leave one row of each alert or incident in the table, and return them."""
    table.compact(_newest(key))
    return _current(table, key, schema)


def stream_blocking_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    min_waiters: int = 2,
    min_wait_seconds: int = 300,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Blockers holding up at least ``min_waiters`` sessions, or one for at least
    ``min_wait_seconds``, per source and sample, from a stream of samples.

    Each micro-batch writes its new alerts to ``target``/alerts. An alert is
    written again only if late rows of its sample change its numbers. Waiting
    sessions are kept beside the alerts, under the micro-batch id, so a sample
    split across micro-batches counts whole, a replay stores nothing twice, and
    exports may arrive in any order. The blocker need not be in the sample.
    """
    waits, alerts = CommitLog(spark, f"{target}/waits"), CommitLog(spark, f"{target}/alerts")

    def store(batch: DataFrame, batch_id: int) -> None:
        waits.commit(batch.distinct(), f"epoch-{batch_id}")
        touched = batch.select(*BLOCKER_KEY).distinct()
        totals = _of_days(waits.read_log(), batch.select("sample_day")).join(touched, BLOCKER_KEY, "left_semi").groupBy(*BLOCKER_KEY).agg(
            F.count_distinct("sid").alias("waiter_count"), F.max("seconds_in_wait").alias("max_wait_seconds")
        )
        due = totals.where((F.col("waiter_count") >= min_waiters) | (F.col("max_wait_seconds") >= min_wait_seconds))
        _replace(alerts, BLOCKER_KEY, _current(alerts, BLOCKER_KEY, ALERTS).join(touched, BLOCKER_KEY, "left_semi"), due, batch_id)

    blocked = _read_samples(spark, source, files_per_batch).where(F.col("blocking_session").isNotNull())
    _run(blocked.select("source_id", "sample_time", F.col("blocking_session").alias("blocking_sid"), "sid", "seconds_in_wait", "sample_day"), store, checkpoint)
    return _finish(alerts, BLOCKER_KEY, ALERTS)


def stream_blocking_incidents(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Blocking incidents with the main blocker's session, kept up to date while samples arrive.

    Each micro-batch looks up the incidents that its samples touch and works
    them out anew from the stored samples of their time, so a late sample can
    lengthen an incident or join several into one. ``target``/incidents gets
    the new state; incidents that went into another one are marked as removed.
    Open and closed incidents alike wait in that table for further samples, so
    a restarted stream goes on where it stopped, however late a sample comes.
    """
    seen, incidents = CommitLog(spark, f"{target}/samples"), CommitLog(spark, f"{target}/incidents")
    span = ("started_at", "ended_at")

    def store(batch: DataFrame, batch_id: int) -> None:
        seen.commit(batch.distinct(), f"epoch-{batch_id}", partition_by=["sample_day"])
        arrived = seen.read_log(batches={f"epoch-{batch_id}"})
        # A sample can also describe the blocker of an incident that is already known.
        moments = arrived.select("source_id", F.col("sample_time").alias("_from"), F.col("sample_time").alias("_to")).distinct()
        waits = incident_samples(arrived).select("source_id", F.col("started_at").alias("_from"), F.col("ended_at").alias("_to")).distinct()
        known = _current(incidents, INCIDENT_KEY, INCIDENTS)
        touched = join_overlapping(known, moments.union(waits), ["source_id"], span, ("_from", "_to")).select(*known.columns).distinct().checkpoint()
        periods = touched.select("source_id", *span).union(waits)
        stored = _of_days(seen.read_log(), periods.select(F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at")))))
        times = stored.select("source_id", "sample_time", F.col("sample_time").alias("_until")).distinct()
        within = join_overlapping(periods, times, ["source_id"], span, ("sample_time", "_until")).select("source_id", "sample_time").distinct()
        found = incidents_with_blocker(stored.join(within, ["source_id", "sample_time"], "left_semi").select(*SESSION_COLUMNS).distinct())
        _replace(incidents, INCIDENT_KEY, touched, found, batch_id)

    ensure_checkpoint_dir(spark)
    _run(_read_samples(spark, source, files_per_batch).select(*SESSION_COLUMNS, "sample_day"), store, checkpoint)
    return _finish(incidents, INCIDENT_KEY, INCIDENTS)


STREAM_BLOCKING_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples WHERE blocking_session IS NOT NULL),
g AS (SELECT source_id, sample_time, blocking_session AS blocking_sid, count(DISTINCT sid) AS waiter_count,
             max(seconds_in_wait) AS max_wait_seconds FROM s GROUP BY ALL)
SELECT * FROM g WHERE waiter_count >= 2 OR max_wait_seconds >= 300
"""


def run_stream_blocking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_blocking_alerts")
    return stream_blocking_alerts(
        spark, stream_glob(data_dir, "session_samples"), f"{work}/alerts", f"{work}/_checkpoint"
    )


STREAM_BLOCKING_INCIDENTS_SQL = INCIDENTS_WITH_BLOCKER_SQL


def run_stream_blocking_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_blocking_incidents")
    return stream_blocking_incidents(spark, stream_glob(data_dir, "session_samples"), f"{work}/found", f"{work}/_checkpoint")

"""Review jobs that leave a table behind: the daily slow log, the monthly review and the maintenance worklist."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import latest_rows
from fleetlens.functions.intervals import seconds_between
from fleetlens.operators.capacity import VACUUM_CANDIDATES_SQL, vacuum_due
from fleetlens.operators.indexes import (
    FRAGMENTATION_ACTIONS_SQL,
    INDEX_HEALTH_SWEEP_SQL,
    INDEX_KEY,
    fragmentation_actions,
    index_fragmentation,
    index_health_sweep,
)
from fleetlens.operators.waits import WAIT_EVENT_DELTAS_SQL, wait_event_deltas
from fleetlens.operators.workload import PS_PER_MS, PS_PER_SEC, daily_slow_log_review, once
from fleetlens.plans.commitlog import CommitLog
from fleetlens.session import new_work_dir, read_table


def _write_version(review: DataFrame, target: str, partition: str) -> DataFrame:
    """Write a whole review as the newest version of the table at ``target``, and read that version."""
    table = CommitLog(review.sparkSession, target)
    run = f"run-{uuid4().hex}"
    table.commit(review, run, kind="snapshot", partition_by=[partition])
    return table.read_log(review.schema, {run}).select(*review.columns)


def write_daily_review(log: DataFrame, target: str) -> DataFrame:
    """Write the slow-log review to ``target``, one partition per day, and read it back.

    A late row can change an earlier day, and with it whether a pattern was new
    on later days. So each run writes the whole review as the table's new
    version; readers see the newest complete one, and no row appears twice.
    """
    return _write_version(daily_slow_log_review(log), target, "log_date")


def monthly_performance_review(log: DataFrame, wait_events: DataFrame) -> DataFrame:
    """Statements and waits of every source by month, with their change in percent from the month before.

    ``wait_load`` is the time that sessions waited per second between the
    month's snapshots and the ones before them. Months without a statement and
    without such a snapshot have no row.
    """
    month = ["source_id", "month"]
    ran = once(log, "source_id", "event_time", "timer_wait").groupBy("source_id", F.trunc("event_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("timer_wait") > PS_PER_SEC).alias("slow_executions"),
        (F.avg(F.col("timer_wait").cast("double")) / PS_PER_MS).alias("avg_ms"),
    )
    before = F.lag("snap_time").over(Window.partitionBy("source_id").orderBy("snap_id"))
    snapshots = wait_events.select("source_id", "snap_id", "snap_time").distinct().withColumn("_before", before).where(F.col("_before").isNotNull())
    waited = wait_event_deltas(wait_events).where(F.col("wait_class") != "Idle").groupBy("source_id", "snap_id").agg(F.sum("delta_time_micro").alias("_micro"))
    waits = snapshots.join(waited, ["source_id", "snap_id"], "left").groupBy("source_id", F.trunc("snap_time", "month").alias("month")).agg(
        F.try_divide(F.coalesce(F.sum("_micro"), F.lit(0)) / 1e6, F.sum(seconds_between(F.col("_before"), F.col("snap_time")))).alias("wait_load")
    )
    months = ran.join(waits, month, "full").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("executions", "slow_executions")})
    in_order = Window.partitionBy("source_id").orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)

    def change(value: str) -> Column:
        last = F.when(follows, F.lag(value).over(in_order))
        return F.try_divide((F.col(value) - last) * 100, last)

    return months.select(
        *month, "executions", "slow_executions", "avg_ms", change("avg_ms").alias("avg_ms_change_pct"), "wait_load", change("wait_load").alias("wait_load_change_pct")
    )


MONTHLY_PERFORMANCE_REVIEW_SQL = f"""
WITH l AS (SELECT DISTINCT statement_id, source_id, event_time, timer_wait FROM statement_log),
r AS (SELECT source_id, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS executions,
             count(*) FILTER (timer_wait > 1000000000000) AS slow_executions, avg(timer_wait) / 1e9 AS avg_ms FROM l GROUP BY ALL),
n AS (SELECT *, lag(snap_time) OVER (PARTITION BY source_id ORDER BY snap_id) AS p
      FROM (SELECT DISTINCT source_id, snap_id, snap_time FROM wait_events)),
d AS (SELECT source_id, snap_id, sum(delta_time_micro) AS m FROM ({WAIT_EVENT_DELTAS_SQL}) WHERE wait_class <> 'Idle' GROUP BY ALL),
w AS (SELECT n.source_id, CAST(date_trunc('month', snap_time) AS DATE) AS month,
             coalesce(sum(m), 0) / 1e6 / nullif(sum(date_diff('microsecond', p, snap_time)) / 1e6, 0) AS wait_load
      FROM n LEFT JOIN d USING (source_id, snap_id) WHERE p IS NOT NULL GROUP BY ALL),
m AS (SELECT source_id, month, coalesce(executions, 0) AS executions, coalesce(slow_executions, 0) AS slow_executions, avg_ms, wait_load
      FROM r FULL JOIN w USING (source_id, month))
SELECT m.source_id, m.month, m.executions, m.slow_executions, m.avg_ms, 100 * (m.avg_ms - o.avg_ms) / nullif(o.avg_ms, 0) AS avg_ms_change_pct,
       m.wait_load, 100 * (m.wait_load - o.wait_load) / nullif(o.wait_load, 0) AS wait_load_change_pct
FROM m LEFT JOIN m o ON o.source_id = m.source_id AND o.month = m.month - INTERVAL 1 MONTH
"""


def write_monthly_review(log: DataFrame, wait_events: DataFrame, target: str) -> DataFrame:
    """Write the monthly review to ``target``, one partition per month, and read it back.

    As late rows can change an earlier month, each run writes the table's new version.
    """
    return _write_version(monthly_performance_review(log, wait_events), target, "month")


def run_monthly_performance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review of the stored log and waits under the shared folder and read it back."""
    tables = [read_table(spark, data_dir, t) for t in ("statement_log", "wait_events")]
    return write_monthly_review(*tables, new_work_dir(spark, "monthly_review"))


def maintenance_worklist(
    table_stats: DataFrame, index_stats: DataFrame, catalog: DataFrame, above_pct: float = 20
) -> DataFrame:
    """Tables to vacuum or analyse and indexes to rebuild or reorganise, one row each.

    A vacuum gathers statistics too, so it stands for both. Table rows have no
    index_name.
    """
    stale = (F.col("stale_stats") == "YES") | F.col("last_analyzed").isNull()
    tables = (
        latest_rows(table_stats, "captured_at")
        .withColumn("task", F.when(vacuum_due(), "VACUUM ANALYZE").when(stale, "ANALYZE"))
        .where(F.col("task").isNotNull())
        .select("source_id", "table_name", F.lit(None).cast("string").alias("index_name"), "task", F.col("data_bytes").alias("size_bytes"))
        .distinct()
    )
    fragmented = fragmentation_actions(index_fragmentation(index_stats, catalog)).where(F.col("action") != "NONE")
    emptied = index_health_sweep(catalog, index_stats).where(F.col("pct_deleted") > above_pct)
    due = fragmented.select(*INDEX_KEY, "action").union(emptied.select(*INDEX_KEY, F.lit("REBUILD")))
    # An index named by both reports is rebuilt: REBUILD sorts before REORGANIZE.
    tasks = due.groupBy(*INDEX_KEY).agg(F.min("action").alias("task"))
    sizes = latest_rows(index_stats, "captured_at").groupBy(*INDEX_KEY).agg(F.max("size_bytes").alias("size_bytes"))
    return tables.union(tasks.join(sizes, INDEX_KEY, "left"))


MAINTENANCE_WORKLIST_SQL = f"""
WITH t AS (SELECT DISTINCT t.source_id, t.table_name, CAST(NULL AS VARCHAR) AS index_name,
                  CASE WHEN v.vacuum_due THEN 'VACUUM ANALYZE' WHEN stale_stats = 'YES' OR last_analyzed IS NULL THEN 'ANALYZE' END AS task,
                  data_bytes AS size_bytes
           FROM (SELECT * FROM table_stats QUALIFY rank() OVER (PARTITION BY source_id ORDER BY captured_at DESC) = 1) t
           LEFT JOIN ({VACUUM_CANDIDATES_SQL}) v
             ON v.source_id = t.source_id AND v.schema_name = t.schema_name AND v.table_name = t.table_name),
f AS ({FRAGMENTATION_ACTIONS_SQL}),
h AS ({INDEX_HEALTH_SWEEP_SQL}),
s AS (SELECT DISTINCT source_id, table_name, index_name, size_bytes FROM index_stats
      QUALIFY rank() OVER (PARTITION BY source_id ORDER BY captured_at DESC) = 1),
i AS (SELECT s.source_id, s.table_name, s.index_name,
             CASE WHEN f.action = 'REBUILD' OR h.pct_deleted > 20 THEN 'REBUILD' WHEN f.action = 'REORGANIZE' THEN 'REORGANIZE' END AS task,
             size_bytes
      FROM s LEFT JOIN f ON f.source_id = s.source_id AND f.table_name = s.table_name AND f.index_name = s.index_name
      LEFT JOIN h ON h.source_id = s.source_id AND h.table_name = s.table_name AND h.index_name = s.index_name)
SELECT * FROM t WHERE task IS NOT NULL UNION ALL SELECT * FROM i WHERE task IS NOT NULL
"""


def run_daily_slow_log_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review of the stored log under the shared folder and read it back."""
    return write_daily_review(read_table(spark, data_dir, "statement_log"), new_work_dir(spark, "daily_review"))


def run_maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worklist of the stored tables under the shared folder and read it back."""
    due = maintenance_worklist(*[read_table(spark, data_dir, t) for t in ("table_stats", "index_stats", "index_catalog")])
    path = new_work_dir(spark, "maintenance_worklist")
    due.write.parquet(path)
    return spark.read.parquet(path)

"""Wait-event and file I/O reports over exported counter snapshots.

Counters are cumulative since instance start. "Latest" means each source's
highest ``snap_id`` (or ``captured_at``); it is found with a per-source
maximum joined back, never by sorting a whole source into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import latest_rows, round_ratio, top_k
from fleetlens.functions.sqltext import latest, rr
from fleetlens.session import read_table

WAIT_KEY = ["source_id", "snap_id", "event_name"]


def _non_idle(df: DataFrame) -> DataFrame:
    # ``!= 'Idle'`` also drops NULL classes, as the SQL comparison does.
    return df.where(F.col("wait_class") != "Idle")


def _once(events: DataFrame, *cols: str) -> DataFrame:
    """One row per source, snapshot and event with ``cols``. Rows equal in
    those keys are identical copies; only the kept columns are shuffled."""
    return events.select(*WAIT_KEY, *[c for c in cols if c not in WAIT_KEY]).distinct()


def _guard_zero(c: str):
    return F.when(F.col(c) == 0, F.lit(1)).otherwise(F.col(c))


def top_wait_events(wait_events: DataFrame, k: int = 15) -> DataFrame:
    """Per source, the ``k`` non-idle events with the most time waited at the latest snapshot."""
    snap = _once(
        _non_idle(latest_rows(wait_events, "snap_id")), "wait_class", "total_waits", "total_timeouts", "time_waited_micro"
    )
    out = snap.select(
        "source_id",
        "snap_id",
        "event_name",
        "total_waits",
        "total_timeouts",
        "time_waited_micro",
        round_ratio("time_waited_micro", _guard_zero("total_waits").cast("decimal(38,0)") * 1000, 2, False).alias(
            "average_wait_ms"
        ),
        "wait_class",
    )
    return top_k(out, ["source_id"], [F.desc_nulls_last("time_waited_micro"), F.asc("event_name")], k)


TOP_WAIT_EVENTS_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM {latest('wait_events', 'snap_id', 'x')} WHERE wait_class <> 'Idle')
SELECT source_id, snap_id, event_name, total_waits, total_timeouts, time_waited_micro,
       {rr('time_waited_micro', '(CASE WHEN total_waits = 0 THEN 1 ELSE total_waits END) * 1000', 2)} AS average_wait_ms,
       wait_class
FROM w QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY time_waited_micro DESC NULLS LAST, event_name) <= 15
"""


def latest_snapshot_waits(wait_events: DataFrame, k: int = 10) -> DataFrame:
    """Per source, the ``k`` non-idle events with the most seconds waited in the
    latest snapshot, with average seconds per wait (totals since start, not deltas)."""
    snap = _once(_non_idle(latest_rows(wait_events, "snap_id")), "wait_class", "total_waits", "time_waited_micro")
    out = snap.select(
        "source_id",
        "event_name",
        "wait_class",
        "total_waits",
        round_ratio("time_waited_micro", F.lit(1000000), 2).alias("time_waited_secs"),
        round_ratio(
            "time_waited_micro", _guard_zero("total_waits").cast("decimal(38,0)") * 1000000, 4, False
        ).alias("avg_wait_secs"),
    )
    return top_k(out, ["source_id"], [F.desc_nulls_last("time_waited_secs"), F.asc("event_name")], k)


LATEST_SNAPSHOT_WAITS_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM {latest('wait_events', 'snap_id', 'x')} WHERE wait_class <> 'Idle'),
r AS (SELECT source_id, event_name, wait_class, total_waits,
             {rr('time_waited_micro', '1000000', 2)} AS time_waited_secs,
             {rr('time_waited_micro', '(CASE WHEN total_waits = 0 THEN 1 ELSE total_waits END) * 1000000', 4)} AS avg_wait_secs
      FROM w)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY time_waited_secs DESC NULLS LAST, event_name) <= 10
"""


def wait_event_deltas(wait_events: DataFrame) -> DataFrame:
    """Per-interval increments between consecutive snapshots of each event.

    A changed ``startup_time`` marks a restart: the counters began again from
    zero, so the increment is the current value. The window is per source and
    event, whose length is bounded by the number of snapshots.
    """
    w = _once(
        wait_events, "wait_class", "snap_time", "startup_time", "total_waits", "total_timeouts", "time_waited_micro"
    )
    win = Window.partitionBy("source_id", "event_name").orderBy("snap_id")
    prev = {c: F.lag(c).over(win) for c in ["snap_id", "snap_time", "startup_time", "total_waits", "total_timeouts", "time_waited_micro"]}
    with_prev = w.select(
        "source_id",
        "snap_id",
        "event_name",
        "wait_class",
        "snap_time",
        "startup_time",
        "total_waits",
        "total_timeouts",
        "time_waited_micro",
        *[v.alias(f"_prev_{k}") for k, v in prev.items()],
    ).where(F.col("_prev_snap_id").isNotNull())
    restarted = ~F.col("startup_time").eqNullSafe(F.col("_prev_startup_time"))

    def delta(c: str):
        return F.when(restarted, F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}"))

    return with_prev.select(
        "source_id",
        "snap_id",
        F.col("_prev_snap_id").alias("prev_snap_id"),
        "event_name",
        "wait_class",
        (F.timestamp_diff("MICROSECOND", F.col("_prev_snap_time"), F.col("snap_time")).cast("double") / 1e6).alias(
            "interval_secs"
        ),
        delta("total_waits").alias("delta_waits"),
        delta("total_timeouts").alias("delta_timeouts"),
        delta("time_waited_micro").alias("delta_time_micro"),
        restarted.alias("restarted"),
    )


WAIT_EVENT_DELTAS_SQL = """
WITH w AS (SELECT DISTINCT * FROM wait_events),
p AS (SELECT *, lag(snap_id) OVER win AS p_snap, lag(snap_time) OVER win AS p_time,
             lag(startup_time) OVER win AS p_start, lag(total_waits) OVER win AS p_w,
             lag(total_timeouts) OVER win AS p_t, lag(time_waited_micro) OVER win AS p_m
      FROM w WINDOW win AS (PARTITION BY source_id, event_name ORDER BY snap_id))
SELECT source_id, snap_id, p_snap AS prev_snap_id, event_name, wait_class,
       CAST(date_diff('microsecond', p_time, snap_time) AS DOUBLE) / 1e6 AS interval_secs,
       CASE WHEN startup_time IS DISTINCT FROM p_start THEN total_waits ELSE total_waits - p_w END AS delta_waits,
       CASE WHEN startup_time IS DISTINCT FROM p_start THEN total_timeouts ELSE total_timeouts - p_t END AS delta_timeouts,
       CASE WHEN startup_time IS DISTINCT FROM p_start THEN time_waited_micro ELSE time_waited_micro - p_m END AS delta_time_micro,
       startup_time IS DISTINCT FROM p_start AS restarted
FROM p WHERE p_snap IS NOT NULL
"""


def wait_class_intervals(wait_events: DataFrame) -> DataFrame:
    """Per source and snapshot interval, time waited in each non-idle wait
    class and its share of the interval's waiting, to show when a bottleneck
    began.

    Built on the per-event increments of ``wait_event_deltas`` (so instance
    restarts are handled there); NULL wait classes form their own class. The
    share is over the few class rows of one source and snapshot.
    """
    d = wait_event_deltas(wait_events).where(F.col("wait_class").isNull() | (F.col("wait_class") != "Idle"))
    g = d.groupBy("source_id", "snap_id", "wait_class").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("delta_waits").alias("delta_waits"),
        F.sum("delta_time_micro").alias("delta_time_micro"),
        F.bool_or("restarted").alias("restarted"),
    )
    total = F.sum("delta_time_micro").over(Window.partitionBy("source_id", "snap_id"))
    return g.select(
        "source_id", "snap_id", "wait_class", "events", "delta_waits", "delta_time_micro",
        round_ratio(F.col("delta_time_micro") * 100, total, 2).alias("pct_of_interval"),
        "restarted",
    )


WAIT_CLASS_INTERVALS_SQL = f"""
WITH d AS ({WAIT_EVENT_DELTAS_SQL}),
g AS (SELECT source_id, snap_id, wait_class, count(*) AS events, CAST(sum(delta_waits) AS BIGINT) AS delta_waits,
             CAST(sum(delta_time_micro) AS BIGINT) AS delta_time_micro, bool_or(restarted) AS restarted
      FROM d WHERE wait_class IS NULL OR wait_class <> 'Idle' GROUP BY ALL)
SELECT source_id, snap_id, wait_class, events, delta_waits, delta_time_micro,
       {rr('delta_time_micro * 100', 'sum(delta_time_micro) OVER (PARTITION BY source_id, snap_id)', 2)} AS pct_of_interval,
       restarted
FROM g
"""


def wait_level_shifts(wait_events: DataFrame, least_intervals: int = 3, factor: float = 2.0) -> DataFrame:
    """Where the time waited per second changed its level, for every wait event with enough intervals.

    Each series is cut in two where the levels differ least from the mean of
    their part; both parts have at least ``least_intervals`` intervals. That cut
    has the greatest difference between the parts, which running sums give in
    one pass. ``shifted`` tells whether one mean is above ``factor`` times the other.
    """
    series = ["source_id", "event_name"]
    whole = Window.partitionBy(*series)
    in_order = whole.orderBy("snap_id")
    deltas = wait_event_deltas(wait_events).where((F.col("interval_secs") > 0) & (F.col("wait_class") != "Idle"))
    levels = deltas.select(*series, "snap_id", (F.col("delta_time_micro") / F.col("interval_secs")).alias("level")).select(
        "*", F.row_number().over(in_order).alias("k"), F.count("level").over(whole).alias("n"), F.avg("level").over(whole).alias("mean"),
        F.sum(F.col("level") * F.col("level")).over(whole).alias("squares"),
    )
    apart = F.sum(F.col("level") - F.col("mean")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    allowed = (F.col("k") >= least_intervals) & (F.col("k") <= F.col("n") - least_intervals)
    gains = levels.where(F.col("n") >= 2 * least_intervals).withColumn("_apart", apart).withColumn(
        "gain", F.when(allowed, F.col("_apart") * F.col("_apart") * F.col("n") / (F.col("k") * (F.col("n") - F.col("k"))))
    )
    # Equal cuts may differ by rounding; the first of them counts.
    best = F.max("gain").over(whole) - F.col("squares") * 1e-12
    cut = gains.withColumn("_best", best).withColumn("cut", F.min(F.when(F.col("gain") >= F.col("_best"), F.col("k"))).over(whole))
    later = F.col("k") > F.col("cut")
    means = cut.groupBy(*series).agg(
        F.min(F.when(later, F.col("snap_id"))).alias("shift_snap_id"),
        F.avg(F.when(~later, F.col("level"))).alias("level_before"),
        F.avg(F.when(later, F.col("level"))).alias("level_after"),
    )
    before, after = F.col("level_before"), F.col("level_after")
    return means.withColumn("shifted", (before > after * factor) | (after > before * factor))


WAIT_LEVEL_SHIFTS_SQL = f"""
WITH d AS ({WAIT_EVENT_DELTAS_SQL}),
l AS (SELECT source_id, event_name, snap_id, delta_time_micro / interval_secs AS x,
             row_number() OVER (PARTITION BY source_id, event_name ORDER BY snap_id) AS k,
             count(*) OVER (PARTITION BY source_id, event_name) AS n
      FROM d WHERE interval_secs > 0 AND wait_class <> 'Idle'),
c AS (SELECT c.source_id, c.event_name, c.snap_id, c.k,
             avg(l.x) FILTER (l.k < c.k) AS b, avg(l.x) FILTER (l.k >= c.k) AS a,
             var_pop(l.x) FILTER (l.k < c.k) * (c.k - 1) + var_pop(l.x) FILTER (l.k >= c.k) * (c.n - c.k + 1) AS cost, sum(l.x * l.x) AS e
      FROM l c JOIN l ON l.source_id = c.source_id AND l.event_name = c.event_name
      WHERE c.k > 3 AND c.k <= c.n - 2 GROUP BY c.source_id, c.event_name, c.snap_id, c.k, c.n),
m AS (SELECT *, min(cost) OVER (PARTITION BY source_id, event_name) AS least FROM c)
SELECT source_id, event_name, snap_id AS shift_snap_id, b AS level_before, a AS level_after, a > 2 * b OR b > 2 * a AS shifted
FROM m WHERE cost <= least + e * 1e-12 QUALIFY row_number() OVER (PARTITION BY source_id, event_name ORDER BY k) = 1
"""


def run_wait_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_level_shifts(read_table(spark, data_dir, "wait_events"))


def file_io_latency(storage_files: DataFrame) -> DataFrame:
    """Per data file at the latest capture: counters and centiseconds per read and write."""
    f = latest_rows(storage_files, "captured_at")
    return f.select(
        "source_id",
        "file_no",
        "file_name",
        "phyrds",
        "phywrts",
        "readtim",
        "writetim",
        round_ratio("readtim", "phyrds", 2).alias("avg_read_cs"),
        round_ratio("writetim", "phywrts", 2).alias("avg_write_cs"),
    ).orderBy(F.desc_nulls_last("readtim"), "source_id", "file_no")


FILE_IO_LATENCY_SQL = f"""
SELECT source_id, file_no, file_name, phyrds, phywrts, readtim, writetim,
       {rr('readtim', 'phyrds', 2)} AS avg_read_cs, {rr('writetim', 'phywrts', 2)} AS avg_write_cs
FROM {latest('storage_files', 'captured_at', 'f')}
"""


def run_top_wait_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_wait_events(read_table(spark, data_dir, "wait_events"))


def run_latest_snapshot_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot_waits(read_table(spark, data_dir, "wait_events"))


def run_wait_event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_event_deltas(read_table(spark, data_dir, "wait_events"))


def run_file_io_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_io_latency(read_table(spark, data_dir, "storage_files"))


def run_wait_class_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_class_intervals(read_table(spark, data_dir, "wait_events"))

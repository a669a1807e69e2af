"""Session, wait and blocking reports over sampled session views.

A sample is one source's session list at one ``sample_time``; blockers are
looked up within the same source and sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlens.functions.exprs import latest_rows, round_ratio
from fleetlens.functions.intervals import earlier, join_overlapping, seconds_between
from fleetlens.functions.sqltext import latest, rr
from fleetlens.operators.workload import with_texts
from fleetlens.session import ensure_checkpoint_dir, read_table

SAMPLE = ["source_id", "sample_time"]
SAMPLE_KEY = ["source_id", "sample_time", "sid"]


def distinct_samples(samples: DataFrame, *cols: str) -> DataFrame:
    """One row per source, sample time and session, with ``cols`` (all columns
    when none are named). Rows equal in those keys are identical copies, so a
    distinct over the kept columns (a hash aggregate) removes them, and only
    those columns are shuffled."""
    if not cols:
        return samples.distinct()
    return samples.select(*SAMPLE_KEY, *[c for c in cols if c not in SAMPLE_KEY]).distinct()


def active_session_waits(samples: DataFrame) -> DataFrame:
    """Active, named sessions waiting on non-idle events at each source's latest sample."""
    s = latest_rows(samples, "sample_time")
    s = s.where(
        (F.col("status") == "ACTIVE") & F.col("username").isNotNull() & (F.col("wait_class") != "Idle")
    )
    return s.select(
        "source_id", "sid", "serial_no", "username", "status", "program", "module", "event",
        "wait_class", "seconds_in_wait", "sql_id",
    ).distinct().orderBy(F.desc_nulls_last("seconds_in_wait"), "source_id", "sid")


ACTIVE_SESSION_WAITS_SQL = f"""
SELECT DISTINCT source_id, sid, serial_no, username, status, program, module, event, wait_class,
       seconds_in_wait, sql_id
FROM {latest('session_samples', 'sample_time', 's')}
WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class <> 'Idle'
"""


def blocking_sessions(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Each waiting session beside its blocker (one hop) and the blocker's statement.

    Only the texts of blocking statements are shuffled, each once per task.
    """
    s = distinct_samples(samples, "blocking_session", "username", "event", "seconds_in_wait", "status", "sql_id")
    waiters = s.where(F.col("blocking_session").isNotNull()).select(
        *SAMPLE,
        F.col("blocking_session").alias("blocking_sid"),
        F.col("sid").alias("waiting_sid"),
        F.col("username").alias("waiting_user"),
        F.col("event").alias("wait_event"),
        F.col("seconds_in_wait").alias("wait_seconds"),
    )
    blockers = s.select(
        *SAMPLE,
        F.col("sid").alias("blocking_sid"),
        F.col("username").alias("blocking_user"),
        F.col("status").alias("blocking_status"),
        F.col("sql_id").alias("_blocker_sql_id"),
    )
    pairs = waiters.join(blockers, [*SAMPLE, "blocking_sid"], "inner")
    # The text comes from the source's own log, so a statement that it lacks has none.
    return with_texts(pairs.withColumnRenamed("_blocker_sql_id", "sql_id"), log, ["source_id", "sql_id"], F.col("sql_text"), "blocking_sql").select(
        "source_id", "sample_time", "blocking_sid", "blocking_user", "blocking_status",
        "waiting_sid", "waiting_user", "wait_event", "wait_seconds", "blocking_sql",
    )


BLOCKING_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples),
t AS (SELECT source_id, sql_id, any_value(sql_text) AS sql_text FROM statement_log GROUP BY ALL)
SELECT w.source_id, w.sample_time, b.sid AS blocking_sid, b.username AS blocking_user, b.status AS blocking_status,
       w.sid AS waiting_sid, w.username AS waiting_user, w.event AS wait_event, w.seconds_in_wait AS wait_seconds,
       t.sql_text AS blocking_sql
FROM s w JOIN s b ON w.source_id = b.source_id AND w.sample_time = b.sample_time AND w.blocking_session = b.sid
LEFT JOIN t ON t.source_id = b.source_id AND t.sql_id = b.sql_id
"""


def blocking_chains(samples: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root blocker, chain depth and deadlock cycles for every blocked session.

    Pointer doubling: each blocked session holds a target and the number of
    links to it; every round replaces an unfinished target by its target's
    target, so a chain of length L finishes in about log2(L) rounds. A target
    that is absent from the sample or unblocked ends the chain. A path still
    unfinished after at least as many links as the sample has sessions has
    visited some session twice: it is a cycle. Each round is one distributed
    join, checkpointed to cut the plan's lineage.
    """
    spark = samples.sparkSession
    ensure_checkpoint_dir(spark)
    s = distinct_samples(samples, "blocking_session")
    sizes = s.groupBy(*SAMPLE).agg(F.count(F.lit(1)).alias("_n"))
    nodes = s.select(
        *SAMPLE, F.col("sid").alias("target"), F.col("blocking_session").alias("_tb"), F.lit(True).alias("_p")
    )
    start = (
        s.where(F.col("blocking_session").isNotNull())
        .select(*SAMPLE, "sid", F.col("blocking_session").alias("target"), F.lit(1).alias("dist"))
        .join(nodes, [*SAMPLE, "target"], "left")
        .join(sizes, SAMPLE, "inner")
    )
    status = (
        F.when(F.col("_p").isNull(), "absent")
        .when(F.col("_tb").isNull(), "root")
        .when(F.col("dist") >= F.col("_n"), "cycle")
        .otherwise("open")
    )
    chains = start.select(*SAMPLE, "sid", "target", "dist", "_n", status.alias("status")).checkpoint()
    for _ in range(max_rounds):
        if chains.where(F.col("status") == "open").limit(1).count() == 0:
            break
        nxt = chains.select(
            *SAMPLE,
            F.col("sid").alias("target"),
            F.col("target").alias("_bt"),
            F.col("dist").alias("_bd"),
            F.col("status").alias("_bs"),
        )
        stepped = (
            chains.where(F.col("status") == "open")
            .join(nxt, [*SAMPLE, "target"], "inner")
            .select(
                *SAMPLE,
                "sid",
                F.col("_bt").alias("target"),
                (F.col("dist") + F.col("_bd")).alias("dist"),
                "_n",
                F.when((F.col("_bs") == "open") & (F.col("dist") + F.col("_bd") >= F.col("_n")), "cycle")
                .otherwise(F.col("_bs"))
                .alias("status"),
            )
        )
        chains = chains.where(F.col("status") != "open").unionByName(stepped).checkpoint()
    done = F.col("status").isin("root", "absent")
    return chains.select(
        *SAMPLE,
        "sid",
        F.when(done, F.col("target")).alias("root_sid"),
        F.when(done, F.col("dist")).cast("int").alias("depth"),
        F.when(done, F.col("status") == "root").alias("root_present"),
        (F.col("status") == "cycle").alias("in_cycle"),
    )


def session_wait_profile(samples: DataFrame) -> DataFrame:
    """Share of active sampled session time per wait class and event in each source.

    Rows with NULL wait class are kept as their own class. The per-source
    totals are sums over the (small) grouped rows.
    """
    s = distinct_samples(samples, "status", "wait_class", "event").where(
        (F.col("status") == "ACTIVE") & (F.col("wait_class").isNull() | (F.col("wait_class") != "Idle"))
    )
    g = s.groupBy("source_id", "wait_class", "event").agg(F.count(F.lit(1)).alias("samples"))
    total = F.sum("samples").over(Window.partitionBy("source_id"))
    return g.select(
        "source_id", "wait_class", "event", "samples",
        round_ratio(F.col("samples") * 100, total, 2).alias("pct_of_source"),
    )


SESSION_WAIT_PROFILE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM session_samples WHERE status = 'ACTIVE' AND (wait_class IS NULL OR wait_class <> 'Idle')),
g AS (SELECT source_id, wait_class, event, count(*) AS samples FROM s GROUP BY ALL)
SELECT source_id, wait_class, event, samples,
       {rr('samples * 100', 'sum(samples) OVER (PARTITION BY source_id)', 2)} AS pct_of_source FROM g
"""


def incident_samples(samples: DataFrame) -> DataFrame:
    """(source_id, sample_time, started_at, ended_at): the samples with blocked sessions, each with its incident.

    Each blocked row is a wait that ends at its sample. Waits that overlap or
    touch form one incident. All waits of one sample end together, so they are
    first merged into one row per sample; only those rows are put in order.
    """
    blocked = samples.where(F.col("blocking_session").isNotNull())
    lasted = F.greatest(F.coalesce("seconds_in_wait", F.lit(0)), F.lit(0))
    spans = blocked.groupBy(*SAMPLE).agg(F.max(lasted).alias("_secs")).select(
        *SAMPLE, (F.col("sample_time") - F.make_dt_interval(secs=F.col("_secs"))).alias("_start")
    )
    order = Window.partitionBy("source_id").orderBy("_start", "sample_time")
    until = F.max("sample_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("_start") > F.col("_until"), F.lit(True))
    merged = spans.withColumn("_until", until).withColumn("_incident", F.count_if(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("source_id", "_incident")
    return merged.select(*SAMPLE, F.min("_start").over(whole).alias("started_at"), F.max("sample_time").over(whole).alias("ended_at"))


def blocking_incidents(samples: DataFrame) -> DataFrame:
    """Periods in which sessions of a source were blocked, with the main blocker."""
    incident = ["source_id", "started_at", "ended_at"]
    blocked = samples.where(F.col("blocking_session").isNotNull()).select(*SAMPLE_KEY, "blocking_session")
    waits = blocked.join(incident_samples(samples), SAMPLE).select(*incident, "sid", "blocking_session").distinct()
    sessions = waits.groupBy(*incident).agg(F.count_distinct("sid").alias("blocked_sessions"))
    blockers = (
        waits.groupBy(*incident, "blocking_session").agg(F.count("sid").alias("_held"))
        .groupBy(*incident)
        .agg(
            F.count(F.lit(1)).alias("blockers"),
            F.max_by("blocking_session", F.struct("_held", -F.col("blocking_session"))).alias("main_blocker"),
        )
    )
    return sessions.join(blockers, incident).select(
        *incident, seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_secs"), "blocked_sessions", "blockers", "main_blocker"
    )


BLOCKING_INCIDENTS_SQL = """
WITH w AS (SELECT DISTINCT source_id, sid, blocking_session AS b, sample_time AS e,
                  sample_time - to_seconds(greatest(coalesce(seconds_in_wait, 0), 0)) AS s
           FROM session_samples WHERE blocking_session IS NOT NULL),
o AS (SELECT *, max(e) OVER (PARTITION BY source_id ORDER BY s, e, sid, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS u FROM w),
i AS (SELECT *, sum(CASE WHEN s <= u THEN 0 ELSE 1 END) OVER (PARTITION BY source_id ORDER BY s, e, sid, b ROWS UNBOUNDED PRECEDING) AS n FROM o),
m AS (SELECT source_id, n, b FROM i GROUP BY source_id, n, b
      QUALIFY row_number() OVER (PARTITION BY source_id, n ORDER BY count(DISTINCT sid) DESC, b) = 1)
SELECT source_id, min(s) AS started_at, max(e) AS ended_at, date_diff('microsecond', min(s), max(e)) / 1e6 AS duration_secs,
       count(DISTINCT sid) AS blocked_sessions, count(DISTINCT i.b) AS blockers, any_value(m.b) AS main_blocker
FROM i JOIN m USING (source_id, n) GROUP BY source_id, n
"""


def incidents_with_blocker(samples: DataFrame) -> DataFrame:
    """Blocking incidents with the session of the main blocker, as last seen while others waited for it.

    The session columns are NULL if the blocker is in none of these samples.
    """
    incidents = blocking_incidents(samples).drop("blockers")
    key = ["source_id", "started_at"]
    held = samples.where(F.col("blocking_session").isNotNull()).select(*SAMPLE, F.col("blocking_session").alias("main_blocker")).distinct()
    held = held.join(incident_samples(samples).drop("ended_at"), SAMPLE).join(incidents.select(*key, "main_blocker"), [*key, "main_blocker"])
    seen = samples.select(*SAMPLE, F.col("sid").alias("main_blocker"), F.struct("serial_no", "username", "program", "sql_id").alias("_session"))
    last = held.join(seen, [*SAMPLE, "main_blocker"]).groupBy(*key).agg(F.max_by("_session", "sample_time").alias("_session"))
    return incidents.join(last, key, "left").select(
        *incidents.columns, *[F.col(f"_session.{c}").alias(f"blocker_{c}") for c in ("serial_no", "username", "program", "sql_id")]
    )


INCIDENTS_WITH_BLOCKER_SQL = f"""
WITH i AS ({BLOCKING_INCIDENTS_SQL}),
s AS (SELECT DISTINCT * FROM session_samples)
SELECT i.source_id, started_at, ended_at, duration_secs, blocked_sessions, main_blocker, b.serial_no AS blocker_serial_no,
       b.username AS blocker_username, b.program AS blocker_program, b.sql_id AS blocker_sql_id
FROM i LEFT JOIN (
    SELECT i.source_id, i.started_at, b.* EXCLUDE (source_id)
    FROM i JOIN s w ON w.source_id = i.source_id AND w.blocking_session = i.main_blocker AND w.sample_time BETWEEN i.started_at AND i.ended_at
    JOIN s b ON b.source_id = w.source_id AND b.sample_time = w.sample_time AND b.sid = w.blocking_session
    QUALIFY row_number() OVER (PARTITION BY i.source_id, i.started_at ORDER BY b.sample_time DESC) = 1
) b USING (source_id, started_at)
"""


def statements_during_incidents(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Statements that ran while a blocking incident lasted, marked if their text was seen waiting or blocking in it."""
    incident = ["source_id", "started_at"]
    of_sample = incident_samples(samples)
    ran = log.select("source_id", "statement_id", "sql_id", "event_time", "timer_wait").distinct().select(
        "source_id", "statement_id", "sql_id", "event_time", earlier(F.col("event_time"), F.expr("timer_wait div 1000000")).alias("_began")
    )
    during = join_overlapping(of_sample.select(*incident, "ended_at").distinct(), ran, ["source_id"], ("started_at", "ended_at"), ("_began", "event_time"))

    waits = samples.where(F.col("blocking_session").isNotNull()).select(*SAMPLE, "sql_id", "blocking_session")
    blockers = waits.select(*SAMPLE, F.col("blocking_session").alias("sid")).distinct().join(samples.select(*SAMPLE_KEY, "sql_id"), SAMPLE_KEY)
    seen = waits.select(*SAMPLE, "sql_id", F.lit(True).alias("_waits")).union(blockers.select(*SAMPLE, "sql_id", F.lit(False)))
    marks = seen.join(of_sample, SAMPLE).groupBy(*incident, "sql_id").agg(F.bool_or("_waits").alias("_waited"), F.bool_or(~F.col("_waits")).alias("_blocked"))
    shared = seconds_between(F.greatest("started_at", "_began"), F.least("ended_at", "event_time"))
    return during.join(marks, [*incident, "sql_id"], "left").select(
        *incident, "statement_id", "sql_id", "event_time", shared.alias("overlap_secs"),
        F.coalesce("_waited", F.lit(False)).alias("was_waiting"), F.coalesce("_blocked", F.lit(False)).alias("was_blocking"),
    )


STATEMENTS_DURING_INCIDENTS_SQL = f"""
WITH i AS ({BLOCKING_INCIDENTS_SQL}),
s AS (SELECT DISTINCT * FROM session_samples),
l AS (SELECT DISTINCT source_id, statement_id, sql_id, event_time,
             event_time - to_microseconds(greatest(coalesce(timer_wait, 0), 0) // 1000000) AS began FROM statement_log),
w AS (SELECT i.source_id, i.started_at, s.sample_time, s.sql_id, s.blocking_session FROM i JOIN s
      ON s.source_id = i.source_id AND s.sample_time BETWEEN i.started_at AND i.ended_at AND s.blocking_session IS NOT NULL),
b AS (SELECT w.source_id, w.started_at, s.sql_id FROM w JOIN s
      ON s.source_id = w.source_id AND s.sample_time = w.sample_time AND s.sid = w.blocking_session)
SELECT i.source_id, i.started_at, l.statement_id, l.sql_id, l.event_time,
       date_diff('microsecond', greatest(i.started_at, l.began), least(i.ended_at, l.event_time)) / 1e6 AS overlap_secs,
       (i.source_id, i.started_at, l.sql_id) IN (SELECT (source_id, started_at, sql_id) FROM w WHERE sql_id IS NOT NULL) AS was_waiting,
       (i.source_id, i.started_at, l.sql_id) IN (SELECT (source_id, started_at, sql_id) FROM b WHERE sql_id IS NOT NULL) AS was_blocking
FROM i JOIN l ON l.source_id = i.source_id AND l.began <= i.ended_at AND l.event_time >= i.started_at
"""


def run_statements_during_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements_during_incidents(read_table(spark, data_dir, "session_samples"), read_table(spark, data_dir, "statement_log"))


def run_active_session_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_session_waits(read_table(spark, data_dir, "session_samples"))


def run_blocking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_sessions(read_table(spark, data_dir, "session_samples"), read_table(spark, data_dir, "statement_log"))


def run_blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_chains(read_table(spark, data_dir, "session_samples"))


def run_session_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_wait_profile(read_table(spark, data_dir, "session_samples"))


def run_blocking_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_incidents(read_table(spark, data_dir, "session_samples"))

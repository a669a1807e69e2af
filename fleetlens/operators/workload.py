"""Workload reports over the fleet's statement log.

Every group, join and top-k includes ``source_id``. A statement shipped twice
arrives as identical copies, so copies are removed by ``statement_id`` before
anything is counted; only the columns a report needs travel through that
shuffle. Texts and patterns are joined on ``sql_id`` afterwards, each distinct
text once. Aggregates are partial on the map side, so a hot
statement or a busy source is combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import (
    DEC0,
    as_col,
    digest_text,
    ps_to_ms,
    round_ratio,
    schema_key,
    top_k,
)
from fleetlens.functions.sqltext import digest, rr
from fleetlens.session import ensure_checkpoint_dir, read_table

PS_PER_SEC = 10**12
PS_PER_MS = 10**9


def once(log: DataFrame, *cols: str) -> DataFrame:
    """One row per ``statement_id``, keeping ``cols``.

    Rows equal in ``statement_id`` are identical copies, so a distinct over
    the kept columns removes them; it plans as a hash aggregate (combined on
    the map side) rather than a sort-based one.
    """
    keep = ["statement_id", *[c for c in cols if c != "statement_id"]]
    return log.select(*keep).distinct()


def dsum(c: str | Column) -> Column:
    """Exact sum of a bigint column as DECIMAL, safe from 64-bit overflow."""
    return F.sum(as_col(c).cast("decimal(20,0)"))


#: Keys of chosen statements that are sent to all tasks, about 20 bytes each; more are joined by a shuffle.
BROADCAST_KEYS = 200_000


def with_texts(chosen: DataFrame, log: DataFrame, key: list[str], text: Column, name: str) -> DataFrame:
    """The chosen statements with their text from the log as column `name`, or NULL if the log lacks it.

    The log is first reduced to the chosen statements in its own tasks, so only
    their texts are shuffled. The choice is made once and kept in the shared folder.
    """
    ensure_checkpoint_dir(log.sparkSession)
    chosen = chosen.checkpoint()
    wanted = chosen.select(*key).distinct()
    if chosen.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return chosen.join(log.join(wanted, key, "left_semi").select(*key, text.alias(name)).distinct(), key, "left").select(*chosen.columns, name)


# ---------------------------------------------------------------- top statements


def top_sql_by_elapsed(log: DataFrame, more_than: int = 5, k: int = 10) -> DataFrame:
    """Per source, the ``k`` statements run more than ``more_than`` times with
    the highest average elapsed time (picoseconds to seconds)."""
    stmts = once(log, "source_id", "sql_id", "timer_wait", "disk_reads", "buffer_gets")
    g = stmts.groupBy("source_id", "sql_id").agg(
        F.count(F.lit(1)).alias("executions"),
        dsum("timer_wait").alias("_elapsed"),
        F.sum("disk_reads").alias("disk_reads"),
        dsum("buffer_gets").alias("_gets"),
    )
    g = g.where(F.col("executions") > more_than).select(
        "source_id",
        "sql_id",
        round_ratio("_elapsed", F.lit(PS_PER_SEC), 2).alias("elapsed_secs"),
        "executions",
        round_ratio("_elapsed", F.col("executions").cast(DEC0) * PS_PER_SEC, 2).alias("avg_elapsed_secs"),
        "disk_reads",
        F.col("_gets").cast("long").alias("buffer_gets"),
        round_ratio("_gets", "executions", 0).alias("bufgets_per_exec"),
    )
    best = top_k(g, ["source_id"], [F.desc_nulls_last("avg_elapsed_secs"), F.asc("sql_id")], k)
    return with_texts(best, log, ["sql_id"], F.substring("sql_text", 1, 100), "sql_text_prefix")


TOP_SQL_BY_ELAPSED_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM statement_log),
g AS (SELECT source_id, sql_id, count(*) AS executions, sum(timer_wait) AS el,
             sum(disk_reads) AS disk_reads, sum(buffer_gets) AS gets, any_value(substring(sql_text, 1, 100)) AS p
      FROM s GROUP BY source_id, sql_id HAVING count(*) > 5),
r AS (SELECT source_id, sql_id, {rr('el', '1000000000000', 2)} AS elapsed_secs, executions,
             {rr('el', 'executions * 1000000000000', 2)} AS avg_elapsed_secs,
             CAST(disk_reads AS BIGINT) AS disk_reads, CAST(gets AS BIGINT) AS buffer_gets,
             {rr('gets', 'executions', 0)} AS bufgets_per_exec, p AS sql_text_prefix FROM g)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source_id
  ORDER BY avg_elapsed_secs DESC NULLS LAST, sql_id) <= 10
"""


def statement_texts(log: DataFrame) -> DataFrame:
    """(sql_id, sql_text), each text once: ``sql_id`` is a hash of the text.

    Repeats are dropped before the shuffle, so it carries each text at most
    once per task, however often the statement ran.
    """
    return log.select("sql_id", "sql_text").distinct()


def top_sql_by_disk_reads(log: DataFrame, reads: int = 1000, execs: int = 10, k: int = 20) -> DataFrame:
    """Per source, the ``k`` frequent statements with the most disk reads per execution."""
    stmts = once(log, "source_id", "sql_id", "disk_reads", "buffer_gets")
    g = (
        stmts.groupBy("source_id", "sql_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            dsum("disk_reads").alias("_reads"),
            dsum("buffer_gets").alias("_gets"),
        )
        .where((F.col("_reads") > reads) & (F.col("executions") > execs))
        .withColumn("reads_per_exec", round_ratio("_reads", "executions", 2))
        .withColumn("gets_per_exec", round_ratio("_gets", "executions", 2))
    )
    best = top_k(g, ["source_id"], [F.desc_nulls_last("reads_per_exec"), F.asc("sql_id")], k)
    return with_texts(best, log, ["sql_id"], F.col("sql_text"), "sql_text").select(
        "source_id",
        "sql_id",
        "sql_text",
        "executions",
        F.col("_reads").cast("long").alias("disk_reads"),
        F.col("_gets").cast("long").alias("buffer_gets"),
        "reads_per_exec",
        "gets_per_exec",
    )


TOP_SQL_BY_DISK_READS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM statement_log),
g AS (SELECT source_id, sql_id, any_value(sql_text) AS sql_text, count(*) AS executions,
             sum(disk_reads) AS r, sum(buffer_gets) AS b
      FROM s GROUP BY source_id, sql_id HAVING sum(disk_reads) > 1000 AND count(*) > 10)
SELECT source_id, sql_id, sql_text, executions, CAST(r AS BIGINT) AS disk_reads, CAST(b AS BIGINT) AS buffer_gets,
       {rr('r', 'executions', 2)} AS reads_per_exec, {rr('b', 'executions', 2)} AS gets_per_exec
FROM g QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY reads_per_exec DESC NULLS LAST, sql_id) <= 20
"""

# ---------------------------------------------------------------- digests


def patterns(log: DataFrame) -> DataFrame:
    """(sql_id, digest_text): each distinct text is normalised once."""
    return statement_texts(log).select("sql_id", digest_text().alias("digest_text"))


def _digest_groups(log: DataFrame) -> DataFrame:
    """Digest totals per source, schema and pattern, with the timed-row count.

    Runs are totalled per statement before patterns are joined, so neither
    texts nor patterns are shuffled with every run.
    """
    stmts = once(
        log.withColumn("schema_key", schema_key()),
        "source_id", "schema_key", "sql_id", "timer_wait", "rows_examined", "rows_sent", "event_time",
    )
    totals = stmts.groupBy("source_id", "schema_key", "sql_id").agg(
        F.count(F.lit(1)).alias("executions"),
        dsum("timer_wait").alias("_sum_timer"),
        F.count("timer_wait").alias("_timed"),
        F.max("timer_wait").alias("max_timer_wait"),
        F.sum("rows_examined").alias("sum_rows_examined"),
        F.sum("rows_sent").alias("sum_rows_sent"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return totals.join(patterns(log), "sql_id").groupBy("source_id", "schema_key", "digest_text").agg(
        F.sum("executions").alias("executions"),
        F.sum("_sum_timer").alias("_sum_timer"),
        F.sum("_timed").alias("_timed"),
        F.max("max_timer_wait").alias("max_timer_wait"),
        F.sum("sum_rows_examined").alias("sum_rows_examined"),
        F.sum("sum_rows_sent").alias("sum_rows_sent"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("distinct_sql_ids"),
    )


def _rollup_columns(g: DataFrame) -> DataFrame:
    return g.select(
        "source_id",
        "schema_key",
        "digest_text",
        "executions",
        F.col("_sum_timer").cast("long").alias("sum_timer_wait"),
        (F.col("_sum_timer").cast("double") / F.col("_timed")).alias("avg_timer_wait"),
        "max_timer_wait",
        "sum_rows_examined",
        "sum_rows_sent",
        "first_seen",
        "last_seen",
        "distinct_sql_ids",
    )


def digest_rollup(log: DataFrame) -> DataFrame:
    """Statements rolled up to normalised patterns per source and schema.

    Literals become ``?``, blanks collapse and the text is upper-cased, so
    texts differing only in literals, case or spacing share a digest.
    """
    return _rollup_columns(_digest_groups(log))


_DIGEST_CTE = f"""
s AS (SELECT DISTINCT * FROM statement_log),
d AS (SELECT source_id, lower(schema_name) AS schema_key, {digest()} AS digest_text, sql_id,
             timer_wait, rows_examined, rows_sent, event_time FROM s),
g AS (SELECT source_id, schema_key, digest_text, count(*) AS executions, sum(timer_wait) AS st,
             count(timer_wait) AS nt, max(timer_wait) AS max_timer_wait,
             CAST(sum(rows_examined) AS BIGINT) AS sum_rows_examined, CAST(sum(rows_sent) AS BIGINT) AS sum_rows_sent,
             min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT sql_id) AS distinct_sql_ids
      FROM d GROUP BY ALL)
"""

DIGEST_ROLLUP_SQL = f"""
WITH {_DIGEST_CTE}
SELECT source_id, schema_key, digest_text, executions, CAST(st AS BIGINT) AS sum_timer_wait,
       CAST(st AS DOUBLE) / NULLIF(nt, 0) AS avg_timer_wait, max_timer_wait, sum_rows_examined, sum_rows_sent,
       first_seen, last_seen, distinct_sql_ids FROM g
"""


def top_statement_digests(log: DataFrame, schema: str = "companydb", k: int = 10) -> DataFrame:
    """Per source, the ``k`` patterns of one schema with the highest average
    latency; the timer is picoseconds, so ``/ 1e9`` gives milliseconds."""
    g = _digest_groups(log).where(F.col("schema_key") == schema.lower())
    out = g.select(
        "source_id",
        "digest_text",
        "executions",
        round_ratio("_sum_timer", F.col("_timed").cast(DEC0) * PS_PER_MS, 3).alias("avg_ms"),
        round_ratio("max_timer_wait", F.lit(PS_PER_MS), 3).alias("max_ms"),
        F.col("sum_rows_examined").alias("rows_examined"),
        F.col("sum_rows_sent").alias("rows_returned"),
    )
    return top_k(out, ["source_id"], [F.desc_nulls_last("avg_ms"), F.asc("digest_text")], k)


TOP_STATEMENT_DIGESTS_SQL = f"""
WITH {_DIGEST_CTE},
r AS (SELECT source_id, digest_text, executions,
             CASE WHEN nt > 0 THEN {rr('st', 'nt * 1000000000', 3)} END AS avg_ms,
             {rr('max_timer_wait', '1000000000', 3)} AS max_ms,
             sum_rows_examined AS rows_examined, sum_rows_sent AS rows_returned
      FROM g WHERE schema_key = 'companydb')
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source_id
  ORDER BY avg_ms DESC NULLS LAST, digest_text) <= 10
"""


def literal_heavy_digests(log: DataFrame, min_texts: int = 10) -> DataFrame:
    """Patterns run under at least ``min_texts`` distinct statement ids: inlined
    literals that bind variables would share."""
    return (
        digest_rollup(log)
        .where(F.col("distinct_sql_ids") >= min_texts)
        .select("source_id", "schema_key", "digest_text", "distinct_sql_ids", "executions")
    )


LITERAL_HEAVY_DIGESTS_SQL = f"""
WITH {_DIGEST_CTE}
SELECT source_id, schema_key, digest_text, distinct_sql_ids, executions FROM g WHERE distinct_sql_ids >= 10
"""


def digest_latency_regressions(
    log: DataFrame, split: str = "2026-11-15 00:00:00", min_execs: int = 5
) -> DataFrame:
    """Patterns whose average latency more than doubled from before ``split`` to after.

    The doubling test is exact (cross-multiplied decimal sums); the reported
    averages are doubles.
    """
    at = dt.datetime.fromisoformat(split)
    timed = log.where(F.col("timer_wait").isNotNull()).withColumn("schema_key", schema_key())
    before = F.col("event_time") < F.lit(at)
    totals = once(timed, "source_id", "schema_key", "sql_id", "timer_wait", "event_time").groupBy("source_id", "schema_key", "sql_id").agg(
        F.count(F.when(before, 1)).alias("before_execs"),
        F.count(F.when(~before, 1)).alias("after_execs"),
        dsum(F.when(before, F.col("timer_wait"))).alias("_bs"),
        dsum(F.when(~before, F.col("timer_wait"))).alias("_as"),
    )
    g = totals.join(patterns(log), "sql_id").groupBy("source_id", "schema_key", "digest_text").agg(
        *[F.sum(c).alias(c) for c in ("before_execs", "after_execs")],
        *[F.sum(F.col(c).cast("decimal(24,0)")).alias(c) for c in ("_bs", "_as")],
    )
    g = g.where(
        (F.col("before_execs") >= min_execs)
        & (F.col("after_execs") >= min_execs)
        & (F.col("_bs") > 0)
        & (F.col("_as") * F.col("before_execs") > F.col("_bs") * F.col("after_execs") * 2)
    )
    b_ms = F.col("_bs").cast("double") / F.col("before_execs") / F.lit(1e9)
    a_ms = F.col("_as").cast("double") / F.col("after_execs") / F.lit(1e9)
    return g.select(
        "source_id",
        "schema_key",
        "digest_text",
        "before_execs",
        "after_execs",
        b_ms.alias("before_avg_ms"),
        a_ms.alias("after_avg_ms"),
        (a_ms / b_ms).alias("slowdown"),
    )


DIGEST_LATENCY_REGRESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM statement_log WHERE timer_wait IS NOT NULL),
d AS (SELECT source_id, lower(schema_name) AS schema_key, {digest()} AS digest_text, timer_wait,
             event_time < TIMESTAMP '2026-11-15 00:00:00' AS b FROM s),
g AS (SELECT source_id, schema_key, digest_text, count(*) FILTER (WHERE b) AS before_execs,
             count(*) FILTER (WHERE NOT b) AS after_execs,
             sum(timer_wait) FILTER (WHERE b) AS bs, sum(timer_wait) FILTER (WHERE NOT b) AS a_s
      FROM d GROUP BY ALL),
f AS (SELECT *, CAST(bs AS DOUBLE) / before_execs / 1e9 AS before_avg_ms,
             CAST(a_s AS DOUBLE) / after_execs / 1e9 AS after_avg_ms FROM g
      WHERE before_execs >= 5 AND after_execs >= 5 AND bs > 0 AND a_s * before_execs > 2 * bs * after_execs)
SELECT source_id, schema_key, digest_text, before_execs, after_execs, before_avg_ms, after_avg_ms,
       after_avg_ms / before_avg_ms AS slowdown FROM f
"""


def statement_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile latency (ms) per pattern.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, combined
    map-side, so a hot pattern never gathers its values in one task. The rank
    error is at most n / ``accuracy``; small groups are exact.
    """
    timed = log.where(F.col("timer_wait").isNotNull()).withColumn("schema_key", schema_key())
    stmts = once(timed, "source_id", "schema_key", "sql_id", "timer_wait")
    g = stmts.join(patterns(log), "sql_id").groupBy("source_id", "schema_key", "digest_text").agg(
        F.count(F.lit(1)).alias("timed_execs"),
        F.percentile_approx("timer_wait", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return g.select(
        "source_id",
        "schema_key",
        "digest_text",
        "timed_execs",
        *[(F.col("_p")[i].cast("double") / F.lit(1e9)).alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])],
    )


STATEMENT_LATENCY_PERCENTILES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM statement_log WHERE timer_wait IS NOT NULL),
d AS (SELECT source_id, lower(schema_name) AS schema_key, {digest()} AS digest_text, timer_wait FROM s),
g AS (SELECT source_id, schema_key, digest_text, count(*) AS n, list_sort(list(timer_wait)) AS v FROM d GROUP BY ALL)
SELECT source_id, schema_key, digest_text, n AS timed_execs,
       v[CAST(ceil(0.5 * n) AS BIGINT)] / 1e9 AS p50_ms,
       v[CAST(ceil(0.95 * n) AS BIGINT)] / 1e9 AS p95_ms,
       v[CAST(ceil(0.99 * n) AS BIGINT)] / 1e9 AS p99_ms FROM g
"""

# ---------------------------------------------------------------- slow log


def slow_statements(log: DataFrame, secs: float = 1, include_unindexed: bool = True) -> DataFrame:
    """Statements over ``secs`` seconds or run without an index, with the reason.

    The test is row-local, so it runs before copies are removed and only
    flagged rows are shuffled.
    """
    threshold = int(round(secs * PS_PER_SEC))
    slow = F.col("timer_wait") > F.lit(threshold)
    unindexed = (F.col("used_index") == F.lit(False)) if include_unindexed else F.lit(False)
    flagged = log.where(slow | unindexed)
    out = once(flagged, "source_id", "event_time", "schema_name", "sql_id", "timer_wait", "used_index")
    reason = F.concat_ws(
        ",", F.when(slow, F.lit("SLOW")), F.when(F.coalesce(unindexed, F.lit(False)), F.lit("NO_INDEX"))
    )
    return out.select(
        "statement_id", "source_id", "event_time", "schema_name", "sql_id", "timer_wait", "used_index",
        reason.alias("reason"),
    )


SLOW_STATEMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM statement_log)
SELECT statement_id, source_id, event_time, schema_name, sql_id, timer_wait, used_index,
       concat_ws(',', CASE WHEN timer_wait > 1000000000000 THEN 'SLOW' END,
                      CASE WHEN used_index = false THEN 'NO_INDEX' END) AS reason
FROM s WHERE timer_wait > 1000000000000 OR used_index = false
"""


def daily_slow_log_review(log: DataFrame, secs: float = 1) -> DataFrame:
    """Per day and pattern, runs over ``secs`` seconds or without an index, and
    whether the pattern is new: not run at all, slow or not, on an earlier day."""
    runs = once(
        log.withColumn("schema_key", schema_key()), "event_time", "source_id", "schema_key", "sql_id", "timer_wait", "used_index"
    ).withColumn("log_date", F.to_date("event_time"))
    totals = runs.groupBy("log_date", "source_id", "schema_key", "sql_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("timer_wait") > int(round(secs * PS_PER_SEC))).alias("slow_executions"),
        F.count_if(~F.col("used_index")).alias("unindexed_executions"),
        dsum("timer_wait").alias("_sum"),
        F.max("timer_wait").alias("_max"),
    )
    pattern = ["source_id", "schema_key", "digest_text"]
    counts = ["executions", "slow_executions", "unindexed_executions"]
    daily = totals.join(patterns(log), "sql_id").groupBy("log_date", *pattern).agg(
        *[F.sum(c).alias(c) for c in counts], F.sum("_sum").alias("_sum"), F.max("_max").alias("_max")
    )
    first = F.min("log_date").over(Window.partitionBy(*pattern))
    return (
        daily.withColumn("is_new", F.col("log_date") == first)
        .where(F.col("slow_executions") + F.col("unindexed_executions") > 0)
        .select(
            "log_date", *pattern, *counts,
            (F.col("_sum").cast("double") / F.lit(1e9)).alias("total_ms"), ps_to_ms("_max").alias("max_ms"), "is_new",
        )
    )


DAILY_SLOW_LOG_REVIEW_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM statement_log),
d AS (SELECT CAST(event_time AS DATE) AS log_date, source_id, lower(schema_name) AS schema_key, {digest()} AS digest_text,
             timer_wait, used_index FROM s),
g AS (SELECT log_date, source_id, schema_key, digest_text, count(*) AS executions,
             count(*) FILTER (WHERE timer_wait > 1000000000000) AS slow_executions,
             count(*) FILTER (WHERE used_index = false) AS unindexed_executions,
             CAST(sum(timer_wait) AS DOUBLE) / 1e9 AS total_ms, max(timer_wait) / 1e9 AS max_ms FROM d GROUP BY ALL)
SELECT *, NOT EXISTS (SELECT 1 FROM g e WHERE e.source_id = g.source_id AND e.schema_key IS NOT DISTINCT FROM g.schema_key
                        AND e.digest_text = g.digest_text AND e.log_date < g.log_date) AS is_new
FROM g WHERE slow_executions > 0 OR unindexed_executions > 0
"""

# ---------------------------------------------------------------- plan checklist


def plan_step_flags(plan_steps: DataFrame, cost: int = 1000, skew: float = 10.0) -> DataFrame:
    """Flag risky and good steps of exported execution plans, one row per step and flag.

    Warnings: full table scans, cartesian joins, sorts, cost above ``cost`` and
    row estimates off by more than ``skew`` times either way. Good signs:
    index range and unique scans, hash joins and nested loops.
    """
    op = F.upper(F.col("operation"))
    est = F.col("estimated_rows").cast("double")
    act = F.col("actual_rows").cast("double")
    checks = [
        ("FULL_SCAN", "WARN", op.contains("TABLE ACCESS FULL")),
        ("CARTESIAN_JOIN", "WARN", op.contains("CARTESIAN")),
        ("SORT", "WARN", op.startswith("SORT")),
        ("HIGH_COST", "WARN", F.col("cost") > cost),
        ("BAD_ESTIMATE", "WARN", (act > F.greatest(est, F.lit(1.0)) * skew) | (est > F.greatest(act, F.lit(1.0)) * skew)),
        ("INDEX_RANGE_SCAN", "GOOD", op.contains("INDEX RANGE SCAN")),
        ("INDEX_UNIQUE_SCAN", "GOOD", op.contains("INDEX UNIQUE SCAN")),
        ("HASH_JOIN", "GOOD", op.contains("HASH JOIN")),
        ("NESTED_LOOPS", "GOOD", op.contains("NESTED LOOPS")),
    ]
    flags = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("flag"), F.lit(level).alias("severity")))
                for name, level, cond in checks
            ]
        )
    )
    keep = [c for c in plan_steps.columns]
    return plan_steps.select(*keep, F.explode(flags).alias("_f")).select(*keep, "_f.flag", "_f.severity")


# ---------------------------------------------------------------- bound to stored tables


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "statement_log")


def run_top_sql_by_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sql_by_elapsed(_log(spark, data_dir))


def run_top_sql_by_disk_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sql_by_disk_reads(_log(spark, data_dir))


def run_digest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return digest_rollup(_log(spark, data_dir))


def run_top_statement_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_statement_digests(_log(spark, data_dir))


def run_literal_heavy_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return literal_heavy_digests(_log(spark, data_dir))


def run_digest_latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return digest_latency_regressions(_log(spark, data_dir))


def run_statement_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_latency_percentiles(_log(spark, data_dir))


def run_plan_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_step_flags(read_table(spark, data_dir, "plan_steps").distinct())


def run_slow_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return slow_statements(_log(spark, data_dir))

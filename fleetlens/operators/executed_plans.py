"""Reports over executed plans: slower plans, missing indexes, wrong row estimates.

A plan step is reported once a week. A step shipped twice arrives as identical
copies, which a distinct over the step's key and the needed columns removes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import latest_rows
from fleetlens.session import read_table

STATEMENT = ["source_id", "sql_id"]
STEP_KEY = [*STATEMENT, "plan_hash", "captured_at", "step_id"]


def _steps(plan_steps: DataFrame, *cols: str) -> DataFrame:
    return plan_steps.select(*STEP_KEY, *cols).distinct()


def plan_regressions(plan_steps: DataFrame, more_than: int = 5, slower: float = 2.0) -> DataFrame:
    """Statements whose current plan takes over ``slower`` times as long as their
    best other plan, with the indexes that only the best plan used.

    Plans with at most ``more_than`` timed runs are left out. Indexes are
    looked up for the regressed statements alone. The slowdown is NULL if the
    best plan took no measurable time.
    """
    timed = _steps(plan_steps.where((F.col("step_id") == 0) & F.col("elapsed_micro").isNotNull()), "starts", "elapsed_micro")
    plans = (
        timed.groupBy(*STATEMENT, "plan_hash")
        .agg(
            F.sum("starts").alias("runs"),
            F.sum("elapsed_micro").alias("_micro"),
            F.min("captured_at").alias("_first"),
            F.max("captured_at").alias("_last"),
        )
        .where(F.col("runs") > more_than)
        .withColumn("avg_ms", F.col("_micro") / F.col("runs") / 1000)
    )
    newest = Window.partitionBy(*STATEMENT).orderBy(F.desc("_last"), F.desc("_first"), F.desc("plan_hash"))
    ranked = plans.withColumn("_age", F.row_number().over(newest))
    plan = F.struct("avg_ms", "plan_hash", "runs")
    slowed = (
        ranked.groupBy(*STATEMENT)
        .agg(F.min(F.when(F.col("_age") == 1, plan)).alias("_now"), F.min(F.when(F.col("_age") > 1, plan)).alias("_best"))
        .where(F.col("_now.avg_ms") > F.col("_best.avg_ms") * slower)
        .select(
            *STATEMENT,
            F.col("_now.plan_hash").alias("current_plan"),
            F.col("_best.plan_hash").alias("best_plan"),
            F.col("_now.runs").alias("current_runs"),
            F.col("_best.runs").alias("best_runs"),
            F.col("_now.avg_ms").alias("current_avg_ms"),
            F.col("_best.avg_ms").alias("best_avg_ms"),
            F.try_divide("_now.avg_ms", "_best.avg_ms").alias("slowdown"),
        )
    )
    used = plan_steps.where(F.col("table_name").isNotNull() & F.col("index_name").isNotNull()).select(
        *STATEMENT, "plan_hash", F.concat_ws(".", "table_name", "index_name").alias("_index")
    )
    lost = (
        used.distinct()
        .join(slowed.select(*STATEMENT, "current_plan", "best_plan"), STATEMENT)
        .where(F.col("plan_hash").isin(F.col("current_plan"), F.col("best_plan")))
        .groupBy(*STATEMENT, "_index")
        .agg(F.max(F.col("plan_hash") == F.col("current_plan")).alias("_kept"))
        .where(~F.col("_kept"))
        .groupBy(*STATEMENT)
        .agg(F.array_join(F.sort_array(F.collect_list("_index")), ", ").alias("lost_indexes"))
    )
    return slowed.join(lost, STATEMENT, "left")


PLAN_REGRESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM plan_steps),
p AS (SELECT source_id, sql_id, plan_hash, CAST(sum(starts) AS BIGINT) AS runs, min(captured_at) AS f, max(captured_at) AS l,
             CAST(sum(elapsed_micro) AS DOUBLE) / sum(starts) / 1000 AS ms
      FROM s WHERE step_id = 0 AND elapsed_micro IS NOT NULL GROUP BY ALL HAVING sum(starts) > 5),
c AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY source_id, sql_id ORDER BY l DESC, f DESC, plan_hash DESC) = 1),
b AS (SELECT p.* FROM p JOIN c USING (source_id, sql_id) WHERE p.plan_hash <> c.plan_hash
      QUALIFY row_number() OVER (PARTITION BY p.source_id, p.sql_id ORDER BY p.ms, p.plan_hash) = 1),
i AS (SELECT DISTINCT source_id, sql_id, plan_hash, table_name || '.' || index_name AS x FROM s WHERE index_name IS NOT NULL)
SELECT c.source_id, c.sql_id, c.plan_hash AS current_plan, b.plan_hash AS best_plan, c.runs AS current_runs,
       b.runs AS best_runs, c.ms AS current_avg_ms, b.ms AS best_avg_ms, c.ms / b.ms AS slowdown,
       (SELECT string_agg(x, ', ' ORDER BY x) FROM i WHERE i.source_id = b.source_id AND i.sql_id = b.sql_id
          AND i.plan_hash = b.plan_hash AND x NOT IN (SELECT n.x FROM i n WHERE n.source_id = c.source_id
          AND n.sql_id = c.sql_id AND n.plan_hash = c.plan_hash AND n.x IS NOT NULL)) AS lost_indexes
FROM c JOIN b USING (source_id, sql_id) WHERE c.ms > 2 * b.ms
"""


def unindexed_filters(plan_steps: DataFrame, catalog: DataFrame, more_than: int = 10) -> DataFrame:
    """Columns that full table scans filter on and no usable index starts with,
    scanned more than ``more_than`` times."""
    column = ["source_id", "table_name", "column_name"]
    scans = plan_steps.where((F.col("operation") == "TABLE ACCESS FULL") & F.col("table_name").isNotNull())
    filters = _steps(scans, "table_name", "filter_columns", "starts", "elapsed_micro").withColumn(
        "column_name", F.explode(F.array_distinct("filter_columns"))
    )
    found = (
        filters.where(F.col("column_name").isNotNull())
        .groupBy(*column)
        .agg(
            F.count_distinct("sql_id").alias("statements"),
            F.sum("starts").alias("scans"),
            F.sum("elapsed_micro").alias("scan_micro"),
        )
        .where(F.col("scans") > more_than)
    )
    leading = catalog.where(
        (F.col("column_position") == 1)
        & ~F.coalesce("is_included", F.lit(False))
        & (F.coalesce("status", F.lit("VALID")) != "UNUSABLE")
        & F.col("index_name").isNotNull()
    )
    return found.join(leading.select(*column), column, "left_anti")


UNINDEXED_FILTERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM plan_steps WHERE operation = 'TABLE ACCESS FULL' AND table_name IS NOT NULL),
f AS (SELECT source_id, table_name, sql_id, starts, elapsed_micro, unnest(list_distinct(filter_columns)) AS column_name FROM s)
SELECT source_id, table_name, column_name, count(DISTINCT sql_id) AS statements, CAST(sum(starts) AS BIGINT) AS scans,
       CAST(sum(elapsed_micro) AS BIGINT) AS scan_micro
FROM f WHERE column_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM index_catalog c WHERE c.source_id = f.source_id AND c.table_name = f.table_name AND c.column_name = f.column_name
    AND column_position = 1 AND is_included IS NOT TRUE AND status IS DISTINCT FROM 'UNUSABLE')
GROUP BY ALL HAVING sum(starts) > 10
"""


def misestimated_tables(plan_steps: DataFrame, table_stats: DataFrame, skew: float = 10.0) -> DataFrame:
    """Tables with steps whose estimated and actual row counts differ more than
    ``skew`` times, beside the age of their statistics.

    Steps are counted per table and week first, so the join with the
    statistics sees a few rows per table.
    """
    known = plan_steps.where(
        F.col("table_name").isNotNull() & F.col("estimated_rows").isNotNull() & F.col("actual_rows").isNotNull()
    )
    one = F.lit(1).cast("long")
    high = F.greatest("estimated_rows", "actual_rows", one)
    low = F.greatest(F.least("estimated_rows", "actual_rows"), one)
    weekly = (
        _steps(known, "table_name", "estimated_rows", "actual_rows")
        .withColumn("_error", high / low)
        .groupBy("source_id", "table_name", "captured_at")
        .agg(
            F.count(F.lit(1)).alias("_steps"),
            F.count_if(F.col("_error") > skew).alias("_wrong"),
            F.max("_error").alias("_worst"),
        )
    )
    stats = latest_rows(table_stats.select("source_id", "table_name", "captured_at", "last_analyzed", "stale_stats"), "captured_at")
    since = F.when(F.col("captured_at") > F.col("last_analyzed"), F.col("_wrong")).otherwise(0)
    return (
        weekly.join(stats.drop("captured_at").distinct(), ["source_id", "table_name"], "left")
        .groupBy("source_id", "table_name", "last_analyzed", "stale_stats")
        .agg(
            F.sum("_steps").alias("steps"),
            F.sum("_wrong").alias("misestimated_steps"),
            F.max("_worst").alias("worst_error"),
            F.sum(since).alias("after_analyze"),
        )
        .where(F.col("misestimated_steps") > 0)
        .select(
            "source_id", "table_name", "steps", "misestimated_steps", "worst_error", "last_analyzed", "stale_stats", "after_analyze"
        )
    )


MISESTIMATED_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM plan_steps
           WHERE table_name IS NOT NULL AND estimated_rows IS NOT NULL AND actual_rows IS NOT NULL),
e AS (SELECT *, CAST(greatest(estimated_rows, actual_rows, 1) AS DOUBLE) / greatest(least(estimated_rows, actual_rows), 1) AS err FROM s),
t AS (SELECT DISTINCT source_id, table_name, last_analyzed, stale_stats FROM table_stats
      QUALIFY rank() OVER (PARTITION BY source_id ORDER BY captured_at DESC) = 1)
SELECT e.source_id, e.table_name, count(*) AS steps, count(*) FILTER (WHERE err > 10) AS misestimated_steps,
       max(err) AS worst_error, any_value(last_analyzed) AS last_analyzed, any_value(stale_stats) AS stale_stats,
       count(*) FILTER (WHERE err > 10 AND e.captured_at > last_analyzed) AS after_analyze
FROM e LEFT JOIN t ON e.source_id = t.source_id AND e.table_name = t.table_name
GROUP BY ALL HAVING count(*) FILTER (WHERE err > 10) > 0
"""


def _plan_parts(steps: list) -> list[dict]:
    """Describe every step of a plan with all steps below it, from the lowest steps up.

    A step is described once all steps right below it are, so steps that stand
    below themselves never are.
    """
    by_id = {s["step_id"]: s for s in steps}
    below: dict[int, list[int]] = {}
    for s in sorted(steps, key=lambda s: s["step_id"]):
        below.setdefault(s["parent_id"], []).append(s["step_id"])
    waiting = {i: len(below.get(i, [])) for i in by_id}
    ready = [i for i, n in waiting.items() if not n]
    parts: dict[int, dict] = {}
    while ready:
        i = ready.pop()
        own = [parts[j] for j in below.get(i, [])]
        text = by_id[i]["text"] + (f"({';'.join(p['part_text'] for p in own)})" if own else "")
        parts[i] = {"part_text": text, "steps": 1 + sum(p["steps"] for p in own), "elapsed_micro": by_id[i]["elapsed_micro"]}
        above = by_id[i]["parent_id"]
        if above in waiting:
            waiting[above] -= 1
            if not waiting[above]:
                ready.append(above)
    return list(parts.values())


def shared_plan_parts(plan_steps: DataFrame, least_statements: int = 2) -> DataFrame:
    """Parts of execution plans that at least ``least_statements`` statements of a source have in common.

    A part is a step with all steps below it, written out as text. Steps are
    gathered by plan, which has few; parts are totalled per statement in each
    task before they are shuffled.
    """
    text = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in ("operation", "table_name", "index_name")], F.coalesce(F.array_join("filter_columns", ","), F.lit("")))
    steps = _steps(plan_steps, "parent_id", "operation", "table_name", "index_name", "filter_columns", "elapsed_micro")
    plans = steps.groupBy(*STATEMENT, "plan_hash", "captured_at").agg(
        F.collect_list(F.struct("step_id", "parent_id", text.alias("text"), F.col("elapsed_micro"))).alias("steps")
    )

    @F.pandas_udf("array<struct<part_text:string,steps:bigint,elapsed_micro:bigint>>")
    def parts_of(listed: pd.Series) -> pd.Series:
        return listed.map(_plan_parts)

    return (
        plans.select(*STATEMENT, F.inline(parts_of("steps")))
        .groupBy(*STATEMENT, "part_text").agg(F.max("steps").alias("steps"), F.sum("elapsed_micro").alias("_micro"))
        .groupBy("source_id", "part_text")
        .agg(F.max("steps").alias("steps"), F.count(F.lit(1)).alias("statements"), (F.sum("_micro") / 1000).alias("elapsed_ms"))
        .where(F.col("statements") >= least_statements)
    )


def run_shared_plan_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_plan_parts(read_table(spark, data_dir, "plan_steps"))


def table_time_shares(plan_steps: DataFrame) -> DataFrame:
    """Statement time by table and operation, and its share of the source's time.

    A step's time includes that of the steps right below it, so each step is
    also counted against the one above. Both entries meet in one aggregate. Steps
    without a measured time are left out; joins and sorts have no table.
    """
    steps = _steps(plan_steps, "parent_id", "table_name", "operation", "elapsed_micro")
    own = F.struct(F.col("step_id").alias("_step"), F.struct("table_name", "operation", F.col("elapsed_micro").alias("micro")).alias("_own"), F.lit(0).cast("long").alias("_below"))
    above = F.struct(F.col("parent_id").alias("_step"), F.lit(None).alias("_own"), F.coalesce("elapsed_micro", F.lit(0)).alias("_below"))
    plan = [*STATEMENT, "plan_hash", "captured_at"]
    timed = steps.select(*plan, F.inline(F.array(own, above))).groupBy(*plan, "_step").agg(F.max("_own").alias("_own"), F.sum("_below").alias("_below"))
    place = ["source_id", "table_name", "operation"]
    shares = (
        timed.where(F.col("_own.micro").isNotNull())
        .select(*STATEMENT, "_own.table_name", "_own.operation", (F.col("_own.micro") - F.col("_below")).alias("_micro"))
        .groupBy(*place, "sql_id").agg(F.sum("_micro").alias("_micro"))
        .groupBy(*place).agg(F.count(F.lit(1)).alias("statements"), F.sum("_micro").alias("_micro"))
    )
    total = F.sum("_micro").over(Window.partitionBy("source_id"))
    return shares.select(*place, "statements", (F.col("_micro") / 1000).alias("own_ms"), F.try_divide(F.col("_micro") * 100.0, total).alias("pct_of_source"))


TABLE_TIME_SHARES_SQL = """
WITH s AS (SELECT DISTINCT * FROM plan_steps),
b AS (SELECT source_id, captured_at, sql_id, plan_hash, parent_id AS step_id, sum(coalesce(elapsed_micro, 0)) AS below FROM s GROUP BY ALL),
o AS (SELECT source_id, table_name, operation, sql_id, elapsed_micro - coalesce(below, 0) AS own
      FROM s LEFT JOIN b USING (source_id, captured_at, sql_id, plan_hash, step_id) WHERE elapsed_micro IS NOT NULL)
SELECT source_id, table_name, operation, count(DISTINCT sql_id) AS statements, CAST(sum(own) AS DOUBLE) / 1000 AS own_ms,
       CAST(sum(own) AS DOUBLE) * 100 / nullif(sum(sum(own)) OVER (PARTITION BY source_id), 0) AS pct_of_source
FROM o GROUP BY source_id, table_name, operation
"""


def run_table_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_time_shares(read_table(spark, data_dir, "plan_steps"))


def run_plan_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_regressions(read_table(spark, data_dir, "plan_steps"))


def run_unindexed_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return unindexed_filters(read_table(spark, data_dir, "plan_steps"), read_table(spark, data_dir, "index_catalog"))


def run_misestimated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return misestimated_tables(read_table(spark, data_dir, "plan_steps"), read_table(spark, data_dir, "table_stats"))

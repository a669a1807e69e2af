"""Column profiles of a growing table, kept up to date from the newly arrived days alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField

from fleetlens.plans.commitlog import CommitLog
from fleetlens.session import new_work_dir, read_table

#: Sketches with 2**14 registers miss the distinct count by about 0.8 percent; quantiles are off by about 0.5 percent of the rows.
HLL_LOG_REGISTERS, KLL_SIZE = 14, 800


def daily_sketches(rows: DataFrame, arrival: str = "logged_at") -> DataFrame:
    """One row per day of arrival with counts, bounds and sketches of every column, which add up over days."""
    totals = [F.count(F.lit(1)).alias("rows")]
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        countable = value if isinstance(field.dataType, (IntegerType, LongType, StringType, BinaryType)) else value.cast("string")
        parts = [
            F.count(value).alias("filled"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.hll_sketch_agg(countable, HLL_LOG_REGISTERS).alias("distinct"),
        ]
        if isinstance(field.dataType, StringType):
            parts.append(F.sum(F.length(value)).alias("characters"))
        if isinstance(field.dataType, LongType):
            parts.append(F.kll_sketch_agg_bigint(value, KLL_SIZE).alias("ranks"))
        totals.append(F.struct(*parts).alias(field.name))
    return rows.where(F.col(arrival).isNotNull()).groupBy(F.to_date(arrival).alias("_day")).agg(*totals).withColumnsRenamed({"rows": "_rows"})


def _profiled(sketches: DataFrame) -> list[StructField]:
    return [f for f in sketches.schema.fields if not f.name.startswith("_")]


def add_up_days(sketches: DataFrame) -> DataFrame:
    """The same row for each day, now of all days up to it."""
    # One row per day, so a single task can put them in order.
    so_far = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = [F.col("_day"), F.sum("_rows").over(so_far).alias("_rows")]
    for field in _profiled(sketches):
        how = {"filled": F.sum, "least": F.min, "greatest": F.max, "distinct": F.hll_union_agg, "characters": F.sum, "ranks": F.kll_merge_agg_bigint}
        merged.append(F.struct(*[how[part](F.col(f"`{field.name}`.{part}")).over(so_far).alias(part) for part in field.dataType.names]).alias(field.name))
    return sketches.select(*merged)


def profile_history(state: DataFrame) -> DataFrame:
    """One row per day and column, describing all rows that had arrived by the end of that day."""
    profiles = []
    for field in _profiled(state):
        own, parts = F.col(f"`{field.name}`"), field.dataType.names
        filled = own["filled"]
        average = own["characters"] / filled if "characters" in parts else F.lit(None)
        median = F.kll_sketch_get_quantile_bigint(own["ranks"], F.lit(0.5)) if "ranks" in parts else F.lit(None)
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("row_count"),
                (F.col("_rows") - filled).alias("null_count"),
                F.hll_sketch_estimate(own["distinct"]).alias("distinct_count"),
                own["least"].cast("string").alias("min_value"),
                own["greatest"].cast("string").alias("max_value"),
                F.when(filled > 0, average.cast("double")).alias("avg_length"),
                F.when(filled > 0, median.cast("long")).alias("median_value"),
            )
        )
    return state.select(F.col("_day").alias("profile_date"), F.inline(F.array(*profiles)))


def rolling_profiles(rows: DataFrame, target: str, arrival: str = "logged_at") -> DataFrame:
    """Column profiles of all days so far, after taking in the days that the table at ``target`` lacks.

    Days are taken in whole and in order of arrival. Only rows that arrived
    after the last stored day are read; the filter reaches the Parquet scan.
    Everything older comes from the sketches stored for that day. Each day's
    merged sketches are stored for good, so running it again changes nothing
    and its profile never moves. Distinct counts and medians are estimates, all else
    is exact. Rows without an arrival time belong to no day and are left out.
    """
    stored = CommitLog(rows.sparkSession, target)
    known = stored.read_log()
    last = known.agg(F.max("_day")).first()[0] if known is not None else None
    new = rows if last is None else rows.where(F.col(arrival) >= F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast(rows.schema[arrival].dataType))
    if known is None or not new.isEmpty():
        days = daily_sketches(new, arrival)
        if last is not None:
            days = days.unionByName(known.where(F.col("_day") == F.lit(last)))
        days = add_up_days(days)
        stored.commit(days if last is None else days.where(F.col("_day") > F.lit(last)), f"after-{last}")
    return profile_history(stored.read_log())


def run_rolling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_profiles(read_table(spark, data_dir, "statement_log"), new_work_dir(spark, "rolling_profiles"))

"""Shared plan parts, level shifts of waits, and rolling profiles against plain versions in Python."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.bitmaps import combined_counts, write_bitmaps
from fleetlens.operators.executed_plans import plan_regressions, run_shared_plan_parts, shared_plan_parts
from fleetlens.operators.profile import profile_columns
from fleetlens.operators.waits import wait_level_shifts
from fleetlens.plans.rolling import rolling_profiles
from fleetlens.session import read_table

STEPS = (
    "source_id bigint, captured_at timestamp_ntz, sql_id string, plan_hash bigint, step_id bigint, parent_id bigint, operation string, "
    "table_name string, index_name string, filter_columns array<string>, cost bigint, estimated_rows bigint, actual_rows bigint, starts bigint, elapsed_micro bigint"
)
WEEK = dt.datetime(2026, 11, 1)


def plain_parts(rows):
    """Write out every step that does not stand below itself, by recursion."""
    plans: dict = {}
    for r in {(r["source_id"], r["captured_at"], r["sql_id"], r["plan_hash"], r["step_id"]): r for r in rows}.values():
        plans.setdefault((r["source_id"], r["captured_at"], r["sql_id"], r["plan_hash"]), {})[r["step_id"]] = r
    found: dict = {}
    for (source, _, sql_id, _), steps in plans.items():

        def describe(i, steps=steps):
            r = steps[i]
            own = "|".join([r["operation"], r["table_name"] or "", r["index_name"] or "", ",".join(c for c in r["filter_columns"] or [] if c is not None)])
            below = [describe(j) for j in sorted(steps) if steps[j]["parent_id"] == i]
            return own + (f"({';'.join(t for t, _ in below)})" if below else ""), 1 + sum(n for _, n in below)

        for i, r in steps.items():
            above, seen = r["parent_id"], set()
            while above in steps and above != i and above not in seen:
                seen.add(above)
                above = steps[above]["parent_id"]
            if above == i:
                continue
            text, size = describe(i)
            own = found.setdefault((source, text), [size, set(), None])
            own[1].add(sql_id)
            own[2] = own[2] if r["elapsed_micro"] is None else (own[2] or 0) + r["elapsed_micro"]
    return {key: (size, len(ids), None if t is None else pytest.approx(t / 1000)) for key, (size, ids, t) in found.items() if len(ids) > 1}


def made_up_plans():
    rng, rows = random.Random(8), []
    for sql_id in "abcdef":
        for week in range(2):
            size = rng.randint(1, 7)
            for step in range(size):
                parent = rng.choice([None, rng.randrange(9), max(0, step - 1), max(0, step - 1)]) if step else None
                rows.append(
                    dict(source_id=rng.choice([1, 2]) if not step else rows[-1]["source_id"], captured_at=WEEK + dt.timedelta(weeks=week), sql_id=sql_id, plan_hash=1,
                         step_id=step, parent_id=parent, operation=rng.choice(["SCAN", "JOIN"]), table_name=rng.choice([None, "t"]), index_name=None,
                         filter_columns=rng.choice([None, [], ["a", None, "b"]]), elapsed_micro=rng.choice([None, 5, 700]))
                )
    return rows + rows[::5]


def test_shared_plan_parts(spark, sf001):
    rows = made_up_plans()
    found = shared_plan_parts(spark.createDataFrame(rows, STEPS))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == plain_parts(rows)
    stored = [r.asDict() for r in read_table(spark, sf001, "plan_steps").collect()]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in run_shared_plan_parts(spark, sf001).collect()} == plain_parts(stored)


def test_regression_from_a_plan_without_measurable_time(spark):
    def step(plan, week, micros):
        return dict(source_id=1, captured_at=WEEK + dt.timedelta(weeks=week), sql_id="a", plan_hash=plan, step_id=0, operation="SCAN", starts=10, elapsed_micro=micros)

    row = plan_regressions(spark.createDataFrame([step(1, 0, 0), step(2, 1, 5000)], STEPS)).first()
    assert (row.best_plan, row.best_avg_ms, row.current_avg_ms, row.slowdown) == (1, 0.0, 0.5, None)


def best_cut(levels):
    """Try every cut with exact fractions; the first of equal ones counts."""

    def spread(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part)

    return min(range(3, len(levels) - 2), key=lambda k: (spread(levels[:k]) + spread(levels[k:]), k))


def test_level_shifts(spark):
    rng, rows, wanted = random.Random(2), [], {}
    for event in range(40):
        increments = [rng.choice([0, 7, 7, 300, rng.randrange(1000)]) for _ in range(rng.randint(4, 14))]
        if event % 4 == 0:
            increments = [7] * len(increments)
        total = 0
        for snap, increment in enumerate([0, *increments]):
            total += increment
            rows.append((1, snap, WEEK + dt.timedelta(seconds=3 * snap), WEEK, f"e{event}", "IO", 1, 0, total))
        if len(increments) >= 6:
            levels = [Fraction(x, 3) for x in increments]
            cut = best_cut(levels)
            before, after = sum(levels[:cut]) / cut, sum(levels[cut:]) / (len(levels) - cut)
            wanted[f"e{event}"] = (cut + 1, pytest.approx(float(before)), pytest.approx(float(after)), before > 2 * after or after > 2 * before)
    waits = spark.createDataFrame(
        rows, "source_id long, snap_id long, snap_time timestamp_ntz, startup_time timestamp_ntz, event_name string, wait_class string, total_waits long, total_timeouts long, time_waited_micro long"
    )
    assert {r.event_name: tuple(r)[2:] for r in wait_level_shifts(waits).collect()} == wanted


def test_bitmaps_of_very_large_ids(spark, scratch_dir):
    base = 2**60 + 1
    rows = [(base + i, "x" if i % 2 else "y", None if i % 5 == 0 else i % 3) for i in range(0, 70_000, 7)]
    found = combined_counts(write_bitmaps(spark.createDataFrame(rows, "id long, a string, b int"), ["a", "b"], "id", f"{scratch_dir}/bitmaps"))
    for r in found.collect():
        a, b = ({i for i, *v in rows if v[k] is not None and str(v[k]) == value} for k, value in enumerate((r.value_a, r.value_b)))
        assert (r.both_count, r.either_count, r.only_a_count) == (len(a & b), len(a | b), len(a - b))
    assert found.count() == 6


def test_profiles_roll_forward_by_day(spark, sf0001, scratch_dir):
    log = read_table(spark, sf0001, "statement_log")
    middle = F.lit(dt.datetime(2026, 11, 10)).cast("timestamp_ntz")
    rolling_profiles(log.where(F.col("logged_at") < middle), f"{scratch_dir}/a")
    # Rows of days already taken in are not read again, whatever they hold now.
    changed = log.withColumn("disk_reads", F.when(F.col("logged_at") < middle, -1).otherwise(F.col("disk_reads")))
    found = rolling_profiles(changed, f"{scratch_dir}/a")
    rows = sorted(map(tuple, found.collect()))
    assert rows == sorted(map(tuple, rolling_profiles(changed, f"{scratch_dir}/a").collect()))
    days = sorted({r[0] for r in rows})
    assert days == sorted(r[0] for r in log.select(F.to_date("logged_at")).distinct().collect())
    exact = ["column_name", "row_count", "null_count", "min_value", "max_value", "avg_length"]
    last = found.where(F.col("profile_date") == F.lit(days[-1]))
    assert sorted(map(str, last.select(exact).collect())) == sorted(map(str, profile_columns(log).select(exact).collect()))
    for day in (days[3], days[-1]):
        so_far = log.where(F.to_date("logged_at") <= F.lit(day)).toPandas()
        for r in found.where(F.col("profile_date") == F.lit(day)).collect():
            values = so_far[r.column_name].dropna()
            assert (r.row_count, r.null_count) == (len(so_far), len(so_far) - len(values))
            assert abs(r.distinct_count - values.nunique()) <= 0.05 * values.nunique()
            if r.median_value is not None:
                assert (values == r.median_value).any()
                assert min((values <= r.median_value).mean(), (values >= r.median_value).mean()) >= 0.48

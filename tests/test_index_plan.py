"""Index plans serve every hint with as few indexes as a search through all groupings finds."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.index_plan import Hint, plan_indexes, run_index_set_plan
from fleetlens.session import read_table


def fewest(hints, columns):
    """Try every key over all columns, then every number of keys."""
    served = {frozenset(i for i, h in enumerate(hints) if h.served_by(list(key), set(columns))) for key in permutations(columns)}
    reached, count = {frozenset()}, 0
    while frozenset(range(len(hints))) not in reached:
        reached, count = {a | b for a in reached for b in served}, count + 1
    return count


def test_no_smaller_plan_exists():
    rng = random.Random(4)
    for _ in range(400):
        columns = [f"[{c}]" for c in "abcde"[: rng.randint(1, 5)]]
        hints = []
        for _ in range(rng.randint(1, 6)):
            picked = rng.sample(columns, rng.randint(1, len(columns)))
            cut, end = sorted((rng.randint(0, len(picked)), rng.randint(1, len(picked))))
            hints.append(Hint(tuple(picked[:cut]), tuple(picked[cut:end]), tuple(picked[end:]), 1.0))
        plan = plan_indexes(hints)
        assert all(any(h.served_by(key, set(included)) for key, included in plan) for h in hints)
        assert all(len({*key, *included}) == len(key) + len(included) for key, included in plan)
        assert len(plan) == fewest(hints, columns)


def test_repeated_columns_count_once():
    assert Hint.of("[a], [b]", "[b],[c d]", "[a],[x]]y], [c d]", 2.0) == Hint(("[a]", "[b]"), ("[c d]",), ("[x]]y]",), 2.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_hints_are_all_served(spark, sf001, folder):
    data_dir = sf001.replace("sf0.01", folder)
    hints = read_table(spark, data_dir, "missing_index_hints")
    last = hints.groupBy("source_id").agg(F.max("captured_at").alias("captured_at"))
    asked: dict = {}
    for r in hints.join(last, ["source_id", "captured_at"]).collect():
        hint = Hint.of(r.equality_columns, r.inequality_columns, r.included_columns, r.avg_total_user_cost * r.avg_user_impact * (r.user_seeks + r.user_scans))
        if hint.key:
            asked.setdefault((r.source_id, r.statement), []).append(hint)
    planned: dict = {}
    for r in run_index_set_plan(spark, data_dir).collect():
        planned.setdefault((r.source_id, r.statement), []).append(r)
    assert planned.keys() == asked.keys() and asked
    for table, hints in asked.items():
        indexes = planned[table]
        assert sorted(r.index_no for r in indexes) == list(range(1, len(indexes) + 1))
        for r in indexes:
            key, included = r.key_columns.split(", "), set((r.included_columns or "").split(", ")) - {""}
            served = [h for h in hints if h.served_by(key, included)]
            assert (len(served), pytest.approx(sum(h.score for h in served))) == (r.hints, r.improvement_score)
        assert sum(r.hints for r in indexes) >= len(hints)

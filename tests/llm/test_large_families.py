"""Near-duplicate families that span many blocks, against a comparison of all pairs. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import near_dedup


@pytest.mark.parametrize("block", [1_000_000, 1_500, 300])
def test_families_over_many_blocks_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    pick = random.Random(5)
    texts = []
    for template in range(3):
        base = [f"t{template}w{i}" for i in range(120)]
        for _ in range(25):
            own = list(base)
            for _ in range(pick.choice([0, 1, 2, 3, 4])):
                own[pick.randrange(len(own))] = f"x{pick.randrange(10**6)}"
            texts.append(own)
    pick.shuffle(texts)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if group[j] > group[i] and 100 * len(a & b) >= 85 * len(a | b):
                    group[j], changed = group[i], True
    assert len(set(group)) > 3
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))

"""Decontamination with items spread over several automata, against a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import decontaminate


def plain_hits(words, items):
    hit, names = set(), set()
    for name, item in items:
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(hit), sorted(names)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_passes_equal_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    pick = random.Random(3)
    word = lambda: pick.choice(["é", "a", "b1", "漢字"])
    items = [(f"i{n}", [word() for _ in range(pick.choice([7, 9, 10, 14, 25]))]) for n in range(30)]
    texts = [[word() for _ in range(pick.randrange(60))] for _ in range(40)]
    texts += [texts[0] + item + texts[1] for _, item in items[:10]] * 2 + [items[4][1]]
    rows = [(n % 45, " ".join(t), "x", n) for n, t in enumerate(texts)] + [(None, None, "x", -1), (99, "", None, -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, row long")
    stored = [(name, " ".join(item)) for name, item in items]
    benchmark = spark.createDataFrame(stored + stored[:5] + [("none", None), (None, stored[0][1]), ("empty", "")], "item_id string, text string")
    found = decontaminate.match_benchmark(docs, benchmark).collect()
    expected = [(n % 45, len(t), *plain_hits(t, items)) for n, t in enumerate(texts)] + [(None, 0, 0, []), (99, 0, 0, [])]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found)

    left = {r.row: r for r in decontaminate.remove_benchmark(docs, benchmark).collect()}
    assert set(left) == {n for n, t in enumerate(texts) if 2 * plain_hits(t, items)[0] <= len(t)} | {-1, -2}
    assert left[-1].text is None and left[-2].text == ""
    for n, t in enumerate(texts):
        if n in left:
            assert len(left[n].text.split()) == len(t) - plain_hits(t, items)[0]


def test_filter_never_misses_a_window(spark):
    pick = np.random.default_rng(4)
    texts = [" ".join(map(str, pick.integers(0, 10**6, 12))) for _ in range(500)]
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "item_id string, text string")
    known = decontaminate._window_filter(items)
    found = lambda column: decontaminate.words_of(*decontaminate.text_bytes(pa.array(column)), decontaminate.split_by_symbols())
    assert known.may_match(found([f"so, {t}!" for t in texts])).all()
    strange = [" ".join(map(str, pick.integers(10**6, 10**7, 12))) for _ in range(2000)]
    assert known.may_match(found(strange)).mean() < 0.01
    assert decontaminate._window_filter(items.limit(0)) is None

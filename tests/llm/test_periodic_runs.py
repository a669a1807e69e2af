"""Periodic runs agree with a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm.periodic_runs import block_recurrences, find_runs, periodic_run_report, periodic_runs


def try_all(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_several_texts_agree():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            pool, words = rng.choice([1, 2, 2, 3, 10]), []
            for _ in range(rng.randint(0, 5)):
                words += [rng.randrange(pool) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
            texts.append(words)
        found = find_runs(np.array(sum(texts, []), dtype=np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
        first = np.cumsum([0, *map(len, texts)])
        assert found == sorted((start + int(first[i]), length, period) for i, t in enumerate(texts) for start, length, period in try_all(t))


def test_long_texts():
    for words, runs in [([7] * 300_000, [(0, 300_000, 1)]), ([i % 4999 for i in range(60_000)], [(0, 60_000, 4999)])]:
        assert find_runs(np.array(words), np.zeros(len(words), dtype=np.int64)) == runs


def test_recurrences_are_those_of_equal_blocks():
    words = np.random.default_rng(2).integers(1, 3, 400)
    starts = np.arange(0, 376, 8)
    found = set(zip(*(a.tolist() for a in block_recurrences(words, starts, 8))))
    assert found == {(s, d) for s in starts.tolist() for d in range(8, 16) if len(words) >= s + d + 8 and (words[s : s + 8] == words[s + d : s + d + 8]).all()}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x A b A b  A b\nA b y"), (4, "x A b A b  A b\nA b y"), (5, "a b c a b c a b"), (None, "é " * 6), (6, "a a " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit("s")})
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    repeated = (4, 10, [(1, 8, 2)], "x A b y")
    assert found == [(0, 6, [(0, 6, 1)], "é"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), repeated, repeated, (5, 8, [], "a b c a b c a b"), (6, 5, [], " ".join(["a a"] * 5))]
    report = {r.doc_id: r for r in periodic_run_report(docs).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 1, 8, 2, 4000)
    assert (report[1].n_runs, report[1].start, report[1].exponent_milli) == (0, None, None)
    assert periodic_run_report(docs.limit(0)).count() == 0

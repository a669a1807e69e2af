"""Ranked search agrees with scores worked out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import lexical_search
from fleetlens.llm.lexical_search import item_tiles, search_documents


def terms(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def rank_all(docs, items, most=10):
    """Every item against every document, with Python's whole numbers."""
    counted = {doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)}
    total = sum(c.total() for c in counted.values())
    held = Counter(term for c in counted.values() for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted.items():
            m = 25 + 75 * own.total() * len(counted) // total
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = floor(1000 * log((2 * len(counted) + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables_agree(spark, sf0001, folder):
    data_dir = sf0001.replace("sf0.001", folder)
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet").select(key, "text") for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, search_documents(docs, items).collect())) == rank_all(docs.collect(), items.collect())


@pytest.mark.parametrize("entries", [lexical_search.BLOCK_ENTRIES, 40])
def test_ties_and_blocks(spark, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "TILE_ENTRIES", 50)
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(12)))) for i in range(200)]
    docs += [(i + 200, text) for i, text in docs[:100]] + [(900, None), (901, "été-A a_b " * 3), (902, "a " * 3000)]
    items = [(i, " ".join(rng.choice("aBcdefghxyz") for _ in range(rng.randrange(9)))) for i in range(12)] + [(20, "ÉTÉ été"), (21, None), (22, "?!")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == rank_all(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    items = spark.createDataFrame([("i", "a"), ("i", "a"), (None, "a")], "item_id string, text string").withColumn("doc_id", F.lit(5))
    assert [(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()] == [("i", 1, 1), ("i", 2, 1)]
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_tiles_add_up_to_the_weighted_terms():
    # Far more repeats than one tile entry holds.
    counts, weights = np.array([[3, 0], [10**9, 7]]), np.array([20_000, 11])
    total = np.zeros((2, 2), dtype=np.int64)
    for first, shift, matrix in item_tiles(counts, weights):
        assert matrix.max() * 10**6 * lexical_search.TILE_TERMS < 2**53
        total[first : first + len(matrix)] += matrix.astype(np.int64) << shift
    assert (total == counts * weights[:, None]).all()

"""The shingle join agrees with a comparison of all pairs of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import shingle_join
from fleetlens.llm.shingle_join import join_similar, part_counts, small_size


def word_sets(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        yield doc_id, {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def compare_all(rows):
    """Size and smallest reachable id of every document, from all pairs."""
    sets = list(word_sets(rows))
    root = {doc_id: doc_id for doc_id, _ in sets}
    for i, (a, own) in enumerate(sets):
        for b, other in sets[:i]:
            if own and other and root[a] != root[b] and 100 * len(own & other) >= 90 * len(own | other):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc_id: (doc_id, len(own), root[doc_id]) for doc_id, own in sets}


def made_up_documents(seed):
    """Texts of all lengths with copies in which a few words are changed, added or left out."""
    rng = random.Random(seed)
    rows = [None, "", " \t\n", "one", "One", "one two", "a b c", "A  b\nc", "café   x", "x " * 500]
    for size in [2, 3, 8, 11, 12, 13, 14, 20, 21, 22, 23, 24, 30, 33, 40, 60, 90, 150, 400]:
        for _ in range(3):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            rows.append(" ".join(words))
            for _ in range(5):
                copy = list(words)
                for _ in range(rng.randrange(1 + size // 40 + 1)):
                    at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                    copy[at : at + rng.randrange(2)] = rng.choice([[], ["new"], [f"n{rng.randrange(9)}"]])
                    copy = copy or ["new"]
                rows.append(" ".join(copy))
    rng.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [shingle_join.BLOCK_SHINGLES, 500])
def test_agrees_with_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    rows = made_up_documents(block)
    found = {r.doc_id: tuple(r) for r in join_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert found == compare_all(rows)


def test_stored_documents_agree_with_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    assert {r.doc_id: tuple(r) for r in join_similar(docs).collect()} == compare_all([tuple(r) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (None, None), (7, "a b c d"), (7, "a b c d"), (9, "a b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_shingles": F.lit(1), "key": F.lit("k")})
    found = sorted(map(tuple, join_similar(docs).collect()), key=str)
    assert found == sorted([(None, 2, None), (None, 0, None), (7, 2, 7), (7, 2, 7), (9, 2, 7), (3, 0, 3)], key=str)
    assert join_similar(docs.limit(0)).count() == 0


def test_linked_sets_agree_on_more_parts_than_are_spare():
    for level in range(1, 60):
        largest, parts, spare = part_counts(level, 90)
        assert parts - largest * 10 // 90 > spare


def test_boundary_follows_the_cost():
    assert small_size({12: 10}, 90) >= 12
    assert small_size({12: 1, 25: 1_000_000}, 90) < 25
    assert np.diff([part_counts(level, 90)[0] for level in range(50)]).min() >= 1

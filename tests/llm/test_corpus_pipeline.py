"""The whole pipeline over a small corpus made up for this test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm.mixing import mix_documents, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, note string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = prose(40)
    texts = {i: prose(120) for i in range(1, 200)}
    texts |= {i: f"{prose(60)} vilegrunt {prose(20)} vilegrunt snarkbile {prose(10)} snarkbile" for i in range(200, 260)}
    texts |= {300 + i: texts[7] for i in range(5)} | {310: texts[8] + " and more"}
    texts |= {320: f"{prose(100)} {item} {prose(100)}", 321: None, 322: "", 323: prose(30_000)}
    docs = [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", None if t is None else len(t), f"size {i}", None) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(200 <= i < 240)) for i in range(1, 240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, item


def test_each_stage_takes_effect(spark, folder):
    data_dir, texts, item = folder
    found = corpus_pipeline.run(spark, data_dir)
    assert found.columns == [*[f.split()[0] for f in SCHEMA.split(", ")], "shard", "curve", "moment"]
    rows = found.collect()
    times = Counter(r.doc_id for r in rows)
    assert not [i for i in times if 200 <= i < 260]
    assert not {300, 301, 302, 303, 304, 310} & times.keys()
    by_id = {r.doc_id: r for r in rows}
    for i, row in by_id.items():
        assert row.size == f"size {i}"
        if i != 320:
            assert row.text == texts[i]
    if 320 in by_id:
        assert item not in by_id[320].text and by_id[320].text.startswith(texts[320][:200])
    # The mix repeats some sources and thins out others, as a whole to one and a half times the words.
    assert max(times.values()) == 2 and times[321] == times[322] == 1
    kept = sum(len((texts[i] or "").split()) for i in set(range(1, 200)) | {320, 323})
    assert 1.2 * kept < sum(len((r.text or "").split()) for r in rows) < 1.8 * kept
    assert {r.shard for r in rows} == set(range(24))


def test_copies_are_spread_over_training(spark):
    """Rows of the sharded corpus get about the moments that the plan of the mix gives them."""
    docs = spark.range(6000).selectExpr("id doc_id", "concat('some words ', id) text", "'en' lang", "concat('s', greatest(id % 4, 1)) source")
    planned = {r.doc_id: r.moments for r in mix_sources(docs).collect()}
    assert {len(m) for m in planned.values()} == {0, 1, 2}
    found = {}
    for row in corpus_pipeline.cut_into_shards(spark, mix_documents(docs), "").collect():
        found.setdefault(row.doc_id, []).append(row.moment)
    assert found.keys() == {i for i, m in planned.items() if m}
    for i, moments in found.items():
        assert sorted(moments) == pytest.approx(planned[i], abs=0.05)


def test_stages_on_odd_rows(spark, folder):
    """NULLs everywhere, repeated rows and an empty table go through every stage."""
    data_dir, _, _ = folder
    rows = [(None, None, None, None, None, None, None), (5, "a b c", "en", "s", 5, "x", "y"), (5, "a b c", "en", "s", 5, "x", "y"), (6, " ", None, "s", 1, None, None)]
    for docs in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, data_dir)
            assert kept.columns[: len(docs.columns)] == docs.columns, name
            if docs.isEmpty():
                assert kept.count() == 0, name
            elif name != "source_mixing":
                assert Counter(r.doc_id for r in kept.select("doc_id").collect()) == {None: 1, 5: 2, 6: 1}, name
            else:
                assert {r.doc_id for r in kept.where(F.trim("text") == "").collect()} == {6}

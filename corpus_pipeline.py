"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last adds the shard and the training moment. Stages are written
to the shared folder one by one, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontaminate import remove_benchmark
from fleetlens.llm.mixing import add_moments, mix_documents, source_schedules
from fleetlens.llm.near_dedup import drop_near_duplicates
from fleetlens.llm.sharding import shard_documents
from fleetlens.llm.toxicity import drop_toxic

#: Percent of their shingles that documents of the corpus share at least to count as near-duplicates.
NEAR_PERCENT = 80


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the lexicon learned from the stored labels scores as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs, NEAR_PERCENT)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the stored benchmark out of the texts."""
    return remove_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the mix."""
    return mix_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents along a curve over their metadata, number the shards, and say when training sees each row."""
    return add_moments(shard_documents(docs, copy="_copy"), source_schedules(docs), "_copy")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the sharded corpus."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

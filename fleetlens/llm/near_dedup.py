"""Group near-identical documents by min-max hashing of their word shingles.

Each hash function of a document's shingles gives two signature values, its
minimum and its maximum, so half as many functions fill the same number of
bands. Documents that agree on a whole band are candidates; candidates are
compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import mix, runs, split_by_space, text_bytes, words_of

SHINGLE_WORDS = 5
#: Percent of the union that two documents must share, unless a caller asks for another.
LEAST_PERCENT = 85
#: Values in a band, and how rarely two documents with just the least similarity may share no band.
BAND_VALUES, MISSED = 5, 1e-6
#: A comparison task holds two blocks of about so many shingles.
BLOCK_SHINGLES = 1_000_000

_SPACE = split_by_space()


def band_count(least_percent: int) -> int:
    """Bands of minima, with as many of maxima, that find all but MISSED of the pairs: 12 for 85 percent, 18 for 80."""
    agree = (least_percent / 100) ** BAND_VALUES
    return max(1, ceil(log(MISSED) / log1p(-agree) / 2)) if agree < 1 else 1


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of several texts, and the first of each text (one more than texts).

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    found = words_of(*text_bytes(texts), _SPACE)
    count = np.diff(found.first)
    size = np.minimum(count, SHINGLE_WORDS)
    shingles = np.where(count > 0, count - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.repeat(found.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    length = np.repeat(size, shingles)
    total = length.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        word = found.hashes[np.minimum(at + k, max(len(found.hashes) - 1, 0))] if len(at) else total
        total = np.where(k < length, mix(total * np.uint64(0x9FB21C651E98DF25) + word), total)
    return total, first


def _signatures(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Size, checksums and `count` bands each of minima and maxima of every document's shingles."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, count * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for run in runs(batch):
            hashes, first = shingle_hashes(run.column("text"))
            full = np.flatnonzero(np.diff(first))
            bands = np.zeros((run.num_rows, 2 * count), dtype=np.uint64)
            for b in range(count if len(full) else 0):
                low = high = np.full(len(full), b, dtype=np.uint64)
                for factor in factors[b * BAND_VALUES : (b + 1) * BAND_VALUES]:
                    values = hashes * factor
                    low = mix(low * np.uint64(31) + np.minimum.reduceat(values, first[full]))
                    high = mix(high * np.uint64(31) + np.maximum.reduceat(values, first[full]))
                bands[full, b], bands[full, count + b] = low, ~high
            sizes, sums, mixed = (np.zeros(run.num_rows, dtype=np.uint64) for _ in range(3))
            for i in full:
                own = np.unique(hashes[first[i] : first[i + 1]])
                sizes[i], sums[i], mixed[i] = len(own), own.sum(), mix(own * factors[0]).sum()
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(sizes.view(np.int64)),
                    pa.array(sums.view(np.int64)),
                    pa.array(mixed.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(run.num_rows + 1, dtype=np.int32) * 2 * count, pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
            )


def _linked(group: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Compare the full sets of one task's documents; return each linked one with the smallest it is joined to.

    Sorted by set size, a document can only be linked with the next ones up
    to 100/least_percent of its size. Its shingles are marked and counted in all of
    those sets at once.
    """
    group = group.drop_duplicates("doc_id")
    hashes, first = shingle_hashes(pa.array(group["text"], pa.string()))
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides = group["doc_id"].to_numpy()[order], group["block"].to_numpy()[order]
    sizes = np.array([len(sets[i]) for i in order])
    values, numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(values), dtype=bool)
    root = np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    both = len(np.unique(sides)) > 1
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes * least_percent, sizes[i] * 100, side="right")
        if end <= i + 1:
            continue
        own = numbers[at[i] : at[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[numbers[at[i + 1] : at[end]]], at[i + 1 : end] - at[i + 1], dtype=np.int64)
        marked[own] = False
        near = 100 * shared >= least_percent * (sizes[i] + sizes[i + 1 : end] - shared)
        if both:
            near &= sides[i + 1 : end] != sides[i]
        for j in np.flatnonzero(near) + i + 1:
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    tops = np.array([top(i) for i in range(len(ids))])
    least = pd.Series(ids).groupby(tops).transform("min").to_numpy()
    return pd.DataFrame({"a": ids, "b": least})[ids != least]


def _remaining_tiles(member: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs of blocks that can still join documents of one family, given the groups found inside its blocks.

    Documents of a family's largest group are joined already, so only the
    others, in blocks of their own, have to meet all blocks.
    """
    parts = member.where("blocks > 1").join(grouped.select("node", F.col("component").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
    largest = parts.groupBy("component", "part").agg(F.sum("n_shingles").alias("n")).groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    parts = parts.drop("block", "blocks").join(largest, "component").withColumn("open", F.col("part") != F.col("largest"))
    blocks = lambda of: F.ceil(F.sum(F.when(of, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES).cast("int")
    counts = parts.groupBy("component").agg(blocks(F.col("open")).alias("a"), blocks(~F.col("open")).alias("b")).where("a > 0")
    dealt = parts.join(counts, "component").withColumn("block", F.expr("int(if(open, pmod(xxhash64(node), a), a + pmod(xxhash64(node), b)))"))
    return dealt.withColumn("other", F.explode(F.expr("sequence(0, if(open, a + b, a) - 1)"))).select(
        F.col("node").alias("doc_id"), "component", "block", F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b")
    )


def group_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents joined by chains of links, with the smallest id of each group.

    Two documents are linked if their sets of 5-word shingles share at least
    `least_percent` of their union. Documents with equal sets are represented by
    one of them. Representatives that share a band, directly or through
    others, form a family. A family is compared in blocks of bounded size,
    first each block in itself and with the family's first document, then the
    documents that are still apart with all blocks. No list of pairs is
    written: each task returns at most one row per document.

    NULL, empty and blank texts have no shingles and are linked with nothing.
    Documents without a doc_id are kept and linked with nothing. Repeated rows
    each give a row. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    count = band_count(least_percent)
    signed = texts.mapInArrow(lambda batches: _signatures(batches, count), "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>").checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    chosen = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"))
    ).checkpoint()
    banded = chosen.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(shared, "band").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    families = families.join(chosen.select(F.col("rep").alias("node"), "n_shingles"), "node").checkpoint()
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).checkpoint()
    # The first document of a family is in each of its blocks.
    first = member.where("node = component AND blocks > 1").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    inside = member.union(first.select(*member.columns)).select(
        F.col("node").alias("doc_id"), "component", F.lit(0).alias("block"), F.col("block").alias("tile_a"), F.col("block").alias("tile_b")
    )
    compare = lambda tiles: (
        tiles.join(texts, "doc_id").groupBy("component", "tile_a", "tile_b").applyInPandas(lambda group: _linked(group, least_percent), "a long, b long")
    )
    links = compare(inside).checkpoint()
    grouped = connected_components(links)
    if not member.where("blocks > 1").isEmpty():
        grouped = connected_components(links.union(compare(_remaining_tiles(member, grouped))))
    named = chosen.join(grouped, chosen.rep == grouped.node, "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    return (
        signed.drop("bands")
        .join(named, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents without those that a smaller doc_id of their group stands for; same columns."""
    return docs.join(group_near_duplicates(docs, least_percent).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def run_group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored documents."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Rank documents for the terms of benchmark items, by dense matrix multiplication.

The terms of a block of items make a compact vocabulary. Documents are turned
into tiles with one row per document and one column per term, holding the
weight that the term has in the document. A tile times the matrix of item
terms gives the scores of all its documents for all items at once. All numbers
are integers held as doubles; every sum stays below 2**53, so no score is
rounded and equal scores stay equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import runs, split_by_symbols, text_bytes, words_of
from fleetlens.session import ensure_checkpoint_dir

#: Documents returned for each item.
MOST_FOUND = 10
#: Distinct terms times items of a block; a larger benchmark is searched in more passes over the documents.
BLOCK_ENTRIES = 1 << 22
#: Terms and entries of a tile.
TILE_TERMS, TILE_ENTRIES = 1 << 10, 1 << 21
#: A term weighs less than 10**6 < 2**20 in a document, so with entries of so many bits a tile sums up to less than 2**53.
ENTRY_BITS = 53 - 20 - 10

_WORD = split_by_symbols()


@dataclass
class ItemBlock:
    """The terms of some items: sorted hashes, and how often each term occurs in each item."""

    items: list
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(items: list, terms: list[Counter]) -> ItemBlock:
        vocabulary = np.array(sorted(set().union(*terms)), dtype=np.uint64)
        counts = np.zeros((len(vocabulary), len(items)), dtype=np.int64)
        for i, own in enumerate(terms):
            counts[np.searchsorted(vocabulary, np.array(list(own), dtype=np.uint64)), i] = list(own.values())
        return ItemBlock(items, vocabulary, counts)


def item_blocks(benchmark: DataFrame) -> Iterator[ItemBlock]:
    """Blocks of at most BLOCK_ENTRIES entries, or of one item; only one block at a time is in memory."""
    items, terms, vocabulary = [], [], set()
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct().toLocalIterator():
        own = Counter(words_of(*text_bytes(pa.array([row.text])), _WORD).hashes.tolist())
        if not own:
            continue
        if items and len(vocabulary | own.keys()) * (len(items) + 1) > BLOCK_ENTRIES:
            yield ItemBlock.of(items, terms)
            items, terms, vocabulary = [], [], set()
        items.append(row.item_id)
        terms.append(own)
        vocabulary |= own.keys()
    if items:
        yield ItemBlock.of(items, terms)


def _occurrences(batch: pa.RecordBatch, terms: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few documents at a time: ids, sizes, and the (row, term, occurrences) of all vocabulary terms in them."""
    for run in runs(batch):
        found = words_of(*text_bytes(run.column("text")), _WORD)
        sizes = np.diff(found.first)
        at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
        known = terms[at] == found.hashes
        step = max(1, TILE_ENTRIES // len(terms))
        for i in range(0, len(sizes), step):
            rows = sizes[i : i + step]
            own = slice(found.first[i], found.first[i + len(rows)])
            cells = np.repeat(np.arange(len(rows)), rows) * len(terms) + at[own]
            counts = np.bincount(cells[known[own]], minlength=1)
            filled = np.flatnonzero(counts)
            yield run.column("doc_id").slice(i, len(rows)), rows, filled // len(terms), filled % len(terms), counts[filled]


def corpus_statistics(docs: DataFrame, block) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms with repeats, and for each vocabulary term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = block.value.terms
        held, documents, size = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, term, _ in _occurrences(batch, terms):
                held += np.bincount(term, minlength=len(terms))
                documents += int((sizes > 0).sum())
                size += int(sizes.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *seen.tolist()], "n": [documents, size, *held[seen].tolist()]})

    totals = {r.term: r.n for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(block.value.terms))])


def item_tiles(counts: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(first term, shift, matrix): the weighted item terms, cut by terms and into entries of ENTRY_BITS bits."""
    tiles = []
    for first in range(0, len(weights), TILE_TERMS):
        rest = counts[first : first + TILE_TERMS] * weights[first : first + TILE_TERMS, None]
        shift = 0
        while rest.any():
            tiles.append((first, shift, (rest & ((1 << ENTRY_BITS) - 1)).astype(np.float64)))
            rest, shift = rest >> ENTRY_BITS, shift + ENTRY_BITS
    return tiles


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` highest scores of each column, equal ones by ascending id."""
    order = np.lexsort((ids, -scores), axis=0)[:most]
    return np.take_along_axis(scores, order, axis=0), np.take_along_axis(ids, order, axis=0)


def _rank_block(docs: DataFrame, items: ItemBlock, most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for each item of one block."""
    block = docs.sparkSession.sparkContext.broadcast(items)
    documents, size, held = corpus_statistics(docs, block)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) if n else 0 for n in held], dtype=np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = block.value.terms
        tiles = item_tiles(block.value.counts, weights)
        count = len(block.value.items)
        best, best_ids = np.zeros((most, count), dtype=np.int64), np.zeros((most, count), dtype=np.int64)
        for batch in batches:
            for ids, sizes, row, term, times in _occurrences(batch, terms):
                # Whole numbers of any size: the corpus may hold more terms than 64 bits allow to multiply.
                norm = np.array([25 + 75 * n * documents // max(size, 1) for n in sizes.tolist()], dtype=np.int64)
                impact = np.zeros((len(sizes), len(terms)))
                impact[row, term] = 1_000_000_000 * times // (1000 * times + 8 * norm[row])
                scores = np.zeros((len(sizes), count), dtype=np.int64)
                for first, shift, matrix in tiles:
                    scores += (impact[:, first : first + TILE_TERMS] @ matrix).astype(np.int64) << shift
                scores[np.array(ids.is_null())] = 0
                better = (scores >= np.maximum(best[-1], 1)).any(axis=1)
                if better.any():
                    own = np.array(ids.fill_null(0))[better]
                    best, best_ids = _best(
                        np.concatenate([best, scores[better]]), np.concatenate([best_ids, np.repeat(own[:, None], count, axis=1)]), most
                    )
        place, item = np.nonzero(best)
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": best_ids[place, item], "score": best[place, item]})

    return docs.mapInArrow(rank, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, benchmark: DataFrame, most: int = MOST_FOUND) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` highest-scoring documents of each benchmark item.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. Rare terms weigh more, repeats in a document
    weigh ever less, and long documents are held back. A term that an item
    repeats counts each time. Equal scores are ranked by ascending doc_id.

    Documents without text have no terms and do not count; documents without
    a doc_id count for the statistics but are not returned. Items without id or
    terms find nothing. Repeated items are searched once; items that share an
    id but not a text each have their own ranks. Repeated documents are each
    ranked. Empty tables give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for items in item_blocks(benchmark):
        ranked = _rank_block(docs, items, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = docs.sparkSession.createDataFrame(list(enumerate(items.items)), f"item long, item_id {item_type}")
        # Written block by block, so that no more than one block of items is held at a time.
        found = found.union(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").checkpoint())
    return found


def run_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored documents for all benchmark items."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

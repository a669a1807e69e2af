"""Join documents whose sets of word shingles are nearly equal, by two ways for small and large sets.

Small sets list all of their subsets of fixed sizes: sets that share such a
subset are linked at once, and one set of each subset's group stands for it,
so no pairs are listed. Large sets have too many subsets; their shingles are
put into inverted lists, which are scanned for partners. Before that, large
sets are dealt to tasks: cut into parts by hash, two linked sets agree on at
least one part. The size up to which sets count as small is chosen by cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import mix, runs, split_by_space, text_bytes, words_of
from fleetlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
#: Percent of the union that two linked sets share at least.
LEAST_PERCENT = 90
#: Sizes from which sets are never small: their subsets are far too many.
MOST_SMALL = 64
#: Parts with fewer shingles say little and are left out where enough others are left.
FULL_PART = 2
#: A comparison task holds two blocks of about so many shingles.
BLOCK_SHINGLES = 1_000_000

_SPACE = split_by_space()
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def most_apart(shared: int, percent: int) -> int:
    """How many shingles two linked sets that share `shared` may have on either side beyond them, together."""
    return shared * (100 - percent) // percent


def subset_sizes(size: int, percent: int) -> list[int]:
    """The sizes of the subsets that a set of `size` may share with a linked one."""
    return [c for c in range(size, 0, -1) if size - c <= most_apart(c, percent)]


@lru_cache(maxsize=1024)
def part_counts(level: int, percent: int) -> tuple[int, int, int]:
    """(largest size, parts, spare parts) of a level of set sizes.

    Linked sets of which the smaller is at this level differ in fewer shingles
    than there are parts, so that more than `spare` parts agree.
    """
    largest = 1
    for _ in range(level):
        largest = max(largest + 1, largest * 100 // percent)
    apart = most_apart(largest, percent)
    spare = 2 + apart // 16
    return largest, apart + 1 + spare, spare


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of several texts in ascending order, and the text of each.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    found = words_of(*text_bytes(texts), _SPACE)
    count = np.diff(found.first)
    length = np.minimum(count, SHINGLE_WORDS)
    shingles = np.where(count > 0, count - length + 1, 0)
    text = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + found.first[text]
    hashes = length[text].astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        more = k < length[text]
        hashes[more] = mix(hashes[more] * _FACTOR + found.hashes[at[more] + k])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def _totals(values: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Sums of values modulo 2**64 for each text."""
    total = np.zeros(count, dtype=np.uint64)
    np.add.at(total, text, values)
    return total


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two checksums of the set of every document."""
    for batch in batches:
        for run in runs(batch):
            hashes, text = shingle_sets(run.column("text"))
            n = np.bincount(text, minlength=run.num_rows)
            sums = [_totals(v, text, run.num_rows).view(np.int64) for v in (hashes, mix(hashes * _FACTOR))]
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(n, pa.int64()), *map(pa.array, sums)], ["doc_id", "n_shingles", "sum_a", "sum_b"])


def small_size(sizes: dict[int, int], percent: int) -> int:
    """The size up to which listing subsets costs least, given how many sets there are of each size.

    A small set costs one row per subset. A large one costs a row per part and an entry in
    each of its inverted lists; so does a small one that can be linked with a large one.
    """

    def cost(small: int) -> int:
        total = 0
        for size, count in sizes.items():
            if size <= small:
                total += count * sum(comb(size, c) for c in subset_sizes(size, percent))
            if 100 * size >= percent * (small + 1):
                total += count * (size + 2 * most_apart(size, percent) + 6)
        return total

    return min(range(1, MOST_SMALL), key=cost)


def _subset_keys(own: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
    """(hash, shingles left out, most that a linked set may leave out) of all subsets that the set may share with one."""
    for size in subset_sizes(len(own), percent):
        missing = len(own) - size
        total = own.sum()
        for left_out in combinations(own, missing):
            rest = total - np.array(left_out, dtype=np.uint64).sum()
            yield int(mix(np.array([rest + np.uint64(size)]))[0]), missing, most_apart(size, percent) - missing


def _part_keys(hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the parts of all sets, each at its own level and at the next lower one if smaller partners stand there.

    A set leaves out thin parts as long as they are no more than the spare ones: of the
    parts on which it agrees with a linked set, one is then full, or both sets list their thin ones.
    """
    found_text, found_key = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    level, lower = 0, 0
    while lower < sizes.max(initial=0):
        largest, parts, spare = part_counts(level, percent)
        # Smaller partners of a set reach down to `percent` of its size.
        here = (sizes > lower) & (percent * sizes <= 100 * largest)
        level, lower = level + 1, largest
        if not here.any():
            continue
        rows = np.flatnonzero(here)
        place = np.cumsum(here) - 1
        own = here[text]
        part = ((mix(hashes[own] + _FACTOR) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cell = place[text[own]] * parts + part
        held = np.bincount(cell, minlength=len(rows) * parts).reshape(-1, parts)
        sums = _totals(mix(hashes[own]), cell, held.size).reshape(-1, parts)
        thin = held < FULL_PART
        listed = ~thin | (thin.sum(axis=1) > spare)[:, None]
        row, part = np.nonzero(listed)
        label = np.uint64(level) << np.uint64(32) | part.astype(np.uint64)
        found_text.append(rows[row])
        found_key.append(mix(sums[row, part] + mix(label)))
    return np.concatenate(found_text), np.concatenate(found_key)


def _keys(batches: Iterator[pa.RecordBatch], small: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, missing, room): subsets of small sets, and parts of large ones and of small ones near them, without `missing`."""
    for batch in batches:
        for run in runs(batch):
            hashes, text = shingle_sets(run.column("text"))
            sizes = np.bincount(text, minlength=run.num_rows)
            first = np.cumsum(sizes) - sizes
            subsets = [(i, *key) for i in np.flatnonzero((sizes > 0) & (sizes <= small)) for key in _subset_keys(hashes[first[i] : first[i] + sizes[i]], percent)]
            large = 100 * sizes >= percent * (small + 1)
            part_text, part_key = _part_keys(hashes[large[text]], text[large[text]], np.where(large, sizes, 0), percent)
            at = np.concatenate([np.array([i for i, *_ in subsets], dtype=np.int64), part_text])
            keys = np.concatenate([np.array([key for _, key, *_ in subsets], dtype=np.uint64), part_key])
            left_out = [pa.array([entry[k] for entry in subsets] + [None] * len(part_key), pa.int32()) for k in (2, 3)]
            yield pa.RecordBatch.from_arrays([run.column("doc_id").take(pa.array(at)), pa.array(keys.view(np.int64)), *left_out], ["doc_id", "key", "missing", "room"])


def _linked(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Scan the inverted lists of one task's sets; return each linked document with the smallest one it is joined to.

    Sets are taken by size. A linked partner misses few shingles of a set, so it
    stands in one of the lists of the set's rarest shingles. Only partners that
    no chain of links has reached yet are counted in full.
    """
    group = group.drop_duplicates("doc_id")
    hashes, text = shingle_sets(pa.array(group["text"], pa.string()))
    sizes = np.bincount(text, minlength=len(group))
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    ids, sides, sizes = group["doc_id"].to_numpy()[order], group["block"].to_numpy()[order], sizes[order]
    both = len(np.unique(sides)) > 1
    _, shingle, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    holder = place[text]
    # The sets of each shingle by size, and the shingles of each set, rarest first.
    by_list = np.lexsort((holder, shingle))
    lists, list_at = holder[by_list], np.concatenate([[0], np.cumsum(copies)])
    by_set = np.lexsort((shingle, copies[shingle], holder))
    own, own_at = shingle[by_set], np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(copies), dtype=bool)
    group_of = np.arange(len(ids))
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes * percent, sizes[i] * 100, side="right")
        if not (group_of[i + 1 : end] != group_of[i]).any():
            continue
        mine = own[own_at[i] : own_at[i + 1]]
        rare = mine[: sizes[i] * (100 - percent) // 100 + 1]
        seen = np.unique(np.concatenate([lists[list_at[s] : list_at[s + 1]] for s in rare]))
        seen = seen[(seen > i) & (seen < end)]
        seen = seen[group_of[seen] != group_of[i]]
        if both:
            seen = seen[sides[seen] != sides[i]]
        marked[mine] = True
        for j in seen:
            if group_of[j] != group_of[i]:
                shared = int(marked[own[own_at[j] : own_at[j + 1]]].sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group_of[group_of == group_of[j]] = group_of[i]
        marked[mine] = False
    least = pd.Series(ids).groupby(group_of).transform("min").to_numpy()
    return pd.DataFrame({"a": ids, "b": least})[ids != least]


def join_similar(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents joined by chains of links, with the smallest id of each group.

    Two documents are linked if their sets of 3-word shingles share at least
    `percent` (50 or more) of their union. Documents with equal sets are
    represented by one of them. Sets that agree on a part, directly or through
    others, are compared in blocks of bounded size, each pair of blocks in a
    task of its own; no list of pairs is written.

    NULL, empty and blank texts have an empty set and are linked with nothing.
    Documents without a doc_id are linked with nothing. Repeated rows each
    give a row. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sized = texts.mapInArrow(_sizes, "doc_id long, n_shingles long, sum_a long, sum_b long").checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    chosen = sized.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc_id")).checkpoint()
    counts = chosen.where(F.col("n_shingles") <= MOST_SMALL).groupBy("n_shingles").count()
    small = small_size({r.n_shingles: r["count"] for r in counts.collect()}, percent)
    # One text for each set; copies of the chosen row are the same text.
    chosen_texts = texts.join(chosen.select("doc_id"), "doc_id", "left_semi")
    keys = chosen_texts.mapInArrow(lambda batches: _keys(batches, small, percent), "doc_id long, key long, missing int, room int").checkpoint()

    # Of the sets with a common subset, the one that leaves out least is linked with all others that can be linked there at all.
    subsets = keys.where("missing IS NOT NULL")
    nearest = subsets.groupBy("key").agg(F.min(F.struct("missing", "doc_id")).alias("near"), F.count("*").alias("n")).where("n > 1")
    small_links = subsets.join(nearest, "key").where("near.missing <= room AND near.doc_id != doc_id").select(F.col("doc_id").alias("a"), F.col("near.doc_id").alias("b"))

    parts = keys.where("missing IS NULL").select("doc_id", "key")
    shared = parts.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(parts.join(shared, "key").select(F.col("doc_id").alias("a"), "b"))
    families = families.join(chosen.select(F.col("doc_id").alias("node"), "n_shingles"), "node").checkpoint()
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block meets each other block once, and itself.
    tiles = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("node").alias("doc_id"), "component", "block", F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b")
    )
    large_links = tiles.join(texts, "doc_id").groupBy("component", "tile_a", "tile_b").applyInPandas(lambda group: _linked(group, percent), "a long, b long")

    joined = connected_components(small_links.union(large_links))
    named = chosen.join(joined, chosen.doc_id == joined.node, "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    return sized.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def run_join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored documents."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))

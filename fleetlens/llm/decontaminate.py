"""Find and remove benchmark passages in documents with a generalised suffix automaton.

The automaton of benchmark items reads a document word by word and always
knows the longest run of words up to here that some item also holds. Where
that run reaches the window length, the document repeats the benchmark.

A filter of bounded size first tells which documents can hold a window at all.
Only those are sent to tasks that build the automata; all others stay where
they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.words import Words, mix, runs, split_by_symbols, text_bytes, words_of

WINDOW = 10
#: Text of items in one automaton, which takes about a hundred times as much memory. Further items are searched in further passes.
PASS_BYTES = 2 << 20
#: Share of hit words from which on nothing useful is left of a document.
MOST_COVERED = 0.5

#: The filter has so many bits for each window of the benchmark, within these bounds (the upper one is 128 MB), and sets so many of them.
BITS_PER_WINDOW, LEAST_BITS, MOST_BITS, BITS_SET = 32, 1 << 16, 1 << 30, 4

_WORD = split_by_symbols()
_SLOTS = 1 << 20


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A slot for each pair of neighbouring words."""
    return (mix(hashes[:-1] * np.uint64(31) + hashes[1:]) & np.uint64(_SLOTS - 1)).astype(np.int64)


class BenchmarkAutomaton:
    """Suffix automaton of several word sequences; states also know which items' windows end in them."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names = [name for name, _ in items]
        self.least = min([window, *(len(words) for _, words in items if len(words))])
        self.seen_words, self.seen_pairs = np.zeros(_SLOTS, dtype=bool), np.zeros(_SLOTS, dtype=bool)
        ends: list[tuple[int, int, int]] = []
        for number, (_, words) in enumerate(items):
            self.seen_words[(words & np.uint64(_SLOTS - 1)).astype(np.int64)] = True
            if len(words) > 1:
                self.seen_pairs[_pairs(words)] = True
            state = 0
            for i, word in enumerate(words.tolist()):
                state = self._extend(state, word)
                if i + 1 >= min(window, len(words)):
                    ends.append((number, i, min(window, len(words))))
        # A window lies in the state that the automaton reaches by reading it.
        self.windows: dict[int, tuple[tuple[int, int], ...]] = {}
        for number, i, size in ends:
            state = 0
            for word in items[number][1][i + 1 - size : i + 1].tolist():
                state = self.next[state][word]
            if (size, number) not in (known := self.windows.get(state, ())):
                self.windows[state] = (*known, (size, number))
        #: The nearest state at or above each one, along the suffix links, that holds windows.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]] if state else -1

    def _extend(self, last: int, word: int) -> int:
        """Add a word behind the state `last` and return the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _new(self, length: int, onward: dict[int, int], link: int) -> int:
        self.next.append(onward)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter sequences of `target` that pass through `at` a state of their own."""
        short = self._new(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _read(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (position, size, item) for each window that ends at a position."""
        state = matched = 0
        for position, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            at = self.nearest[state]
            while at >= 0:
                for size, item in self.windows[at]:
                    if size <= matched:
                        yield position, size, item
                at = self.nearest[self.link[at]] if at else -1

    def search(self, found: Words) -> tuple[np.ndarray, list[set[int]]]:
        """Mark the hit words of several texts and list the items found in each text.

        Only stretches in which every pair of neighbours also stands in some
        item can hold a window; the automaton reads those and skips the rest.
        """
        hit = np.zeros(len(found.hashes), dtype=bool)
        items: list[set[int]] = [set() for _ in found.first[1:]]
        if not len(hit) or not self.names:
            return hit, items
        text = np.repeat(np.arange(len(items)), np.diff(found.first))
        known = self.seen_words[(found.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)]
        joined = self.seen_pairs[_pairs(found.hashes)] & (text[1:] == text[:-1]) & known[1:] & known[:-1]
        starts = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
        for a, b in zip(starts[ends - starts >= self.least].tolist(), ends[ends - starts >= self.least].tolist()):
            for position, size, item in self._read(found.hashes[a:b].tolist()):
                hit[a + position + 1 - size : a + position + 1] = True
                items[text[a]].add(item)
        return hit, items


def _windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and the number of the text of each."""
    count = max(0, len(found.hashes) - size + 1)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    inside = text[:count] == text[size - 1 :][:count]
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + found.hashes[k : k + count]
    return mix(total[inside]), text[:count][inside]


def _item_windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The windows of items by their size; an item of fewer words than a window is one window."""
    found = words_of(*text_bytes(texts), _WORD)
    sizes = np.minimum(np.diff(found.first), WINDOW)
    for size in np.unique(sizes[sizes > 0]).tolist():
        hashes, text = _windows(found, size)
        yield size, hashes[sizes[text] == size]


def _slot(hashes: np.ndarray, k: int, bits: int) -> np.ndarray:
    """The k-th bit of the filter that belongs to each hash."""
    return (hashes + np.uint64(k) * (hashes >> np.uint64(32) | np.uint64(1))) & np.uint64(bits - 1)


class WindowFilter:
    """Tells which texts can hold a window of the benchmark: never misses one, and seldom names a text without any."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words

    def may_match(self, found: Words) -> np.ndarray:
        """Whether each text may hold a window."""
        marked = np.zeros(len(found.first) - 1, dtype=bool)
        for size in self.sizes:
            hashes, text = _windows(found, size)
            for k in range(BITS_SET):
                slot = _slot(hashes, k, 64 * len(self.words))
                known = (self.words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                hashes, text = hashes[known], text[known]
            marked[text] = True
        return marked


def _window_filter(items: DataFrame) -> WindowFilter | None:
    """The filter of all items, put together in Spark; None if no item has words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch):
                rows = [(size, len(hashes)) for size, hashes in _item_windows(run.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 2, ["size", "n"])

    counts = items.select("text").mapInArrow(count, "size long, n long").groupBy("size").agg(F.sum("n").alias("n")).collect()
    if not counts:
        return None
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_WINDOW * sum(row.n for row in counts)).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch):
                for _, hashes in _item_windows(run.column("text")):
                    slots = np.unique(np.concatenate([_slot(hashes, k, bits) for k in range(BITS_SET)]))
                    masks = (np.uint64(1) << (slots & np.uint64(63))).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).astype(np.int64)), pa.array(masks)], ["at", "mask"])

    filled = items.select("text").mapInArrow(fill, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[filled["at"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return WindowFilter(sorted(row["size"] for row in counts), words)


def _sift(docs: DataFrame, known: WindowFilter | None) -> Callable[[bool], DataFrame]:
    """Split documents: given True those that may hold a window, given False all others; `_words` has their number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def part(wanted: bool) -> DataFrame:
        def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run in runs(batch):
                    found = words_of(*text_bytes(run.column("text")), _WORD)
                    marked = shared.value.may_match(found) if shared.value else np.zeros(run.num_rows, dtype=bool)
                    yield run.append_column("_words", pa.array(np.diff(found.first), pa.int64())).filter(pa.array(marked == wanted))

        return docs.mapInArrow(sift, StructType([*docs.schema.fields, StructField("_words", LongType())]))

    return part


_SPANS = "array<struct<first:long,after:long,start:long,end:long>>"


def _search_texts(texts: pa.Array, automaton: BenchmarkAutomaton, spans: list, items: list) -> tuple[list, list]:
    """Add the hit stretches and items of one automaton to those known of each text."""
    data, at = text_bytes(texts)
    found = words_of(data, at, _WORD)
    hit, new = automaton.search(found)
    all_spans, all_items = [], []
    for i, (own, names) in enumerate(zip(spans, items)):
        a, b = found.first[i], found.first[i + 1]
        for span in own:
            hit[a + span["first"] : a + span["after"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].view(np.int8), [0]]))).reshape(-1, 2).tolist()
        all_spans.append([{"first": s, "after": e, "start": int(found.starts[a + s] - at[i]), "end": int(found.ends[a + e - 1] - at[i])} for s, e in edges])
        all_items.append(sorted({*names, *(automaton.names[n] for n in new[i])}))
    return all_spans, all_items


def _search_pass(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Search documents for the items of one pass.

    Every task gets the items first and builds their automaton, then documents
    stream through it. Documents are dealt out by the partition they come from,
    so copies of one text do not meet in one task.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = rows.schema
    dealt = rows.select(F.pmod(F.spark_partition_id(), F.lit(tasks)).alias("task"), F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("string").alias("item"), *rows.columns)
    sent = items.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "item_id", F.col("text").alias("item"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, automaton = None, [], None
        for batch in batches:
            key = np.column_stack([batch.column("task").to_numpy(), batch.column("item_id").is_null().to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if key[a, 0] != task:
                    task, held, automaton = key[a, 0], [], None
                if not key[a, 1]:
                    found = words_of(*text_bytes(part.column("item")), _WORD)
                    held += [(name, found.hashes[found.first[i] : found.first[i + 1]]) for i, name in enumerate(part.column("item_id").to_pylist())]
                    continue
                automaton = automaton or BenchmarkAutomaton(held)
                documents = part.column("row")
                spans, names = _search_texts(pc.struct_field(documents, "text"), automaton, part.column("spans").to_pylist(), part.column("items").to_pylist())
                found = [documents, pa.array(spans, part.schema.field("spans").type), pa.array(names, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(found, ["row", "spans", "items"])

    together = sent.union(dealt).repartition(tasks, "task").sortWithinPartitions("task", F.col("item_id").isNull())
    return together.mapInArrow(search, schema)


def _search(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that cannot hold a window, and (row, spans, items) of all others; both have `_words` beside the columns of docs."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    sift = _sift(docs, _window_filter(items))
    found = sift(True).select(F.struct("*").alias("row"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    for number in range(passes):
        found = _search_pass(found, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number))
    return sift(False), found


def match_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words and benchmark items of each document: (doc_id, n_words, n_hit, items, spans).

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A word is hit if it lies in any occurrence of
    ten consecutive words of an item; an item with fewer words must occur
    whole. `spans` are the byte ranges of hit stretches in the UTF-8 text.
    NULL and empty texts have no words; items without words or id never occur.
    Repeated rows are searched one by one. Empty tables give no hits or no rows.
    """
    clean, found = _search(docs.select(F.col("doc_id").cast("long"), "text"), benchmark)
    none = [F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start:long,end:long>>").alias("spans")]
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    searched = found.select("row.doc_id", F.col("row._words").alias("n_words"), hits.alias("n_hit"), "items", spans.alias("spans"))
    return clean.select("doc_id", F.col("_words").alias("n_words"), *none).union(searched)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words, hit words and items found per document, with a digest of the item ids in text order."""
    return match_benchmark(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, same columns.

    Hit stretches are cut out of the text. A document is dropped if more than
    half of its words are hit. Documents without hits stay as they are, NULL
    and empty texts too. A column `n_chars` is recounted where the text
    changed. Repeated rows are treated alike; empty tables give no rows or
    change nothing. Only documents that may hold a passage are shuffled.
    """
    clean, found = _search(docs, benchmark)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch.column("row"))
            texts, keep = [], []
            for text, total, spans in zip(rows.column("text").to_pylist(), rows.column("_words").to_pylist(), batch.column("spans").to_pylist()):
                raw = text.encode()
                edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(raw)]
                texts.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
                keep.append(sum(span["after"] - span["first"] for span in spans) <= MOST_COVERED * total)
            columns = {name: rows.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                changed = pc.list_value_length(batch.column("spans")).cast(pa.int64())
                columns["n_chars"] = pc.if_else(pc.greater(changed, 0), pc.utf8_length(columns["text"]).cast(columns["n_chars"].type), columns["n_chars"])
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(keep, pa.bool_()))

    return clean.select(*names).union(found.mapInArrow(cut, docs.schema))


def run_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stored documents for all benchmark items."""
    return contamination_report(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

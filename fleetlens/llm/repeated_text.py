"""Remove long passages that occur more than once, found by a distributed suffix sort.

Two equal strings of 200 bytes hold the same anchor: the 48-byte piece with
the smallest hash. So strings are dealt out by their anchors, and only
anchors that occur twice are looked at further. Within a group, suffixes are
merge-sorted. A comparison finds the common extension of two suffixes by
binary search over prefix hashes. Equal strings end up side by side and are
then compared byte by byte.

An anchor that stands in very many places, such as a common line, would fill
one task. Its strings are dealt out again by digests of more of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cmp_to_key

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import _LETTERS, mix, powers, runs, text_bytes

LENGTH, PIECE = 200, 48
#: Strings are compared in blocks of neighbours; all strings of a block share LENGTH - BLOCK + 1 bytes.
BLOCK = LENGTH - PIECE + 1
SHARED = LENGTH - BLOCK + 1
#: A sort handles about so many bytes at a time, cut between groups.
SORT_BYTES = 1 << 20
#: Strings of an anchor that stands in more places than this are dealt out again instead of sorted together.
CROWD = 50_000
#: So many neighbouring strings are first matched by what they have in common.
NEIGHBOURS = 16


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which the hash of any range follows."""

    def __init__(self, data: np.ndarray):
        self.power = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * self.power[0, : len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.power[1, start])


def anchored_runs(data: np.ndarray, at: np.ndarray, hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: (text, first start, end of starts, anchor).

    Where several pieces hash alike, the leftmost is the anchor, so that it
    depends on nothing but the string itself.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    pieces = np.arange(len(data) - PIECE + 1)
    least = (hashes.of(pieces, PIECE) & np.uint64(0xFFFFFFFF00000000)) | pieces.astype(np.uint64)
    width = 1
    while width * 2 <= LENGTH - PIECE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - PIECE + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= at[text + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(anchor))
    first, end = first[whole[first]], end[whole[first]]
    return text[first], first, end, anchor[first]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch):
            data, at = text_bytes(run.column("text"))
            hashes = PrefixHashes(data)
            text, first, _, anchor = anchored_runs(data, at, hashes)
            owner = run.column("owner").to_numpy(zero_copy_only=False)[text]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.of(anchor, PIECE).view(np.int64)), pa.array(owner), pa.array(first - at[text])], ["anchor", "owner", "start"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked runs of each text into blocks, keyed by the bytes that all strings of the block share."""
    for batch in batches:
        for run in runs(batch):
            data, at = text_bytes(run.column("text"))
            hashes = PrefixHashes(data)
            text, first, end, anchor = anchored_runs(data, at, hashes)
            starts = run.column("starts")
            marked = np.asarray(starts.flatten()) + np.repeat(at[:-1], np.asarray(starts.value_lengths()))
            chosen = np.isin(first, marked)
            text, first, end, anchor = text[chosen], first[chosen], end[chosen], anchor[chosen]
            crowded = run.column("crowded")
            busy = np.isin(first, np.asarray(crowded.flatten()) + np.repeat(at[:-1], np.asarray(crowded.value_lengths())))
            parts = []
            for b in range(-(-LENGTH // BLOCK)):
                shared = anchor - b * BLOCK
                low, high = np.maximum(first, shared - BLOCK + 1), np.minimum(end, shared + 1)
                some = low < high
                parts.append((text[some], low[some], high[some], shared[some], np.full(some.sum(), b), busy[some]))
            text, low, high, shared, number, busy = (np.concatenate(x) for x in zip(*parts))
            size = high - low + LENGTH - 1
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(mix(hashes.of(shared, SHARED) + number.astype(np.uint64)).view(np.int64)),
                    pa.array(mix(hashes.of(low, size) + (size * BLOCK + shared - low).astype(np.uint64)).view(np.int64)),
                    pa.array(run.column("owner").to_numpy(zero_copy_only=False)[text]),
                    pa.array(low - at[text]),
                    pa.array(shared - low),
                    pa.array([raw[a : a + n] for a, n in zip(low.tolist(), size.tolist())], pa.binary()),
                    pa.array(busy),
                ],
                ["key", "digest", "owner", "start", "lead", "bytes", "crowded"],
            )


def _suffix_order(keys: np.ndarray, begins: np.ndarray, ends: np.ndarray, data: bytes, hashes: PrefixHashes) -> np.ndarray:
    """Rank of the suffixes that begin at `begins`, ordered by key, then by their bytes.

    Python's sort is a merge sort. Each comparison finds the common length by
    halving, with one pair of hashes a step.
    """
    sums, power = memoryview(hashes.sums), memoryview(hashes.power[1])
    full = (1 << 64) - 1
    begin, end = begins.tolist(), ends.tolist()

    def compare(i: int, j: int) -> int:
        a, b = begin[i], begin[j]
        low, high = 0, min(end[i] - a, end[j] - b)
        most = high
        while low < high:
            middle = (low + high + 1) // 2
            if (sums[a + middle] - sums[a]) * power[a] & full == (sums[b + middle] - sums[b]) * power[b] & full:
                low = middle
            else:
                high = middle - 1
        return (end[i] - a) - (end[j] - b) if low == most else data[a + low] - data[b + low]

    order: list[int] = []
    edges = np.flatnonzero(np.diff(keys)) + 1
    for a, b in zip([0, *edges], [*edges, len(keys)]):
        order += sorted(range(a, b), key=cmp_to_key(compare))
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.arange(len(keys))
    return rank


def repeated_starts(keys: np.ndarray, pieces: list[bytes], lead: np.ndarray) -> list[np.ndarray]:
    """For each byte piece, which of its strings of LENGTH bytes also stand in another piece with its key.

    `keys` are sorted. Suffixes are sorted where the shared bytes begin. The
    order one byte further left follows from that byte and the order before.
    """
    sizes = np.array([len(p) for p in pieces])
    base = np.cumsum(sizes) - sizes
    joined = b"".join(pieces)
    data = np.frombuffer(joined + bytes(8), dtype=np.uint8)
    hashes = PrefixHashes(data)
    words = np.ndarray(len(joined) + 1, dtype="<u8", buffer=data, strides=(1,))
    group = np.cumsum(np.concatenate([[0], np.diff(keys) != 0]))
    rank = _suffix_order(keys, base + lead, base + sizes, joined, hashes)
    strings = sizes - LENGTH + 1
    found = [np.zeros(n, dtype=bool) for n in strings]
    flat, first = np.zeros(strings.sum(), dtype=bool), np.cumsum(strings) - strings
    present = np.arange(len(pieces))
    for step in range(BLOCK):
        if step:
            present = present[lead[present] >= step]
            byte = data[base[present] + lead[present] - step].astype(np.int64)
            order = np.argsort((group[present] << 40) | (byte << 32) | rank[present], kind="stable")
            rank[present[order]] = np.arange(len(present))
        ordered = present[np.argsort(rank[present])]
        ordered = ordered[lead[ordered] - step < strings[ordered]]
        at = base[ordered] + lead[ordered] - step
        code = hashes.of(at, LENGTH)
        same = np.flatnonzero((code[1:] == code[:-1]) & (group[ordered[1:]] == group[ordered[:-1]]))
        for k in range(0, LENGTH, 8):
            same = same[words[at[same] + k] == words[at[same + 1] + k]]
        for side in (ordered[same], ordered[same + 1]):
            flat[first[side] + lead[side] - step] = True
    for i, n in enumerate(strings):
        found[i] = flat[first[i] : first[i] + n]
    return found


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole groups together, about SORT_BYTES at a time; rows arrive ordered by key."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        keys = rows.column("key").to_numpy()
        found = repeated_starts(keys, rows.column("bytes").to_pylist(), rows.column("lead").to_numpy())
        found = [np.ones_like(f) if many else f for f, many in zip(found, rows.column("many").to_pylist())]
        edges = [np.flatnonzero(np.diff(np.concatenate([[0], f.view(np.int8), [0]]))) for f in found]
        return pa.RecordBatch.from_arrays([pa.array(keys), rows.column("digest").combine_chunks(), pa.array([e.tolist() for e in edges], pa.list_(pa.int64()))], ["key", "digest", "edges"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > SORT_BYTES:
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            if len(cuts):
                yield solve(rows.slice(0, int(cuts[-1])))
                held = rows.slice(int(cuts[-1])).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held and sum(b.num_rows for b in held):
        yield solve(pa.Table.from_batches(held))


def _codes(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digests of what each `width` neighbouring strings of a piece have in common; `at` is the last string's start.

    Strings are counted from the anchor, so equal strings of two pieces fall
    in equal places. With a width of 1, only strings close to `near` are taken.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in batch.to_pylist():
                data, strings = piece["bytes"], len(piece["bytes"]) - LENGTH + 1
                if width == 1:
                    places = [s for a in piece["near"] for s in range(max(0, a - NEIGHBOURS + 1), min(a + 1, strings))]
                else:
                    places = range(piece["lead"] % width, strings + width - 1, width)
                rows += [(piece["key"], piece["digest"], piece["many"], a, hashlib.blake2b(data[a : a + LENGTH - width + 1], digest_size=16).digest()) for a in places]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "digest", "many", "at", "code"])

    return digests


def _crowded_edges(pieces: DataFrame) -> DataFrame:
    """(key, digest, edges) of pieces around crowded anchors, without bringing an anchor's pieces together."""

    def repeated(found: DataFrame, width: int) -> DataFrame:
        codes = found.mapInArrow(_codes(width), "key long, digest long, many boolean, at long, code binary")
        twice = codes.groupBy("code").agg(((F.min("digest") != F.max("digest")) | F.max("many")).alias("_twice")).where("_twice").select("code")
        return codes.join(twice, "code").groupBy("key", "digest").agg(F.collect_list("at").alias("near"))

    near = repeated(pieces, NEIGHBOURS)
    same = repeated(pieces.join(near, ["key", "digest"]), 1)
    return same.select("key", "digest", F.flatten(F.transform("near", lambda s: F.array(s, s + 1))).alias("edges"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove every byte that a repeated string covers, and describe what is left."""
    for batch in batches:
        rows = []
        for owner, text, ranges in zip(batch["owner"], batch["text"], batch["ranges"]):
            raw = text.encode()
            change = np.zeros(len(raw) + 1, dtype=np.int64)
            for part in ranges:
                np.add.at(change, part["start"] + np.asarray(part["edges"][::2], dtype=np.int64), 1)
                np.add.at(change, part["start"] + np.asarray(part["edges"][1::2], dtype=np.int64) + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            left = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
            spans = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            rows.append((owner, int(gone.sum()), len(spans) // 2, hashlib.sha256(left).hexdigest(), left, spans.tolist()))
        yield pd.DataFrame(rows, columns=["owner", "n_removed", "n_spans", "kept_sha256", "kept", "spans"])


def text_number(text: Column) -> Column:
    """A number that stands for a text; few different texts share one."""
    return F.xxhash64(text)


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, owner): documents with a number for their text that no other text has.

    Texts are told apart by their SHA-256. Numbers that different texts share are so rare
    that the list of them is short; those texts get another number each.
    """
    text = F.coalesce("text", F.lit(""))
    owned = docs.select(F.col("doc_id").cast("long"), text.alias("text"), text_number(text).alias("owner"))
    whole = F.sha2("text", 256)
    shared = owned.groupBy("owner").agg(F.min(whole).alias("a"), F.max(whole).alias("b")).where("a != b").select("owner").collect()
    if not shared:
        return owned
    return owned.withColumn("owner", F.when(F.col("owner").isin([row.owner for row in shared]), F.xxhash64("owner", whole)).otherwise(F.col("owner")))


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept, spans): each text without its repeated passages.

    A byte goes if any string of 200 bytes that covers it also starts anywhere
    else in the corpus, in the same document too. `kept` has the bytes that
    are left, or NULL where all are (then read the text); `spans` lists starts
    and ends of what went. All copies of a repeated passage go.

    `crowd` only decides how strings are compared, not what is found.

    Equal texts are searched once and removed whole if they are long enough.
    NULL and empty texts have 0 bytes. Repeated rows count as copies. An empty
    table gives no rows.
    """
    owned = _numbered(docs)
    base = owned.select("doc_id", "owner", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    long_texts = owned.where(F.octet_length("text") >= LENGTH)
    anchors = long_texts.select("text", "owner").mapInArrow(_anchors, "anchor long, owner long, start long")
    # Copies of a text give equal ids, so an anchor needs two different places to count as repeated.
    place = F.xxhash64("owner", "start")
    twice = anchors.groupBy("anchor").agg(F.min(place).alias("_a"), F.max(place).alias("_b"), (F.count("*") > crowd).alias("busy")).where("_a != _b")
    marked = (
        anchors.join(twice.select("anchor", "busy"), "anchor")
        .groupBy("owner")
        .agg(F.collect_set("start").alias("starts"), F.collect_set(F.when(F.col("busy"), F.col("start"))).alias("crowded"))
    )
    copies = base.groupBy("owner").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    chosen = marked.join(copies, "owner").select(F.col("owner").alias("_owner"), "rep", "starts", "crowded")
    texts = (
        long_texts.join(chosen, (long_texts.doc_id.eqNullSafe(chosen.rep)) & (long_texts.owner == chosen["_owner"]))
        .select("owner", "text", "starts", "crowded")
        .checkpoint()
    )
    blocks = texts.mapInArrow(_blocks, "key long not null, digest long not null, owner long, start long, lead long, bytes binary, crowded boolean")
    distinct = blocks.groupBy("key", "digest").agg(
        (F.min(place) != F.max(place)).alias("many"), F.first("lead").alias("lead"), F.first("bytes").alias("bytes"), F.first("crowded").alias("crowded")
    )
    sorted_edges = (
        distinct.where("NOT crowded").repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_groups, "key long, digest long, edges array<long>")
    )
    edges = sorted_edges.where(F.size("edges") > 0).union(_crowded_edges(distinct.where("crowded")))
    ranges = blocks.select("key", "digest", "owner", "start").join(edges, ["key", "digest"]).groupBy("owner").agg(F.collect_set(F.struct("start", "edges")).alias("ranges"))
    cut = (
        texts.select("owner", "text")
        .dropDuplicates(["owner"])
        .join(ranges, "owner")
        .mapInPandas(_cut, "owner long, n_removed long, n_spans long, kept_sha256 string, kept binary, spans array<long>")
    )
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    pick = lambda all_gone, name, untouched: F.when(whole, all_gone).otherwise(F.coalesce(name, untouched)).alias(name)
    return (
        base.join(copies.where("copies > 1").select("owner", "copies"), "owner", "left")
        .join(cut, "owner", "left")
        .select(
            "doc_id",
            "n_bytes",
            pick(F.col("n_bytes"), "n_removed", F.lit(0).cast("long")),
            pick(F.lit(1).cast("long"), "n_spans", F.lit(0).cast("long")),
            pick(F.lit(hashlib.sha256(b"").hexdigest()), "kept_sha256", F.col("whole")),
            F.when(whole, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
            pick(F.array(F.lit(0).cast("long"), "n_bytes"), "spans", F.array().cast("array<long>")),
        )
    )


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stored documents for repeated passages and report what is removed."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept", "spans")

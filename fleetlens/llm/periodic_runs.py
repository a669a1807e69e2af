"""Find stretches of a text that repeat again and again, by convolution of blocks of words.

A stretch with period q holds, at a block length of at most q and more than
half of q, a whole block that occurs again q words later. For each block
length, a transform modulo a prime gives the exact sum of squared differences
between a block and every place of the window behind it. Where that sum is
zero, the distance is a candidate period, which is then followed word by word
in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import runs, text_bytes

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: A prime with a root of unity for every length up to 2**27, and a generator of its multiplicative group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: So many numbers are transformed at once, to bound a task's memory.
TRANSFORMED = 1 << 20

_P = np.uint64(PRIME)


@lru_cache(maxsize=128)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of the root of unity of order 2 * half, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    found = np.ones(1, dtype=np.uint64)
    while len(found) < half:
        found = np.concatenate([found, found * np.uint64(pow(root, len(found), PRIME)) % _P])
    return found


def _forward(rows: np.ndarray) -> np.ndarray:
    """Transform each row modulo PRIME; the result is in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % _P, (low + _P - high) * _roots(half, False) % _P], axis=2).reshape(count, size)
        half //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    """Undo _forward."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2).reshape(count, size)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % _P


def block_recurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that occur again from `block` to 2 * block - 1 words later.

    `words` are numbers from 1 to PRIME - 1. The sum of squared differences is
    known modulo PRIME, so a caller that needs certainty compares the words.
    """
    padded = np.append(words, 0).astype(np.uint64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, TRANSFORMED // (2 * block))
    for i in range(0, len(starts), step):
        own = starts[i : i + step, None]
        blocks = padded[own + np.arange(block)]
        window = padded[np.minimum(own + block + np.arange(2 * block), len(words))]
        reversed_blocks = np.zeros_like(window)
        reversed_blocks[:, 0] = blocks[:, 0]
        reversed_blocks[:, block + 1 :] = blocks[:, :0:-1]
        products = _backward(_forward(reversed_blocks) * _forward(window) % _P)[:, :block]
        squares = np.cumsum(np.pad(window * window % _P, ((0, 0), (1, 0))), axis=1)
        differences = (blocks * blocks % _P).sum(axis=1, keepdims=True) + squares[:, block : 2 * block] - squares[:, :block] + np.uint64(2) * (_P - products)
        row, offset = np.nonzero(differences % _P == 0)
        found.append((starts[i + row], offset + block))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _agreement(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The range around `at` in which every word equals the one `distance` later."""
    end, size, last = at, 64, len(words) - distance
    while end < last:
        stop = min(end + size, last)
        differ = words[end:stop] != words[end + distance : stop + distance]
        if differ.any():
            end += int(differ.argmax())
            break
        end, size = stop, 2 * size
    start, size = at, 64
    while start > 0:
        stop = max(start - size, 0)
        differ = words[stop:start] != words[stop + distance : start + distance]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, size = stop, 2 * size
    return start, end


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All (start, length, period) with at least LEAST_WORDS words and LEAST_PERIODS periods, by start and period.

    `words` numbers the words of several texts laid end to end, `text` says to
    which text each belongs. The period is the smallest one, no neighbouring
    word extends a run, and no run crosses from one text to the next.
    """
    if not len(words):
        return []
    # Number the words anew so that no two texts share a number.
    keys = text * (int(words.max()) + 1) + words
    order = np.argsort(keys, kind="stable")
    ranks = np.cumsum(np.diff(keys[order], prepend=keys[order[0]] - 1) > 0)
    words = np.empty(len(keys), dtype=np.int64)
    words[order] = ranks
    lengths = np.bincount(text)[text]
    place = ranks * len(words) + order
    found: dict[tuple[int, int], int] = {}
    # For each word, how far a run with a period of at most `block` reaches that holds it.
    reach = np.zeros(len(words), dtype=np.int64)
    block = 1
    while LEAST_PERIODS * block <= lengths.max():
        # A block can only recur as a whole if each of its words recurs at such a distance.
        place = place[lengths[place % len(words)] >= LEAST_PERIODS * block]
        after = place[np.minimum(np.searchsorted(place, place + block), len(place) - 1)]
        recurs = (after >= place + block) & (after < np.minimum(place + 2 * block, (place // len(words) + 1) * len(words)))
        again = np.zeros(len(words), dtype=bool)
        again[place[recurs] % len(words)] = True
        starts = np.flatnonzero(again[: len(words) // block * block].reshape(-1, block).all(axis=1)) * block
        # Within a run of a shorter period, only multiples of that period recur, and they give the same run.
        starts, distances = block_recurrences(words, starts[reach[starts] < starts + 3 * block - 1], block)
        new = reach[starts] < starts + distances + block
        followed: dict[int, int] = {}
        fresh = []
        for start, distance in zip(starts[new].tolist(), distances[new].tolist()):
            if followed.get(distance, 0) >= start + block:
                continue
            first, last = _agreement(words, start, distance)
            if last < start + block:
                continue
            followed[distance] = last
            end = last + distance
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                found[first, end] = min(distance, found.get((first, end), distance))
                fresh.append((first, end))
        for first, end in fresh:
            reach[first:end] = np.maximum(reach[first:end], end)
        block *= 2
    return sorted((first, end - first, period) for (first, end), period in found.items())


def _collapse(words: list[bytes], own: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    if own:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in own:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for run in runs(batch):
            data, at = text_bytes(run.column("text"))
            raw = data.tobytes()
            # Splitting bytes parts them at ASCII white space alone.
            split = [raw[a:b].split() for a, b in zip(at[:-1], at[1:])]
            counts = np.array([len(own) for own in split])
            first = np.cumsum(counts) - counts
            numbers, _ = pd.factorize(np.array([word for own in split for word in own] or [b""], dtype=object)[: counts.sum()])
            text = np.repeat(np.arange(len(split)), counts)
            own_runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for start, length, period in find_runs(numbers.astype(np.int64), text):
                own_runs[text[start]].append((int(start - first[text[start]]), length, period))
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in own_runs], pa.list_(entry)),
                    pa.array([_collapse(words, own) for words, own in zip(split, own_runs)], pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): the repeating stretches of each text, and the text with each cut to one period.

    Words are parted by ASCII white space and compared as they stand. A run is
    a stretch of at least 6 words and 4 periods that cannot be extended; runs
    are listed by start and period, in word numbers from 0. `collapsed` has the
    words that remain, joined by one space.

    NULL, empty and blank texts have no words, no runs and an empty collapsed
    text. Repeated rows each give a row; an empty table gives none. Texts are
    searched whole, one batch of rows at a time, without any shuffle.
    """
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search, schema)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Split batches of texts into words and hash them, a batch at a time in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about so many bytes, to bound a task's memory.
RUN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), dtype=np.uint64)


def split_by_space() -> np.ndarray:
    """Bytes that belong to words: all but ASCII white space."""
    word = np.ones(256, dtype=bool)
    word[[32, *range(9, 14)]] = False
    return word


def split_by_symbols() -> np.ndarray:
    """Bytes that belong to words: ASCII digits, lower-case letters and everything beyond ASCII."""
    word = np.zeros(256, dtype=bool)
    word[48:58] = word[97:123] = word[128:] = True
    return word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """Row 0: powers of an odd base modulo 2**64, row 1: their inverses; grown by doubling and kept."""
    global _powers
    while _powers.shape[1] < n:
        step = _powers.shape[1]
        factor = np.array([[pow(_BASE, step, 1 << 64)], [pow(_INVERSE, step, 1 << 64)]], dtype=np.uint64)
        _powers = np.concatenate([_powers, _powers * factor], axis=1)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, joined, and where each text starts (one more than rows). NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return joined, at - at[0] if len(texts) else np.zeros(1, np.int64)


def runs(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about RUN_BYTES of text each."""
    if not batch.num_rows:
        return
    lengths = np.array(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    group = (np.cumsum(lengths) - lengths) // RUN_BYTES
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(lengths)]])
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(int(a), int(b - a))


@dataclass
class Words:
    """Words of several texts: hashes, byte range in the joined texts, and first word of each text (one more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the words. A word never crosses from one text to the next.

    The hash of a word is a polynomial over its bytes modulo 2**64. It comes
    from running sums over the whole run, shifted back to the word's start.
    """
    lowered = _LOWER[data]
    inside = word_bytes[lowered]
    edges = at[(at > 0) & (at < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[lowered] * power[0, : len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * power[1, starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, at))

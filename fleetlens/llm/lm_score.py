"""Score documents by masked pseudo-likelihood under a small bidirectional network.

The network sees the two words on either side of a hidden word and predicts
it. The logarithms of those probabilities, summed over all words of a document
with each hidden in turn, say how much it reads like the rest of the corpus.
The network predicts the class of a word; the word's share within its class
comes from counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import runs, split_by_space, text_bytes, words_of

#: Most frequent words with a code of their own; as neighbours, all others share the codes behind them by hash.
VOCABULARY, SHARED = 4096, 512
#: Words are predicted by class, then by frequency within the class.
CLASSES = 64
REACH, WIDTH, HIDDEN = 2, 16, 32
BATCH, RATE = 4096, 0.05
#: Documents on which the network is started before all partitions train their own copy.
START_ROWS = 2_000
#: Copies that are averaged at a time.
FAN_IN = 32

_SPACE = split_by_space()
_SLOTS = 1 << 20
_NEIGHBOURS = [k for k in range(-REACH, REACH + 1) if k]


@dataclass
class Vocabulary:
    """Code and class of each word, and the share within the class for words with a code of their own.

    Code 0 stands for the edge of a document. `rest` is the total count of all
    words without a code of their own, which form the last class.
    """

    slot_hash: np.ndarray
    slot_code: np.ndarray
    code_class: np.ndarray
    log_share: np.ndarray
    rest: int

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, all_count: int) -> Vocabulary:
        """From the most frequent words in descending order, and the total count of all words.

        Classes hold about equal counts: frequent words have one to
        themselves. Of words that meet in a slot, the most frequent gets the code.
        """
        slot_hash, slot_code = np.zeros(_SLOTS, dtype=np.uint64), np.zeros(_SLOTS, dtype=np.int32)
        first = np.sort(np.unique(hashes & np.uint64(_SLOTS - 1), return_index=True)[1])
        hashes, counts = hashes[first], counts[first]
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        slot_hash[slots], slot_code[slots] = hashes, np.arange(1, len(hashes) + 1)
        share = np.cumsum(counts) - counts / 2
        own = np.minimum((np.sqrt(share / max(counts.sum(), 1)) * (CLASSES - 1)).astype(np.int64), CLASSES - 2)
        totals = np.bincount(own, weights=counts, minlength=CLASSES)
        code_class = np.concatenate([[CLASSES - 1], own, np.full(SHARED, CLASSES - 1)])
        log_share = np.concatenate([[0.0], np.log(counts / totals[own]), np.zeros(SHARED)])
        return cls(slot_hash, slot_code, code_class, log_share, all_count - int(counts.sum()))

    @property
    def first_shared(self) -> int:
        return len(self.code_class) - SHARED

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        known = (self.slot_hash[slots] == hashes) & (self.slot_code[slots] > 0)
        shared = self.first_shared + (hashes >> np.uint64(40)).astype(np.int64) % SHARED
        return np.where(known, self.slot_code[slots], shared)


class WindowNetwork:
    """Word codes around a gap, through one hidden layer, to class probabilities."""

    def __init__(self, codes: int):
        random = np.random.default_rng(3)
        draw = lambda *shape: random.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)
        self.shapes = [(codes, WIDTH), (len(_NEIGHBOURS) * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
        self.weights = [draw(*self.shapes[0]) * np.float32(codes**0.5 * 0.1), draw(*self.shapes[1]), np.zeros(HIDDEN, np.float32), draw(*self.shapes[3]), np.zeros(CLASSES, np.float32)]
        self.squares = [np.full(shape, 1e-6, dtype=np.float32) for shape in self.shapes]

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embed, inner, inner_bias, outer, outer_bias = self.weights
        seen = embed[context].reshape(len(context), -1)
        hidden = np.tanh(seen @ inner + inner_bias)
        logits = hidden @ outer + outer_bias
        logits -= logits.max(axis=1, keepdims=True)
        return seen, hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return self._forward(context)[2][np.arange(len(classes)), classes]

    def learn(self, context: np.ndarray, classes: np.ndarray) -> None:
        """One step of adaptive gradient descent on the cross-entropy of a batch."""
        seen, hidden, logs = self._forward(context)
        error = np.exp(logs)
        error[np.arange(len(classes)), classes] -= 1
        error /= len(classes)
        back = (error @ self.weights[3].T) * (1 - hidden * hidden)
        into = (back @ self.weights[1].T).reshape(-1, WIDTH)
        flat = context.ravel()
        order = np.argsort(flat, kind="stable")
        codes, first = np.unique(flat[order], return_index=True)
        rows = np.add.reduceat(into[order], first)
        self.squares[0][codes] += rows * rows
        self.weights[0][codes] -= RATE * rows / np.sqrt(self.squares[0][codes])
        for i, gradient in ((1, seen.T @ back), (2, back.sum(axis=0)), (3, hidden.T @ error), (4, error.sum(axis=0))):
            self.squares[i] += gradient * gradient
            self.weights[i] -= RATE * gradient / np.sqrt(self.squares[i])

    def packed(self) -> bytes:
        return np.concatenate([w.ravel() for w in self.weights]).tobytes()

    def unpack(self, data: bytes) -> WindowNetwork:
        flat = np.frombuffer(data, dtype=np.float32)
        ends = np.cumsum([int(np.prod(shape)) for shape in self.shapes])
        self.weights = [part.reshape(shape).copy() for part, shape in zip(np.split(flat, ends[:-1]), self.shapes)]
        return self


def _examples(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes around each word (words x neighbours), its own code, its hash, and the first word of each text."""
    found = words_of(*text_bytes(texts), _SPACE)
    codes = vocabulary.codes(found.hashes)
    gaps = REACH * (np.repeat(np.arange(len(texts)), np.diff(found.first)) + 1)
    padded = np.zeros(len(codes) + REACH * (len(texts) + 1), dtype=np.int64)
    at = np.arange(len(codes)) + gaps
    padded[at] = codes
    return np.column_stack([padded[at + k] for k in _NEIGHBOURS]), codes, found.hashes, found.first


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the corpus, by hash; combined in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch):
                words, counts = np.unique(words_of(*text_bytes(run.column("text")), _SPACE).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Codes for the most frequent of the counted words; only those come to the driver."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    return Vocabulary.of(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float64), total)


def _trained(docs: DataFrame, vocabulary, start: bytes | None) -> DataFrame:
    """(part, weight, network): the network of each partition after it has read all of its documents."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(len(vocabulary.value.code_class))
        if start:
            network.unpack(start)
        seen = 0
        for batch in batches:
            for run in runs(batch):
                context, codes, _, _ = _examples(run.column("text"), vocabulary.value)
                classes = vocabulary.value.code_class[codes]
                order = np.random.default_rng(len(codes)).permutation(len(codes))
                for a in range(0, len(order), BATCH):
                    network.learn(context[order[a : a + BATCH]], classes[order[a : a + BATCH]])
                seen += len(codes)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([network.packed()])], ["weight", "network"])

    return docs.select("text").mapInArrow(train, "weight double, network binary").withColumn("part", F.monotonically_increasing_id())


def _averaged(group: pd.DataFrame) -> pd.DataFrame:
    weight = group["weight"].sum()
    mean = sum(np.frombuffer(n, dtype=np.float32) * np.float32(w / weight) for n, w in zip(group["network"], group["weight"]))
    return pd.DataFrame({"weight": [weight], "network": [mean.astype(np.float32).tobytes()], "part": [group["part"].min()]})


def train_network(docs: DataFrame, vocabulary) -> bytes | None:
    """Train on all documents: one copy of the network per partition, averaged by the number of words read.

    All copies start from a network that has read a fixed small sample, so
    that their hidden units mean the same. Copies are averaged a few at a time
    until few enough are left to come to the driver. None without any words.
    """
    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_ROWS).coalesce(1)
    first = _trained(sample, vocabulary, None).first()
    if first is None:
        return None
    copies = _trained(docs, vocabulary, first.network).checkpoint()
    left = copies.count()
    while left > FAN_IN:
        numbered = copies.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(-(-left * 2 // FAN_IN))))
        copies = numbered.groupBy("part").applyInPandas(_averaged, "weight double, network binary, part long").checkpoint()
        left = copies.count()
    return _averaged(copies.toPandas())["network"][0] if left else first.network


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) under a network trained on the same corpus.

    Words without a code of their own are joined to their counts, so that each
    word of the corpus has its own probability and no task holds all words.

    NULL, empty and blank texts have no words, a sum of 0 and no mean.
    Repeated rows each get a row. An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = count_words(docs).checkpoint()
    vocabulary = spark.sparkContext.broadcast(build_vocabulary(counts))
    trained = spark.sparkContext.broadcast(train_network(docs, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(len(vocabulary.value.code_class))
        if trained.value:
            network.unpack(trained.value)
        for batch in batches:
            for run in runs(batch):
                context, codes, hashes, first = _examples(run.column("text"), vocabulary.value)
                classes = vocabulary.value.code_class[codes]
                logs = np.zeros(len(codes) + 1)
                for a in range(0, len(codes), BATCH):
                    logs[a + 1 : a + 1 + BATCH] = network.log_probabilities(context[a : a + BATCH], classes[a : a + BATCH])
                logs[1:] += vocabulary.value.log_share[codes]
                total = np.cumsum(logs)
                rare = codes >= vocabulary.value.first_shared
                ends = np.concatenate([[0], np.cumsum(rare)])[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        run.column("doc_id"),
                        pa.array(np.diff(first)),
                        pa.array(total[first[1:]] - total[first[:-1]]),
                        pa.ListArray.from_arrays(ends, pa.array(hashes[rare].view(np.int64))),
                    ],
                    ["doc_id", "n_words", "log_likelihood", "rare"],
                )

    known = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_words long, log_likelihood double, rare array<long>")
    known = known.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    shares = counts.select("word", F.log(F.col("n") / F.lit(float(max(vocabulary.value.rest, 1)))).alias("log_likelihood"))
    rare = known.select("row", F.explode("rare").alias("word")).join(shares, "word")
    parts = known.drop("rare").unionByName(rare.select("row", "log_likelihood"), allowMissingColumns=True)
    scored = parts.groupBy("row").agg(*(F.max(c).alias(c) for c in ("doc_id", "n_words")), F.sum("log_likelihood").alias("log_likelihood")).drop("row")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on and score all stored documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

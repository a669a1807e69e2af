"""Score documents for toxic language with a weighted lexicon.

Weights are learned from labelled documents. Terms are whole words or the
beginnings of words, so inflected forms count too. All of them are found in
one pass over a text with an Aho-Corasick automaton, after look-alike letters
and digits that stand for letters are folded.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Letters of other scripts, digits and signs that are written for Latin letters.
LOOKALIKES = dict(zip("абвеіјкмнорсѕтухԁαβεικνορτυχ013457@$l", "abbeijkmhopcstyxdabeikvoptuxoieastasi"))
#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "rodeo clown", "sore loser")
#: At most so many labelled documents are used to learn weights.
FIT_ROWS = 20_000
#: Length of the word beginnings that are tried as terms.
STEMS = range(4, 10)
#: A term must be so many times as frequent in toxic documents, as a logarithm (less by half after taking off one standard error), and occur in this share of them.
LEAST_ODDS, LEAST_SHARE = 2.5, 0.005
#: Scores from here on count as toxic.
CUT = 0.7

_FOLD = {c: unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)} | {ord(a): b for a, b in LOOKALIKES.items()}
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-case a text, fold look-alikes, and put one space before, between and after its words."""
    return f" {_GAP.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms (each begins with a space), and the weight per length unit at which a score reaches CUT."""

    weights: dict[str, float]
    scale: float = 1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def _density(texts: pd.Series, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Weight of all hits outside exception phrases, divided by the square root of the number of words.

    A word beginning that clean texts also use now and then tells only by how often it comes back.
    """
    found = np.zeros(len(texts))
    for i, text in enumerate(texts):
        folded = fold(text)
        hits, spared = [], []
        for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
            (spared if weight is None else hits).append((end + 1 - length, end, weight))
        total = sum(w for a, b, w in hits if not any(s <= a and b <= e for s, e, _ in spared))
        found[i] = total / sqrt(folded.count(" ")) if total else 0.0
    return found


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words if len(w) >= STEMS[0]} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(_terms(text))
    terms = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


@F.pandas_udf(T.LongType())
def _family(texts: pd.Series) -> pd.Series:
    """The same number for most copies of a text with small changes: its two least word hashes."""
    least = lambda text: pd.util.hash_array(np.array(sorted(set(fold(text).split())) or [""], dtype=object))
    return pd.Series([int(np.partition(h, min(1, len(h) - 1))[:2].sum().astype(np.int64)) for h in map(least, texts)])


def held_out() -> Column:
    """Whether a document's label is kept from learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learn terms and weights from at most `fit_rows` labelled documents that are not held out.

    Copies with small changes count once, or one much-copied toxic document
    would make all of its words look toxic. Of a word and its beginnings, the longest that
    covers nearly all cases is kept. All terms with enough support are taken;
    `fit_rows` bounds their number. Without toxic labels the lexicon is empty.
    """
    chosen = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    # At most fit_rows pairs of numbers go to all tasks.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    sample = sample.groupBy(_family("text").alias("family"), "toxic").agg(F.min("text").alias("text")).select("text", F.col("toxic").cast("int")).checkpoint()
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Lexicon({})
    least = max(3, LEAST_SHARE * sizes[1])
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    counted = sample.mapInPandas(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counted.where(F.col("toxic") >= least).withColumn("odds", odds).where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") - error >= LEAST_ODDS - 0.5)).orderBy(F.desc("odds"), "term").collect()
    seen = {row.term: row.toxic for row in best}
    shorter = lambda term: (term[:n] for n in range(STEMS[0] + 1, len(term)))
    vague = {short for term in seen if not term.endswith(" ") for short in shorter(term) if seen[term] >= 0.95 * seen.get(short, 1 << 62)}
    weights = {row.term: row.odds for row in best if row.term not in vague}
    kept = {t: w for t, w in weights.items() if not any(weights.get(short, 0) >= w - log(2) for short in shorter(t))}
    return Lexicon(kept, _scale(sample, Lexicon(kept)))


def _scale(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that best separates the labelled documents."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"density": _density(batch["text"], automaton), "toxic": batch["toxic"]})

    seen = sample.mapInPandas(measure, "density double, toxic int").toPandas().sort_values("density")
    density, toxic = seen["density"].to_numpy(), seen["toxic"].to_numpy()
    right = np.cumsum(toxic == 0) + (toxic.sum() - np.cumsum(toxic))
    right[:-1][density[1:] == density[:-1]] = -1
    best = int(np.argmax(right))
    return max((density[best] + density[min(best + 1, len(density) - 1)]) / 2, 1e-3)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score): 0 to 1, from CUT on toxic. NULL and empty texts score 0; repeated rows each get a row."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 - (1 - CUT) ** (_density(batch["text"], automaton) / lexicon.scale)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, same columns; the score is a column function, so nothing is joined."""
    lexicon = learn_lexicon(docs, labels)

    @F.pandas_udf("double")
    def density(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in parts:
            yield pd.Series(_density(texts, automaton))

    return docs.where(density("text") < lexicon.scale)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of each document, and whether its label was kept from learning."""
    scored = score_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def run_toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the stored labels and score all stored documents."""
    return toxicity_report(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

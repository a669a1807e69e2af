"""Find credentials in documents with a trigram inverted index.

Most documents hold no secret, and running every rule's expression over every
text is slow. An index of trigrams says which documents can match a rule at
all; only those are verified. A rule whose matches share no trigrams has
nothing to look up and reads every text.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` count if their group `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (RSA |EC |OPENSSH )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Beyond so many alternatives a part of an expression is taken as unknown text.
MOST_STRINGS = 32
#: Beyond so many candidates, documents and candidates are shuffled on doc_id instead of sending the candidates to all tasks.
BROADCAST_ROWS = 200_000


def _strings(nodes) -> set[str] | None:
    """All texts that a parsed expression can match, or None if they are too many to list."""
    found = {""}
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            options = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[1] == 1:
            once = _strings(value[2])
            options = once if once is None or value[0] == 1 else once | {""}
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which each match holds at least one set whole; None if nothing is certain.

    Neighbouring parts of the expression with few possible texts are joined
    into longer strings; the part with the longest shortest string decides.
    """
    best: set[str] = {""}
    run = {""}
    for node in regex_parser.parse(pattern):
        options = _strings([node])
        if options is None or len(run) * len(options) > MOST_STRINGS:
            run = options or {""}
        else:
            run = {a + b for a, b in product(run, options)}
        best = max(best, run, key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return None
    return sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: (trigram, doc_id), letters in either case."""
    text = F.col("_lower")
    held = F.filter(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return docs.select("doc_id", F.lower("text").alias("_lower")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document satisfies."""
    queries = {rule.kind: q for rule in rules if (q := trigram_query(rule.pattern))}
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    postings = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("_held"))
    holds = lambda needed: F.size(F.array_intersect("_held", F.array(*map(F.lit, sorted(needed))))) == len(needed)
    kinds = [
        F.when(F.array_contains(F.array(*[holds(s) for s in query]), True), F.lit(kind)) for kind, query in queries.items()
    ]
    return postings.select("doc_id", F.filter(F.array(*kinds), lambda k: k.isNotNull()).alias("kinds")).where(F.size("kinds") > 0)


def running_sums(values: Column) -> Column:
    """Sums of an array's numbers up to each place.

    Every round adds to each number the one that stands 1, 2, 4, ... places
    before it, so a long array takes few rounds and is never copied number by number.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(
        steps, values, lambda sums, step: F.transform(sums, lambda total, i: total + F.when(i >= step, F.get(sums, i - step)).otherwise(0))
    )


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, in code points.

    A match ends behind all text between matches and all matches up to it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    # The text behind the last match has no match of its own.
    ends = running_sums(F.zip_with(gaps, matches, lambda gap, match: gap + F.coalesce(match, F.lit(0))))
    found = F.filter(F.arrays_zip(ends.alias("end"), matches.alias("match"), values.alias("value")), lambda m: m["value"] >= rule.least)
    return F.transform(
        found, lambda m: F.struct((m["end"] - m["match"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), m["end"].alias("end"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All spans of credentials in each document: (doc_id, spans), ordered by start, then rule.

    Matches of one rule do not overlap; those of different rules may. NULL and
    empty texts have no spans. Repeated rows are searched one by one. An empty
    table gives no rows.
    """
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = candidates(docs, rules).checkpoint()
    marked = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = marked.withColumnRenamed("doc_id", "_doc_id")
    joined = texts.join(marked, texts.doc_id.eqNullSafe(marked["_doc_id"]), "left")
    spans = []
    for order, rule in enumerate(rules):
        possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        spans.append(F.when(possible & F.rlike("text", F.lit(rule.pattern)), _spans(F.col("text"), order, rule)).otherwise(none))
    return joined.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the three base kinds per document and its spans as text, `kind:start:end` joined by commas."""
    base = [rule.kind for rule in BASE_RULES]
    of = lambda *kinds: lambda s: s["kind"].isin(*kinds)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(docs).select(
        "doc_id",
        *[F.size(F.filter("spans", of(kind))).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(F.filter("spans", of(*base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stored documents for credentials."""
    return secret_report(spark.read.parquet(f"{data_dir}/documents.parquet"))

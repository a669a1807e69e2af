"""Plan a smallest set of new indexes that serves all missing-index hints of a table."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.exprs import latest_rows
from fleetlens.session import read_table

_COLUMN = re.compile(r"\[(?:[^\]]|\]\])*\]")


@dataclass(frozen=True)
class Hint:
    """Columns that a hint compares with one value (in any order), then those it compares otherwise, and those it only reads."""

    equality: tuple[str, ...]
    inequality: tuple[str, ...]
    included: tuple[str, ...]
    score: float

    @staticmethod
    def of(equality: str | None, inequality: str | None, included: str | None, score: float) -> Hint:
        """Read the bracketed lists; a column counts at its first place only."""
        seen: set[str] = set()
        parts = []
        for text in (equality, inequality, included):
            parts.append(tuple(c for c in dict.fromkeys(_COLUMN.findall(text or "")) if c not in seen))
            seen.update(parts[-1])
        return Hint(*parts, score)

    @property
    def key(self) -> tuple[str, ...]:
        return self.equality + self.inequality

    def served_by(self, key: list[str], included: set[str]) -> bool:
        size = len(self.equality)
        return set(key[:size]) == set(self.equality) and tuple(key[size : len(self.key)]) == self.inequality and set(self.included) <= set(key) | included


def _fits_before(a: Hint, b: Hint) -> bool:
    """Whether one key can serve `a` and `b`, where `a` has no more equality columns than `b`.

    A key serves a hint if its first columns, taken as sets, grow through the sets that the hint
    asks for. Two hints share a key if the sets at equal lengths are equal and shorter ones lie in longer ones.
    """
    shared = range(len(b.equality), min(len(a.key), len(b.key)) + 1)
    if shared:
        return all(set(a.key[:n]) == set(b.key[:n]) for n in shared)
    return set(a.key) <= set(b.equality)


def plan_indexes(hints: list[Hint]) -> list[tuple[list[str], list[str]]]:
    """(key columns, included columns) of a smallest set of indexes that serves all hints.

    A hint whose sets all appear in another hint is served along with it. Of the hints that
    are left, sharing a key is transitive in the order of their lengths, so a smallest set of
    indexes is a smallest cover of an order by chains, which a largest matching gives.
    """
    patterns = sorted({(len(h.equality), -len(h.key), tuple(sorted(h.equality)), h.inequality): h for h in hints}.items())
    widest: list[Hint] = []
    for _, hint in patterns:
        if not any(len(hint.key) <= len(w.key) and _fits_before(w, hint) for w in widest):
            widest.append(hint)
    follower: dict[int, int] = {}

    def match(a: int, tried: set[int]) -> bool:
        """Find a hint that follows `a` in its key, moving earlier choices if need be."""
        for b in range(a + 1, len(widest)):
            if b not in tried and _fits_before(widest[a], widest[b]):
                tried.add(b)
                if b not in follower or match(follower[b], tried):
                    follower[b] = a
                    return True
        return False

    for a in range(len(widest)):
        match(a, set())
    after = {a: b for b, a in follower.items()}
    keys = []
    for first in (i for i in range(len(widest)) if i not in follower):
        key: list[str] = []
        at: int | None = first
        while at is not None:
            key += [c for c in widest[at].key if c not in key]
            at = after.get(at)
        keys.append(key)
    # Every hint adds its included columns to the first index whose key fits it.
    included: list[list[str]] = [[] for _ in keys]
    for hint in hints:
        i = next(i for i, key in enumerate(keys) if hint.served_by(key, set(hint.included)))
        included[i] += [c for c in hint.included if c not in keys[i] and c not in included[i]]
    return list(zip(keys, included))


def _plan_table(rows: list) -> list[dict]:
    hints = [Hint.of(*row) for row in sorted((tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rows), key=repr)]
    plan = []
    for number, (key, included) in enumerate(plan_indexes(hints), 1):
        served = [h for h in hints if h.served_by(key, set(included))]
        plan.append(
            {
                "index_no": number,
                "key_columns": ", ".join(key),
                "included_columns": ", ".join(included) or None,
                "hints": len(served),
                "improvement_score": sum(h.score for h in served),
            }
        )
    return plan


_PLAN = "array<struct<index_no:bigint,key_columns:string,included_columns:string,hints:bigint,improvement_score:double>>"


def index_set_plan(hints: DataFrame) -> DataFrame:
    """The fewest indexes per table that serve all of its latest missing-index hints.

    An index serves a hint if its key starts with the hint's equality columns in
    any order and goes on with its inequality columns in their order, and if it
    holds the hint's included columns. Hints without key columns are left out.
    One row per index, with the number of hints that it serves and their value.
    """
    score = F.col("avg_total_user_cost") * F.col("avg_user_impact") * (F.col("user_seeks") + F.col("user_scans"))
    latest = latest_rows(hints, "captured_at").where(F.coalesce("equality_columns", F.lit("")).contains("[") | F.coalesce("inequality_columns", F.lit("")).contains("["))
    # The hints of one table at one capture are few: the database keeps only some hundred in all.
    tables = latest.groupBy("source_id", "statement").agg(
        F.collect_list(F.struct("equality_columns", "inequality_columns", "included_columns", score.alias("score"))).alias("hints")
    )

    @F.pandas_udf(_PLAN)
    def plan(listed: pd.Series) -> pd.Series:
        return listed.map(_plan_table)

    return tables.select("source_id", "statement", F.inline(plan("hints")))


def run_index_set_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_set_plan(read_table(spark, data_dir, "missing_index_hints"))

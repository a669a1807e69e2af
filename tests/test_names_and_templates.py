"""Name search and statement templates against plain versions in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.names import fuzzy_name_lookup
from fleetlens.operators.templates import run_statement_templates, template_text
from fleetlens.operators.workload import run_digest_rollup


def typing_errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_within_two_typing_errors(spark):
    rng = random.Random(6)
    names = ["", "a", "é", "漢字", "😀b", None, " Lee", "lee", "Lee"] + ["".join(rng.choice("abé") for _ in range(rng.randrange(9))) for _ in range(150)]
    known, asked = [(n,) for n in names[:110] + names[:40]], [(n,) for n in names[60:] + names[:9] * 2]
    found = fuzzy_name_lookup(spark.createDataFrame(known, "last_name string"), spark.createDataFrame(asked, "last_name string"))
    count = Counter(n for n, in known if n is not None)
    wanted = {(a, b, typing_errors(a, b), n) for a in {a for a, in asked if a is not None} for b, n in count.items() if typing_errors(a, b) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted


def plain_template(text):
    """Read the text word by word and leave out conditions outside brackets."""
    kept, depth, skipping = "", 0, False
    for token in re.findall(r"[\w]+|[^\w]", text):
        if depth == 0 and token == "WHERE":
            skipping = True
        elif depth == 0 and token in ("GROUP", "HAVING", "ORDER", "LIMIT", "FOR", "UNION"):
            skipping = False
        depth = max(0, depth + (token == "(") - (token == ")"))
        kept += "" if skipping else token
    kept = re.sub(r"\?( *, *\?)+", "?", kept)
    kept = re.sub(r"\(\?\)( *, *\(\?\))+", "(?)", kept)
    return re.sub(" +", " ", kept).strip(" ")


TEXTS = [
    "SELECT A FROM T WHERE X = ? AND Y IN (?, ?,?) ORDER BY A",
    "SELECT A FROM (SELECT B FROM U WHERE C = ? GROUP BY B) S WHERE D IN (SELECT E FROM V WHERE F = ? ORDER BY E) LIMIT ?",
    "INSERT INTO T VALUES (?, ?), (?,?) , (?, ?)",
    "SELECT WHEREVER, ORDER_ID, FOR_ALL FROM T WHERE ORDER_ID = ? UNION SELECT B FROM U WHERE C = ?",
    "WHERE X",
    "",
    "DELETE FROM T WHERE A = ? FOR UPDATE",
    "SELECT ÄWHERE FROM T) WHERE B",
    "SELECT F(?, ?), ? , ? FROM T  GROUP BY (A)",
]


def test_templates_leave_out_conditions(spark):
    found = spark.createDataFrame([(t,) for t in TEXTS], "digest string").select("digest", template_text(F.col("digest")))
    assert {r[0]: r[1] for r in found.collect()} == {t: plain_template(t) for t in TEXTS}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_add_up_the_rollup(spark, sf001, folder):
    data_dir = sf001.replace("sf0.01", folder)
    wanted: dict = {}
    for r in run_digest_rollup(spark, data_dir).collect():
        own = wanted.setdefault((r.source_id, r.schema_key, plain_template(r.digest_text)), [0, 0, 0, None])
        own[:3] = own[0] + 1, own[1] + r.distinct_sql_ids, own[2] + r.executions
        own[3] = own[3] if r.sum_timer_wait is None else (own[3] or 0) + r.sum_timer_wait
    found = {tuple(r)[:3]: tuple(r)[3:] for r in run_statement_templates(spark, data_dir).collect()}
    assert found.keys() == wanted.keys()
    for key, (patterns, texts, executions, total) in wanted.items():
        assert found[key][:3] == (patterns, texts, executions)
        assert found[key][3] == (None if total is None else pytest.approx(total / 1e9))

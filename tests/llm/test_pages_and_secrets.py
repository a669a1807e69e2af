"""Page text of made-up sites of any size, and spans of secrets in random and very long texts.

All pages and credentials below are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import repeated_text
from fleetlens.llm.page_text import extract_main_text, main_text
from fleetlens.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, secret_report
from fleetlens.llm.sharding import shard_documents


@pytest.mark.parametrize("html", ["<div>" * 10_000 + "deep", "<b>" * 10_000 + "deep" + "</b>" * 10_000, "<article>" + "<ul><li>" * 5_000 + "deep"])
def test_deeply_nested_pages(spark, html):
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", html) for i in range(2)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["deep"] * 2


def test_headings_stay_whatever_their_id():
    page = "<article><h2 id='search'>Search</h2><p>a</p><section id='menu'><h2 id='menu'>Menu</h2><p>b</p></section><div class='comment-list'>c</div>"
    page += "<section id='comments'>d</section><div class='cookie-banner'>e</div><div class='has-sidebar'>f</div><div id='nav'>g</div></article>"
    assert main_text(page) == "Search\n\na\n\nMenu\n\nb\n\nf"


@pytest.mark.parametrize("count", [1, 2, 7, 20])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_sites_of_any_size(spark, count, tag):
    """The site repeats a slogan and, in a main element of its own, a teaser; articles repeat a heading."""
    pages, wanted = [], {}
    for i in range(count):
        body = f"<h2 class='t'>Summary</h2><p class='t{i}'>Text {i} of this page</p>"
        pages.append((i, f"https://b.example/{i}", f"<body><div class='slogan'>We care</div><main class='teaser'><p>Read more</p></main><{tag} class='post'>{body}</{tag}></body>"))
        wanted[i] = f"Summary\n\nText {i} of this page" if tag == "article" else f"Text {i} of this page"
    if count == 1:
        # A single page shows nothing that its site repeats, so all of its main elements count.
        wanted[0] = "Read more\n\nSummary\n\nText 0 of this page" if tag == "article" else "Read more"
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == wanted


def plain_spans(text):
    """Matches of every rule as Python's re finds them."""
    found = []
    for order, rule in enumerate(BASE_RULES + MORE_RULES):
        found += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.least]
    return sorted(found)


def test_spans_in_random_texts(spark):
    rng = random.Random(9)
    parts = ["password", "SECRET", "token = ", ": '", "\"", "AKIA", "ABCDEFGHIJKL0123", "0f" * 17, "é😀", " ", "\n", "api_key", "=", "hunter2hunter2", "x", "abc", "deadbeef"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: plain_spans(text or "") for i, text in enumerate(texts)}


def test_text_with_very_many_hashes(spark):
    row = secret_report(spark.createDataFrame([(1, " ".join(f"{i:032x}" for i in range(100_000)))], "doc_id long, text string")).first()
    assert row.n_hex == 100_000 and row.spans.endswith(f"hex:{33 * 99_999}:{33 * 100_000 - 1}")


def test_texts_with_equal_numbers_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "text_number", lambda text: F.length(text).cast("long"))
    texts = ["".join(random.Random(seed).choices("abcdefgh ", k=500)) for seed in range(4)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_text.remove_repeats(docs).collect()} == {0: 500, 1: 0, 2: 0, 3: 0, 4: 500}


def test_sharding_keeps_a_column_named_size(spark):
    docs = spark.createDataFrame([(i, "x" * i, "s", "en", f"size {i}") for i in range(50)], "doc_id long, text string, source string, lang string, size string")
    found = shard_documents(docs)
    assert found.columns == [*docs.columns, "shard", "curve"] and {r.size for r in found.collect()} == {f"size {i}" for i in range(50)}

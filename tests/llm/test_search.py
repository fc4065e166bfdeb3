"""Lexical search against a plain ranking of every document, on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from chatlens.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, m int"
ITEMS = "item_id long, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if t in bag)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    words = "red Green blue straße 语 don't x1 x-1 _a_ the THE ÀB àb".split()
    docs = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 3 + i % 9))) for i in range(60)]
    docs += [(i, "the red fox, the red fox") for i in range(200, 240)]  # one large class of copies
    odd = [(300, None), (301, ""), (302, " .,\n"), (None, "red red green"), (303, "red " * 5000), (304, "\0red\0GREEN")]
    return docs + odd + docs[:3]


@pytest.mark.parametrize("k", [1, 10])
def test_ranking_equals_a_plain_one(spark, corpus, k):
    items = [(1, "The red fox"), (2, "straße 语 x1, x1 ÀB"), (3, None), (4, "absent"), (5, "blue don't"), (-6, "green GREEN red")]
    docs = spark.createDataFrame([(d, t, "own", 1) for d, t in corpus], DOCS).repartition(5)
    asked = spark.createDataFrame([(i, t, "own") for i, t in items + items[:1]], ITEMS)
    got = search.search_documents(docs, asked, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(corpus, items, k)


def test_more_items_than_one_block_holds(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 20)
    items = [(i, f"{a} {b}") for i, (a, b) in enumerate([("red", "fox"), ("blue", "x"), ("the", "green"), ("àb", "语"), ("a", "1")] * 2)]
    got = search.search_documents(spark.createDataFrame(corpus, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(corpus, items, 10)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search.search_documents(docs.where("false"), items).count() == 0
    assert search.search_documents(docs, items.where("false")).count() == 0

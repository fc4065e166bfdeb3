"""Blocked pair products against brute force, with blocks small enough to split every group."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest
from chatlens.operators.keywords import member_word_frequencies
from chatlens.operators.pairs import pair_dot_products, top_cosine_neighbours
from chatlens.plans.keywords import occurrences

# Made-up member names and features: repeats, identical vectors (ties), a
# member sharing nothing, a one-member group and non-ASCII keys.
ENTRIES = [(1, "ann", "x", 2.0), (1, "ann", "y", 1.0), (1, "bob", "x", 2.0), (1, "bob", "y", 1.0),
           (1, "cat", "y", 3.0), (1, "dan", "z", 1.0), (1, "éva", "x", 1.0), (1, "éva", "z", 4.0),
           (1, "小明", "y", 1.0), (1, "小明", "w", 2.0), (1, "Ann", "x", 2.0), (1, "Ann", "y", 1.0),
           (2, "solo", "x", 5.0), (3, "p", "a", 1.0), (3, "q", "a", 1.0), (3, "r", "b", 1.0)]


def _vectors(entries):
    vec = defaultdict(dict)
    for g, r, f, v in entries:
        vec[(g, r)][f] = vec[(g, r)].get(f, 0.0) + v
    by_group = defaultdict(list)
    for g, r in vec:
        by_group[g].append(r)
    return vec, by_group


def brute_dots(entries):
    vec, by_group = _vectors(entries)
    out = set()
    for g, rows in by_group.items():
        for a, b in combinations(sorted(rows), 2):
            d = sum(vec[(g, a)].get(f, 0.0) * w for f, w in vec[(g, b)].items())
            if d:
                out.add((g, a, b, round(d, 9)))
    return out


def brute_top(entries, k):
    vec, by_group = _vectors(entries)
    out = set()
    for g, rows in by_group.items():
        for a in rows:
            na = math.sqrt(sum(w * w for w in vec[(g, a)].values()))
            sims = []
            for b in rows:
                if b == a:
                    continue
                nb = math.sqrt(sum(w * w for w in vec[(g, b)].values()))
                d = sum(vec[(g, a)].get(f, 0.0) * w for f, w in vec[(g, b)].items())
                s = min(d / (na * nb), 1.0) if na and nb else 0.0
                if s > 0:
                    sims.append((-round(s, 9), b.encode("utf-8"), b, s))
            for rank, (_, _, b, s) in enumerate(sorted(sims)[:k], start=1):
                out.add((g, a, rank, b, round(s, 9)))
    return out


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1000])
def test_pair_dot_products_match_brute_force(spark, block_rows):
    df = spark.createDataFrame(ENTRIES, "g long, r string, f string, v double")
    got = {(x.g, x.row_a, x.row_b, round(x.dot, 9))
           for x in pair_dot_products(df, ["g"], "r", "f", "v", block_rows).collect()}
    assert got == brute_dots(ENTRIES)


@pytest.mark.parametrize("block_rows", [1, 2, 1000])
def test_top_cosine_neighbours_match_brute_force(spark, block_rows):
    df = spark.createDataFrame(ENTRIES, "g long, r string, f string, v double")
    top = top_cosine_neighbours(df, ["g"], "r", "f", "v", 2, block_rows)
    got = {(x.g, x.row, x["rank"], x.other, round(x.similarity, 9)) for x in top.collect()}
    assert got == brute_top(ENTRIES, 2)

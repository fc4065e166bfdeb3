"""Discussions, yearly reports, search, column profiles and rename proposals against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from chatlens.operators import search as se
from chatlens.operators.renames import propose_renames
from chatlens.operators.segment import Dictionary

RAW = ("local_id long, talker_id long, export_id long, msg_type int, sub_type int, is_sender int, "
       "str_time string, remark string, content string")


def _raw(spark, rows):
    """Made-up messages: (local_id, export_id, type, time, sender, content) of conversation 7."""
    return spark.createDataFrame([(i, 7, e, t, 0, 0, at, who, text) for i, e, t, at, who, text in rows], RAW)


def _dictionary(spark):
    return Dictionary(spark, spark.createDataFrame([("火锅", 50), ("火锅店", 40), ("加班", 30)], "word string, freq long"))


def test_search_scores_follow_the_formula(spark):
    texts = {1: "火锅火锅 WiFi", 2: "火锅店加班", 3: "wifi", 4: "!!", 5: "加班 x1"}
    raw = _raw(spark, [(i, 1, 1, "", "甲", t) for i, t in texts.items()] + [(3, 2, 1, "", "甲", "later copy wifi wifi"),
                                                                       (6, 1, 3, "", "甲", "wifi")])
    words = {1: ["火锅", "火锅", "wifi"], 2: ["火锅店", "加班"], 3: ["wifi"], 5: ["加班", "x1"]}
    path = tempfile.mkdtemp(prefix="word-index-") + "/index"
    dictionary = _dictionary(spark)
    se.write_word_index(raw, dictionary, path)
    got = {(r.query, r["rank"]): (r.local_id, r.score)
           for r in se.search(spark, path, ["火锅WIFI", "加班", "无"], dictionary).collect()}
    mean = sum(map(len, words.values())) / len(words)

    def score(query, doc):
        total = 0.0
        for w in query:
            n, f = sum(w in d for d in words.values()), words[doc].count(w)
            total += math.log(1 + (4 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words[doc]) / mean))
        return round(total, 6)

    assert got == {("火锅WIFI", 1): (1, score(["火锅", "wifi"], 1)), ("火锅WIFI", 2): (3, score(["wifi"], 3)),
                   ("加班", 1): (2, score(["加班"], 2)), ("加班", 2): (5, score(["加班"], 5))}


def test_rename_proposals(spark):
    names = ["Ann"] * 3 + ["ann "] * 2 + ["ANN"] + ["Zoe\u0301"] + ["Zo\u00e9"] + ["  "] + ["Bob"] * 2 + ["bob"]
    raw = _raw(spark, [(i, 1, 1, "", n, "") for i, n in enumerate(names)])
    renames = spark.createDataFrame([(7, "ANN", "Anna"), (7, "Bob", "Robert"), (7, "Bob", "Robert")],
                                    "talker_id long, old_name string, new_name string")
    got = {(r.old_name, r.new_name, r.message_count) for r in propose_renames(raw, renames).collect()}
    assert got == {("ann ", "Ann", 2), ("Zoe\u0301", "Zo\u00e9", 1), ("bob", "Robert", 1)}

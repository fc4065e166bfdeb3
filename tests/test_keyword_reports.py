"""Keyword reports with all their options, and the jobs that start from segmented words, against plain rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import plain_rules as ref
import pytest
import regex

from chatlens.functions.timefmt import GRAINS, period_label
from chatlens.operators import keywords as kw
from chatlens.operators.segment import Dictionary, make_splitter
from chatlens.plans import keywords as K


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    names = ("chat_messages", "segment_dict", "stop_words", "talkers", "member_renames")
    return base, {n: spark.read.parquet(f"{base}/{n}.parquet").toPandas() for n in names}


def ranked(groups: dict, k: int) -> list[tuple]:
    return sorted((*group, rank, word, n) for group, counts in groups.items()
                  for rank, (word, n) in enumerate(ref.top_k(counts, k), 1))


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_weekly_topics_and_member_keywords(spark, tables):
    base, t = tables
    weeks, members = defaultdict(Counter), defaultdict(Counter)
    for talker, ts, remark, _, word in ref.keyword_rows(t["chat_messages"], t["segment_dict"], t["stop_words"]):
        monday = ts.date() - dt.timedelta(days=ts.weekday())
        weeks[talker, f"{monday}/{monday + dt.timedelta(days=6)}"][word] += 1
        if isinstance(remark, str) and remark:
            members[talker, remark][word] += 1
    assert rows(K.hot_topics_weekly(spark, base)) == sorted(ranked(weeks, 15), key=repr)
    assert rows(K.member_keywords(spark, base)) == sorted(ranked(members, 10), key=repr)


def test_stop_word_hits(spark, tables):
    base, t = tables
    freqs = dict(zip(t["segment_dict"]["word"], t["segment_dict"]["freq"]))
    split = make_splitter(freqs, sum(freqs.values()), max(map(len, freqs)))
    hits = Counter(word for text in ref.topic_messages(t["chat_messages"], ref.text_messages(t["chat_messages"]))["content"]
                   for run in ref.HAN.findall(ref.ASCII_ALNUM.sub("", text)) for word in split(run))
    stops = set(t["stop_words"].loc[t["stop_words"]["list_name"] == "base", "word"])
    wanted = [(w, hits[w], hits[w] if 3 <= len(w) <= 7 else 0) for w in stops]
    assert rows(K.stopword_hits(spark, base)) == sorted(wanted, key=repr)


def test_every_rank_of_the_wide_table(spark, tables):
    base, _ = tables
    wide = {(r["talker_id"], r["period"]): r for r in K.hot_topics_matrix(spark, base).collect()}
    found = {(t, p, k, r[f"word_{k}"], r[f"freq_{k}"]) for (t, p), r in wide.items() for k in range(1, 16) if r[f"word_{k}"] is not None}
    monthly = set(map(tuple, K.hot_topics_monthly(spark, base).collect()))
    assert found == monthly and {(t, p) for t, p, *_ in monthly} == set(wide)


def test_period_labels(spark):
    day = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59),)], "ts timestamp_ntz")
    labels = day.select(*[period_label("ts", grain).alias(grain) for grain in GRAINS]).first()
    assert tuple(labels) == ("2024-12-31", "2024-12-30/2025-01-05", "2024-12", "2024Q4", "2024")


def test_report_options(spark):
    # Made-up chat lines: a night message, Latin words and a stop word from a list of one column.
    msgs = [(1, "我们去火锅店吧 Spark spark42", dt.datetime(2024, 3, 1, 2, 0)), (1, "火锅 Spark SQL é_x", dt.datetime(2024, 3, 1, 12, 0)),
            (1, None, dt.datetime(2024, 3, 2, 12, 0))]
    table = spark.createDataFrame(msgs, "talker_id long, content string, ts timestamp_ntz")
    words = Dictionary(spark, spark.createDataFrame([("火锅", 50), ("火锅店", 40)], "word string, freq long"))
    stops = spark.createDataFrame([("SQL",)], "word string")

    def report(**options) -> set[tuple]:
        return {(r["period"], r["word"], r["freq"]) for r in kw.hot_topic_report(table, words, stops, **options).collect()}

    assert report() == {("2024-03", "火锅店", 1)}
    assert report(shortest=2, longest=2) == {("2024-03", "火锅", 1)}
    assert report(grain="day", shift_nights=True) == {("2024-02-29", "火锅店", 1)}
    assert report(strip_ascii=False) == {("2024-03", "火锅店", 1), ("2024-03", "Spark", 2), ("2024-03", "spark42", 1)}
    assert report(strip_ascii=False, k=1) == {("2024-03", "Spark", 2)}
    assert report(strip_ascii=False, shortest=1, longest=1) == {("2024-03", w, 1) for w in "我们去吧éx"}

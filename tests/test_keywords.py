"""Keyword jobs against the plain-Python rules on the smallest tables and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlens.plans import keywords as K

import plain_rules as ref


def _pandas(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").toPandas()


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    return base, {n: _pandas(spark, base, n)
                  for n in ("chat_messages", "segment_dict", "stop_words")}


def test_hot_topics_monthly_matches_rules(spark, tables):
    base, t = tables
    got = sorted(tuple(r) for r in K.hot_topics_monthly(spark, base)
                 .select("talker_id", "period", "rank", "word", "freq").collect())
    want = ref.hot_topics_monthly(t["chat_messages"], t["segment_dict"], t["stop_words"])
    assert got == want


def test_all_grains_month_rows_equal_monthly(spark, small_dir):
    allg = K.hot_topics_all_grains(spark, small_dir).where(F.col("grain") == "month").drop("grain")
    monthly = K.hot_topics_monthly(spark, small_dir)
    assert allg.exceptAll(monthly).count() == 0 and monthly.exceptAll(allg).count() == 0


def test_monthly_is_top_of_period_frequencies(spark, small_dir):
    freqs = K.period_word_frequencies(spark, small_dir)
    from chatlens.operators.keywords import top_words
    top = top_words(freqs, ("talker_id", "period"), 15)
    monthly = K.hot_topics_monthly(spark, small_dir)
    assert top.exceptAll(monthly).count() == 0 and monthly.exceptAll(top).count() == 0


def test_matrix_holds_ranked_words(spark, small_dir):
    wide = K.hot_topics_matrix(spark, small_dir)
    assert wide.columns[:4] == ["talker_id", "period", "word_1", "freq_1"]
    assert len(wide.columns) == 32
    monthly = K.hot_topics_monthly(spark, small_dir)
    assert wide.count() == monthly.select("talker_id", "period").distinct().count()
    firsts = monthly.where("rank = 1").select("talker_id", "period",
                                              F.col("word").alias("word_1"),
                                              F.col("freq").alias("freq_1"))
    assert firsts.exceptAll(wide.select("talker_id", "period", "word_1", "freq_1")).count() == 0


def test_top_keywords_overall_and_first_use(spark, tables):
    base, t = tables
    rows = ref.keyword_rows(t["chat_messages"], t["segment_dict"], t["stop_words"])
    from collections import Counter, defaultdict
    per_talker = defaultdict(Counter)
    first = {}
    for talker, ts, remark, lid, w in rows:
        per_talker[talker][w] += 1
        key = (talker, w)
        if key not in first or (ts, lid) < first[key][:2]:
            first[key] = (ts, lid, remark)
    want = sorted((tk, r, w, f) for tk, cnt in per_talker.items()
                  for r, (w, f) in enumerate(ref.top_k(cnt, 10), start=1))
    got = sorted(tuple(r) for r in K.top_keywords_overall(spark, base).collect())
    assert got == want
    fu = {(r["talker_id"], r["word"]): (r["first_ts"], r["first_local_id"], r["first_member"],
                                        r["uses"])
          for r in K.keyword_first_use(spark, base).collect()}
    assert set(fu) == set(first)
    for key, (ts, lid, remark) in first.items():
        assert fu[key][:2] == (ts, lid)
        assert fu[key][3] == per_talker[key[0]][key[1]]


def test_stopword_set_laws(spark, small_dir):
    sets = K.stopword_set(spark, small_dir)
    kw_words = sets.where("set_name = 'keywords'").select("word")
    cloud = sets.where("set_name = 'cloud'").select("word")
    assert kw_words.exceptAll(cloud).count() == 0
    assert sets.count() == sets.distinct().count()

"""Rising keywords at the week and month grains against plain-Python counting."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from chatlens.operators.keywords import hot_topics, hot_topics_all_grains, rising_keywords


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def _brute(occ, min_freq=5, factor=2.0):
    counts = Counter((t, _monday(ts.date()), w) for t, ts, w in occ)
    out = {}
    for (t, mon, w), n in counts.items():
        prev = counts.get((t, mon - dt.timedelta(days=7), w), 0)
        if n >= min_freq and n >= factor * prev:
            label = f"{mon.isoformat()}/{(mon + dt.timedelta(days=6)).isoformat()}"
            out[(t, label, w)] = (n, prev, n / prev if prev else None)
    return out


def test_weekly_rising_keywords_match_counting(spark):
    d = dt.datetime
    occ = []
    occ += [(1, d(2024, 12, 24, 9), "甲乙丙")] * 3            # week before the year boundary
    occ += [(1, d(2024, 12, 30, 9), "甲乙丙")] * 6            # Monday 30 Dec: doubles
    occ += [(1, d(2025, 1, 5, 23, 59, 59), "甲乙丙")] * 1     # Sunday: same week
    occ += [(1, d(2025, 1, 6, 0), "甲乙丙")] * 13             # next week: not double of 7
    occ += [(1, d(2025, 1, 20, 12), "甲乙丙")] * 5            # after a gap week: prev is 0
    occ += [(2, d(2024, 12, 31, 1), "甲乙丙")] * 4            # other conversation, under 5
    occ += [(2, d(2025, 1, 7, 1), "丁戊己")] * 8
    occ += [(2, d(2024, 12, 31, 1), "丁戊己")] * 4
    untimed = [(1, None, "甲乙丙")] * 20
    df = spark.createDataFrame(occ + untimed, "talker_id long, ts timestamp_ntz, word string")
    got = {(r["talker_id"], r["period"], r["word"]): (r["freq"], r["prev_freq"], r["growth"])
           for r in rising_keywords(df, grain="week").collect()}
    assert got == _brute(occ)
    assert (1, "2025-01-20/2025-01-26", "甲乙丙") in got


def test_monthly_rising_keywords_match_counting(spark):
    d = dt.datetime
    occ = []
    occ += [(1, d(2024, 11, 30, 9), "甲乙丙")] * 3
    occ += [(1, d(2024, 12, 1, 0), "甲乙丙")] * 6             # doubles
    occ += [(1, d(2025, 1, 31, 23), "甲乙丙")] * 11           # not double of 6
    occ += [(1, d(2025, 3, 2, 12), "甲乙丙")] * 5             # after a gap month
    occ += [(2, d(2025, 3, 2, 12), "丁戊己")] * 4             # under 5
    counts = Counter((t, ts.strftime("%Y-%m"), w) for t, ts, w in occ)
    want = {}
    for (t, m, w), n in counts.items():
        y, mo = map(int, m.split("-"))
        prev_m = f"{y - 1}-12" if mo == 1 else f"{y}-{mo - 1:02d}"
        prev = counts.get((t, prev_m, w), 0)
        if n >= 5 and n >= 2 * prev:
            want[(t, m, w)] = (n, prev, n / prev if prev else None)
    df = spark.createDataFrame(occ, "talker_id long, ts timestamp_ntz, word string")
    got = {(r["talker_id"], r["period"], r["word"]): (r["freq"], r["prev_freq"], r["growth"])
           for r in rising_keywords(df).collect()}
    assert got == want


def _made_before_counting(df):
    """Whether the labels of periods are made below the last aggregation, for every word."""
    above, _, below = df._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")
    assert "format_string" in above + below
    return "format_string" in below


def test_only_reported_periods_are_labelled(spark):
    occ = spark.range(3).selectExpr("id as talker_id", "timestamp_ntz '2024-12-31 10:00:00' + make_dt_interval(0, int(id)) as ts",
                                      "string(id) as word")
    for report in (rising_keywords(occ, grain="week"), hot_topics(occ), hot_topics_all_grains(occ)):
        assert not _made_before_counting(report)
    assert {(r.grain, r.period) for r in hot_topics_all_grains(occ).collect()} == {
        ("day", "2024-12-31"), ("week", "2024-12-30/2025-01-05"), ("month", "2024-12"), ("quarter", "2024Q4"), ("year", "2024")}

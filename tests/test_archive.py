"""Archive-wide jobs against plain-Python versions on the small and the odd tables, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import plain_rules as ref
import pytest
import regex

from chatlens.operators import mood
from chatlens.operators.segment import Dictionary, make_splitter

WHITE = regex.compile(r"\p{White_Space}+")


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    names = ("chat_messages", "segment_dict", "stop_words", "talkers")
    return base, {n: spark.read.parquet(f"{base}/{n}.parquet").toPandas() for n in names}


def messages(t) -> list:
    """One message per id: its timed row with the smallest export_id."""
    df = t["chat_messages"].assign(ts=t["chat_messages"]["str_time"].map(ref.parse_time))
    df = df[df["ts"].notna()].sort_values(["local_id", "export_id"], kind="stable").drop_duplicates("local_id")
    return list(df.itertuples(index=False))


def words_of(t, msgs: list) -> list[tuple]:
    """(message, word) for words of 2 to 7 characters in texts that name no member."""
    names = defaultdict(set)
    for talker, name in zip(t["chat_messages"]["talker_id"], t["chat_messages"]["remark"]):
        if isinstance(name, str) and name:
            names[talker].add(name)
    freqs = dict(zip(t["segment_dict"]["word"], t["segment_dict"]["freq"]))
    split = make_splitter(freqs, sum(freqs.values()), max(map(len, freqs)))
    stops = set(t["stop_words"].loc[t["stop_words"]["list_name"] == "base", "word"])
    return [(m, w) for m in msgs if m.msg_type == 1 and isinstance(m.content, str) and not any(n in m.content for n in names[m.talker_id])
            for run in ref.HAN.findall(ref.ASCII_ALNUM.sub("", m.content)) for w in split(run) if 2 <= len(w) <= 7 and w not in stops]


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def test_mood_of_messages_held_out(spark):
    # Made-up chat lines: two moods with words of their own, half of them without a sticker.
    rng = random.Random(2)
    moods = {1: ["开心", "生日", "聚会", "蛋糕"], -1: ["加班", "堵车", "感冒", "罚款"]}
    rows = []
    for i in range(800):
        own = rng.choice([1, -1])
        sticker = {1: "[比心心]", -1: "[裂开了]"}[own] if i % 2 else ""
        rows.append((i, 1, dt.datetime(2024, 1 + i % 2, 1), own, "，".join(rng.choices(moods[own] + ["今天", "公司"], k=4)) + sticker))
    table = spark.createDataFrame(rows, "local_id long, talker_id long, ts timestamp_ntz, truth int, content string")
    words = Dictionary(spark, spark.createDataFrame([(w, 5) for w in sum(moods.values(), ["今天", "公司"])], "word string, freq long"))
    marked = mood.mood_words(table, words)
    assert {r.mark for r in marked.where("local_id % 2 = 0").select("mark").distinct().collect()} == {None}
    found = mood.message_moods(marked, mood.fit_mood(marked)).join(table.select("local_id", "truth"), "local_id").where("local_id % 2 = 0")
    assert found.where("mood * truth > 0").count() > 0.95 * found.count() > 350
    monthly = mood.monthly_mood(mood.message_moods(marked, mood.fit_mood(marked))).collect()
    assert {r.period for r in monthly} == {"2024-01", "2024-02"} and all(-1 <= r.mood <= 1 for r in monthly)
    assert mood.fit_mood(marked.where("mark = 1")).count() == 0

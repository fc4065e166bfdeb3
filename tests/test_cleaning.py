"""Name filtering against a brute-force substring test on built rows and on the odd tables."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pyarrow as pa

from chatlens.operators import cleaning
from chatlens.operators.cleaning import drop_name_mentions
from chatlens.operators.messages import unique_messages


def _brute(msgs: list[tuple], names: list[tuple]) -> set[int]:
    by_talker: dict[int, set[str]] = {}
    for t, n in names:
        if n:
            by_talker.setdefault(t, set()).add(n)
    return {i for i, t, c in msgs
            if c is None or not any(n in c for n in by_talker.get(t, ()))}


def test_drop_name_mentions_on_built_rows(spark):
    # Made-up chat lines and member names: one-character names, names longer
    # than the text, regex and LIKE characters, emoji, repeats and overlaps.
    msgs = [(1, 1, "hello 小明 there"), (2, 1, "nobody here"), (3, 1, None), (4, 1, ""),
            (5, 1, "a%b_c.d*"), (6, 1, "ends with 小"), (7, 1, "😀😀 smile"),
            (8, 1, "x😀y"), (9, 2, "小明 is not in this talk"), (10, 2, "明天见"),
            (11, 2, "long"), (12, 2, "ab"), (13, 3, "anything"), (14, 1, "小小明明"),
            (15, 2, "a"), (16, 2, "\nline\nfeeds\n"), (17, 1, "?y"), (18, 2, "😀b"),
            (19, 2, "x?b")]
    names = [(1, "小明"), (1, "%b_"), (1, "😀 s"), (1, "😀y"), (1, None), (1, ""),
             (2, "明"), (2, "longer than it"), (2, "ab"), (2, "ab"), (2, "s\n"), (2, "?b"),
             (4, "unused")]
    mdf = spark.createDataFrame(msgs, "local_id long, talker_id long, content string")
    ndf = spark.createDataFrame(names, "talker_id long, member string")
    got = {r[0] for r in drop_name_mentions(mdf, ndf).select("local_id").collect()}
    assert got == _brute(msgs, names)


def test_thousands_of_names_over_several_tasks(spark, monkeypatch):
    # Made-up names, one of them a single character, and made-up chat lines.
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 700)
    rng = random.Random(1)
    letters = "abcdefghijklmnop明天红小"
    names = [(t, "".join(rng.choice(letters) for _ in range(rng.randint(5, 9)))) for t in (1, 2) for _ in range(4000)] + [(2, "é")]
    msgs = [(i, 1 + i % 10 // 9, "".join(rng.choice(letters + "é") for _ in range(30)) + rng.choice(["", names[i % 8000][1]]))
            for i in range(5000)]
    got = drop_name_mentions(spark.createDataFrame(msgs, "local_id long, talker_id long, content string").repartition(7),
                             spark.createDataFrame(names + names[:9], "talker_id long, member string"))
    kept = [r[0] for r in got.collect()]
    assert len(kept) == len(set(kept)) and set(kept) == _brute(msgs, names)


def test_wildcards_in_names_match_as_like_does(spark):
    # Made-up names and chat lines.
    names = ["100%", "a_b", "__", "%x%y_", "明_天", "plain", ".*"]
    texts = ["100", "at 100%", "aéb", "a\nb", "ab", "x then y!", "x then y", "yx", "明😀天", "plain", "c.*", "", "q", None]
    for name in names:
        msgs = spark.createDataFrame([(1, t) for t in texts], "talker_id long, content string")
        got = drop_name_mentions(msgs, spark.createDataFrame([(1, name)], "talker_id long, member string"), wildcards=True)
        table = pd.DataFrame({"content": texts})
        like = duckdb.execute("SELECT content FROM \"table\" WHERE NOT coalesce(content LIKE '%' || $1 || '%', false)", [name]).fetchall()
        assert table is not None and sorted(map(repr, got.select("content").collect())) == sorted(
            f"Row(content={t!r})" for t, in like), name


def test_drop_name_mentions_on_odd_tables(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/chat_messages.parquet")
    msgs = unique_messages(raw).select("local_id", "talker_id", "content")
    names = raw.select("talker_id", raw["remark"].alias("member"))
    got = {r[0] for r in drop_name_mentions(msgs, names).select("local_id").collect()}
    pm: pd.DataFrame = msgs.toPandas()
    pn: pd.DataFrame = names.toPandas()
    rows = [(int(i), int(t), c if isinstance(c, str) else None)
            for i, t, c in zip(pm["local_id"], pm["talker_id"], pm["content"])]
    pairs = [(int(t), n if isinstance(n, str) else None)
             for t, n in zip(pn["talker_id"], pn["member"])]
    assert got == _brute(rows, pairs)


def test_time_window_and_catalog_table(spark):
    import datetime as dt

    from chatlens.operators.messages import in_time_window
    from chatlens.sources.tables import read_catalog_table

    t = dt.datetime
    rows = [(1, t(2024, 1, 1, 0, 0)), (2, t(2024, 1, 2, 0, 0)), (3, None), (4, t(2024, 1, 3, 0, 0))]
    df = spark.createDataFrame(rows, "local_id long, ts timestamp_ntz")
    cut = t(2024, 1, 2, 0, 0)
    assert {r[0] for r in in_time_window(df, after=cut).collect()} == {4}
    assert {r[0] for r in in_time_window(df, until=cut).collect()} == {1, 2}
    assert {r[0] for r in in_time_window(df).collect()} == {1, 2, 3, 4}
    df.createOrReplaceTempView("window_rows")
    assert read_catalog_table(spark, "window_rows").count() == 4


def test_names_are_sought_in_all_texts_at_once():
    # Made-up texts: "小明" also stands across the end of one text and the start of the next.
    texts = pa.array(["", "x", "见小", "明天", None, "和小明吃饭", "🍲小明", "小"])
    found = [False, False, False, False, False, True, True, False]
    matcher = cleaning.NameMatcher(["小明", "大红"])
    assert matcher.among(texts).tolist() == found
    assert matcher.among(texts.slice(3, 4)).tolist() == found[3:7]

"""Texts go through the name filter and the splitter once, and tables of a stream are read seldom."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chatlens.operators import keywords as kw
from chatlens.operators import trie
from chatlens.operators.cleaning import drop_name_mentions, topic_words
from chatlens.operators.pairs import top_cosine_neighbours
from chatlens.operators.segment import Dictionary, tokens
from chatlens.plans import keywords as K


def counted(df):
    """``df`` and an accumulator of how often its rows were made."""
    made = df.sparkSession.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    return df.mapInArrow(pass_on, df.schema), made


def test_han_characters_are_those_of_the_jvm(spark):
    every = "".join(chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000)
    runs = spark.createDataFrame([(every,)], "t string").select(F.regexp_extract_all("t", F.lit(r"\p{IsHan}+"), 0)).first()[0]
    assert [(ord(run[0]), ord(run[-1])) for run in runs] == list(trie.HAN_RANGES)


def test_texts_split_like_their_runs(monkeypatch):
    monkeypatch.setattr(trie, "BYTES_AT_ONCE", 100)
    rng = random.Random(4)
    freqs = {"甲乙": 4, "乙丙丁": 3, "丁": 2, "𠀀甲": 5}
    words = trie.WordTrie(freqs, 14)
    # Made-up texts of Han characters, ASCII and others.
    texts = [None if rng.random() < 0.1 else "".join(rng.choices("甲乙丙丁𠀀aZ7 é，", k=rng.randint(0, 30))) for _ in range(300)]
    for strip in (False, True):
        plain = [t and (re.sub("[0-9a-zA-Z]", "", t) if strip else t) for t in texts]
        runs = pa.array([None if t is None else re.findall("[甲乙丙丁𠀀]+", t) for t in plain], pa.list_(pa.string()))
        wanted = words.split(runs).to_pylist()
        given = pa.array(texts, pa.string())
        assert words.split_texts(given, strip).to_pylist() == wanted
        assert words.split_texts(given.slice(9, 50), strip, 2, 2).to_pylist() == [
            own and [w for w in own if len(w) == 2] for own in wanted[9:59]]


def test_filter_and_splitter_in_one_step_find_the_same_words(spark, odd_dir):
    msgs = spark.read.parquet(f"{odd_dir}/chat_messages.parquet").where("content is not null")
    names = msgs.select("talker_id", F.col("remark").alias("member"))
    words = spark.read.parquet(f"{odd_dir}/segment_dict.parquet")
    wanted = tokens(drop_name_mentions(msgs, names), Dictionary(spark, words), "content", ("talker_id",), strip_ascii=True)
    wanted = sorted(map(tuple, wanted.where("length(word) between 2 and 7").select("talker_id", "word").collect()))
    for limit in (10, 1_000_000):
        found = topic_words(msgs, names, None, Dictionary(spark, words, limit), ["talker_id"], 2, 7)
        assert sorted(map(tuple, found.select("talker_id", F.explode("words")).collect())) == wanted != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_counts_that_are_used_twice_are_made_once(spark):
    rows = [(1, m, w, n) for m, w, n in [("a", "x", 1), ("b", "x", 2), ("b", "y", 1), ("c", "y", 3)]]
    entries, made = counted(spark.createDataFrame(rows, "talker_id long, member string, word string, freq long"))
    assert top_cosine_neighbours(entries, ["talker_id"], "member", "word", "freq", 2).count() == 4
    assert made.value == len(rows)
    # Made-up uses of a word: 5 in January, none in February, 6 in March, 12 in April.
    uses = [("2024-01-02", 5), ("2024-03-02", 6), ("2024-04-02", 12)]
    rows = [(1, day, "火锅店") for day, n in uses for _ in range(n)]
    occ, made = counted(spark.createDataFrame(rows, "talker_id long, day string, word string"))
    rising = kw.rising_keywords(occ.withColumn("ts", F.col("day").cast("timestamp_ntz"))).collect()
    assert sorted((r.freq, r.prev_freq) for r in rising) == [(5, 0), (6, 0), (12, 6)]
    assert made.value == len(rows)


def test_occurrences_hold_only_what_is_asked_for(spark, small_dir):
    assert K.occurrences(spark, small_dir, "talker_id").columns == ["word", "talker_id"]

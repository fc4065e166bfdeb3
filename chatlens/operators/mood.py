"""The mood of chats, from a word model learned on the chat text itself.

People mark their mood with sticker names such as '[比心]'.  Messages with
stickers of one mood only are the labelled examples; every word gets the log of
how much more likely it is in cheerful than in gloomy ones (naive Bayes with
add-one smoothing).  The weights then tell the mood of messages without stickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.timefmt import period_label
from chatlens.operators.segment import Dictionary, with_words

# Parts of sticker names that show a mood.
CHEERFUL = ("抱抱", "比心", "眨眼", "微笑", "鼓掌", "庆祝", "大笑", "爱心")
GLOOMY = ("晕", "裂开", "捂脸", "大哭", "流泪", "难过", "发怒", "叹气")
STICKER = r"\[([^\[\]]{1,10})\]"


def _shows(stickers: Column, parts: Sequence[str]) -> Column:
    return F.exists(stickers, lambda name: F.greatest(*[name.contains(part) for part in parts]))


def mood_words(msgs: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``msgs`` with ``mark`` (1 cheerful stickers, -1 gloomy ones, else null) and its different ``words``, stickers left out."""
    stickers = F.regexp_extract_all("content", F.lit(STICKER), 1)
    glad, sad = _shows(stickers, CHEERFUL), _shows(stickers, GLOOMY)
    marked = msgs.withColumn("mark", F.when(glad & ~sad, 1).when(sad & ~glad, -1))
    split = with_words(marked, dictionary, F.regexp_replace("content", STICKER, " "), strip_ascii=True)
    return split.withColumn("words", F.array_distinct("words"))


def fit_mood(marked: DataFrame) -> DataFrame:
    """``word`` and ``weight``, above 0 for words of cheerful messages; no rows if either mood has no example."""
    counts = marked.where("mark is not null").select("mark", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.when(F.col("mark") > 0, 1)).alias("glad"), F.count(F.when(F.col("mark") < 0, 1)).alias("sad"))
    totals = marked.agg(F.count(F.when(F.col("mark") > 0, 1)).alias("all_glad"), F.count(F.when(F.col("mark") < 0, 1)).alias("all_sad"))
    weight = F.log((F.col("glad") + 1) / (F.col("all_glad") + 2)) - F.log((F.col("sad") + 1) / (F.col("all_sad") + 2))
    return counts.join(F.broadcast(totals), (F.col("all_glad") > 0) & (F.col("all_sad") > 0)).select("word", weight.alias("weight"))


def message_moods(marked: DataFrame, weights: DataFrame) -> DataFrame:
    """``local_id``, ``talker_id``, ``ts`` and ``mood`` from -1 (gloomy) to 1, of messages with a known word."""
    words = marked.select("local_id", "talker_id", "ts", F.explode("words").alias("word")).join(weights, "word")
    return words.groupBy("local_id", "talker_id", "ts").agg(F.tanh(F.sum("weight") / 2).alias("mood"))


def monthly_mood(moods: DataFrame) -> DataFrame:
    """Mean mood of each conversation and month, with the number of messages behind it and the cheerful share."""
    return moods.groupBy("talker_id", period_label("ts", "month").alias("period")).agg(
        F.count("*").alias("message_count"), F.round(F.avg("mood"), 6).alias("mood"),
        F.round(F.avg((F.col("mood") > 0).cast("double")), 6).alias("cheerful_share"))

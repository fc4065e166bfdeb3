"""Full-text search: a word index written once as a table, and ranked answers read from it.

The index has one row per message and word.  It is sorted by word over all
files, so a query's filter on its few words skips nearly everything else, and
rows of a very common word spread over several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.common import ranked
from chatlens.operators.messages import TEXT, first_copies
from chatlens.operators.segment import Dictionary, with_words

SATURATION = 1.2  # how soon repeats of a word stop adding to the score
LENGTH_WEIGHT = 0.75  # how much long messages are marked down


def with_search_words(df: DataFrame, text: str, dictionary: Dictionary) -> DataFrame:
    """Add ``words``: the Han words of a text column, and its runs of ASCII letters and digits in lower case."""
    ascii_runs = F.regexp_extract_all(text, F.lit("([0-9A-Za-z]+)"), 1)
    segmented = with_words(df, dictionary, F.col(text))
    return segmented.withColumn("words", F.concat("words", F.transform(ascii_runs, F.lower)))


def write_word_index(raw: DataFrame, dictionary: Dictionary, path: str) -> None:
    """Index every text message under ``path``: ``words`` and, for the average length, ``sizes``."""
    texts = first_copies(raw.where((F.col("msg_type") == TEXT) & F.col("content").isNotNull())
                         .select("local_id", "export_id", "talker_id", "content"))
    found = with_search_words(texts, "content", dictionary)
    rows = found.select("local_id", "talker_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = rows.groupBy("word", "local_id", "talker_id", "length").agg(F.count(F.lit(1)).alias("freq"))
    # Sorting reads the counts twice: once to find where files begin and end, once to write them.
    counts.write.parquet(f"{path}/counts")
    counts = raw.sparkSession.read.parquet(f"{path}/counts")
    counts.repartitionByRange("word", "local_id").sortWithinPartitions("word", "local_id").write.parquet(f"{path}/words")
    # Every message's word counts add up to its length.
    sizes = counts.groupBy("local_id").agg(F.sum("freq").alias("length"))
    sizes.agg(F.count(F.lit(1)).alias("messages"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/sizes")


def search(spark: SparkSession, path: str, queries: Sequence[str], dictionary: Dictionary, k: int = 20) -> DataFrame:
    """The ``k`` best messages for each query: ``query, rank, local_id, talker_id, score``.

    A message scores for each distinct word it shares with the query: more for
    rare words, for repeats, and in short messages (the BM25 formula).
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = with_search_words(asked, "query", dictionary).select("query", F.explode(F.array_distinct("words")).alias("word")).collect()
    wanted = spark.createDataFrame(terms, "query string, word string")
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin([t["word"] for t in terms]))
    messages, mean_length = spark.read.parquet(f"{path}/sizes").select("messages", "mean_length").first()
    n = F.count(F.lit(1))
    rare = hits.groupBy("word").agg(F.log1p((messages - n + 0.5) / (n + 0.5)).alias("weight"))
    spread = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    gain = F.col("weight") * (SATURATION + 1) * F.col("freq") / (F.col("freq") + SATURATION * spread)
    scored = (hits.join(F.broadcast(rare), "word").join(F.broadcast(wanted), "word")
              .groupBy("query", "local_id", "talker_id").agg(F.round(F.sum(gain), 6).alias("score")))
    best = ranked(scored, ["query"], [F.desc("score"), F.asc("local_id")], k)
    return best.select("query", F.col("rank").cast("int"), "local_id", "talker_id", "score")

"""Keyword jobs: segmentation, keyword counts, hot-topic reports and related views.

All of them start from the topic messages (text messages that name no member
of their conversation), delete ASCII letters and digits, segment the Han runs
with the dictionary in ``segment_dict`` and keep words of 3 to 7 characters
that are not 'base' stop words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import keywords as kw
from chatlens.operators.activity import distinct_members
from chatlens.operators.cleaning import conversation_sizes, topic_messages
from chatlens.operators.messages import TEXT, text_messages, unique_messages
from chatlens.operators.segment import Dictionary, tokens
from chatlens.session import new_work_dir
from chatlens.sources.csv import sink_csv
from chatlens.sources.tables import read_table


def dictionary(spark: SparkSession, base_dir: str) -> Dictionary:
    return Dictionary(spark, read_table(spark, base_dir, "segment_dict"))


def topic_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages with content; types and times are checked before copies are merged."""
    raw = read_table(spark, base_dir, "chat_messages")
    return topic_messages(text_messages(raw), raw)


def occurrences(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    """Keyword occurrences of the topic messages: ``word`` and ``keep``, by default local_id, talker_id, remark and ts."""
    raw = read_table(spark, base_dir, "chat_messages")
    return kw.topic_keywords(text_messages(raw), distinct_members(raw), conversation_sizes(raw), dictionary(spark, base_dir),
                             kw.stop_set(read_table(spark, base_dir, "stop_words"), "keywords"),
                             keep or ("local_id", "talker_id", "remark", "ts"))


def segment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text message split into dictionary words, one row per token (ASCII kept)."""
    msgs = unique_messages(read_table(spark, base_dir, "chat_messages"))
    texts = msgs.where((F.col("msg_type") == TEXT) & F.col("content").isNotNull())
    out = tokens(texts, dictionary(spark, base_dir), "content", ("local_id", "talker_id"))
    return out.select("local_id", "talker_id", "pos", "word")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.word_frequencies(occurrences(spark, base_dir, "talker_id"))


def top_keywords_overall(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return kw.top_words(word_frequencies(spark, base_dir), ("talker_id",), k)


def period_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.period_word_frequencies(occurrences(spark, base_dir, "talker_id", "ts"), "month")


def monthly_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.hot_topics(occurrences(spark, base_dir, "talker_id", "ts"), "month")


def write_hot_topics(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the long monthly hot-topic table as Parquet, and read it back."""
    monthly_topics(spark, base_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def hot_topics_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_hot_topics(spark, base_dir, new_work_dir(spark, "hot-topics"))


def mixed_script_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hot topics with Latin words counted beside Chinese ones, nights belonging to the evening before.

    For conversations that mix languages: words of 2 to 15 characters, less the
    base and word-cloud stop words, which include common English ones.
    """
    return kw.hot_topic_report(topic_rows(spark, base_dir), dictionary(spark, base_dir),
                               kw.stop_set(read_table(spark, base_dir, "stop_words"), "cloud"),
                               shortest=2, longest=15, shift_nights=True, strip_ascii=False)


def hot_topics_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.hot_topics(occurrences(spark, base_dir, "talker_id", "ts"), "week")


def hot_topics_all_grains(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.hot_topics_all_grains(occurrences(spark, base_dir, "talker_id", "ts"))


def write_hot_topics_matrix(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the wide monthly hot-topic table as CSV with a header, and read it back."""
    return sink_csv(kw.hot_topics_wide(monthly_topics(spark, base_dir)), out_dir)


def hot_topics_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_hot_topics_matrix(spark, base_dir, new_work_dir(spark, "hot-topics-matrix"))


def rising_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.rising_keywords(occurrences(spark, base_dir, "talker_id", "ts"))


def keyword_trends_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords whose weekly count at least doubles from the week before (at least 5 uses).

    The weekly counterpart of ``rising_keywords``: a new topic often lives for
    a week or two and disappears inside a monthly count.
    """
    return kw.rising_keywords(occurrences(spark, base_dir, "talker_id", "ts"), grain="week")


def keyword_first_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.keyword_first_use(occurrences(spark, base_dir))


def member_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    freqs = kw.member_word_frequencies(occurrences(spark, base_dir, "talker_id", "remark"))
    return kw.top_words(freqs, ("talker_id", "member"), k)


def stopword_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    words = kw.segmented_words(topic_rows(spark, base_dir), dictionary(spark, base_dir),
                               keep=("talker_id",))
    return kw.stopword_hits(words, read_table(spark, base_dir, "stop_words"))


def stopword_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword stop set ('keywords') and the word-cloud stop set ('cloud')."""
    return kw.stop_sets(read_table(spark, base_dir, "stop_words"))


# Reference SQL (DuckDB) for stopword_set, used to test the job.
STOPWORD_SET_SQL = """
SELECT 'keywords' AS set_name, word FROM stop_words WHERE list_name = 'base'
UNION
SELECT 'cloud' AS set_name, word FROM stop_words WHERE list_name IN ('base', 'cloud_extra')
"""

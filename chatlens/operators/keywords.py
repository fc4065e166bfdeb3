"""Keywords: stop sets, keyword occurrences, counts per period and top-k reports.

A keyword is a segmented word of 3 to 7 characters that is not a 'base' stop
word.  Occurrences are produced once per message by ``keyword_occurrences``
and then only aggregated: counts per conversation and word (or per period,
member ...) use map-side partial aggregation, so a hot conversation or a
common word never sends all of its rows to one task.  Top-k cuts rank the
aggregated rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import other_words
from chatlens.functions.timefmt import GRAINS, night_shifted, period_label, period_number, period_start
from chatlens.operators.cleaning import topic_words
from chatlens.operators.common import broadcast_if_small, ranked
from chatlens.operators.segment import Dictionary, tokens, with_words

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 7
BASE_LIST = "base"
CLOUD_EXTRA_LIST = "cloud_extra"
HOT_TOPICS_K = 15


def stop_sets(stop_words: DataFrame) -> DataFrame:
    """``set_name, word``: 'keywords' = base words, 'cloud' = base plus cloud_extra words.

    Lines are kept exactly (no trimming, case kept; the empty line is a word).
    """
    base = stop_words.where(F.col("list_name") == BASE_LIST).select("word")
    both = stop_words.where(F.col("list_name").isin(BASE_LIST, CLOUD_EXTRA_LIST)).select("word")
    return (base.select(F.lit("keywords").alias("set_name"), "word")
            .unionByName(both.select(F.lit("cloud").alias("set_name"), "word"))
            .distinct())


def stop_set(stop_words: DataFrame, set_name: str) -> DataFrame:
    """One stop set as a one-column frame of distinct words."""
    return stop_sets(stop_words).where(F.col("set_name") == set_name).select("word")


def is_keyword_length(word: Column, shortest: int = KEYWORD_MIN_LEN, longest: int = KEYWORD_MAX_LEN) -> Column:
    return F.length(word).between(shortest, longest)


def segmented_words(messages: DataFrame, dictionary: Dictionary,
                    keep: tuple = ("local_id", "talker_id", "remark", "ts"), strip_ascii: bool = True) -> DataFrame:
    """Every segmented word of the messages' content after ASCII letters and digits are deleted.

    No length or stop filter; one row per occurrence with ``pos`` from 1.
    Without ``strip_ascii`` the text is left as it is, and words of other scripts
    than Han follow those of a message's Han text.
    """
    texts = messages.where(F.col("content").isNotNull())
    if strip_ascii:
        return tokens(texts, dictionary, "content", keep, strip_ascii=True)
    words = with_words(texts.select(*keep, "content"), dictionary, F.col("content"), "_w").select(
        *keep, F.posexplode(F.concat("_w", other_words("content"))).alias("pos", "word"))
    return words.withColumn("pos", F.col("pos") + 1)


def keyword_occurrences(messages: DataFrame, dictionary: Dictionary, stop_words: DataFrame,
                        keep: tuple = ("local_id", "talker_id", "remark", "ts")) -> DataFrame:
    """Keyword occurrences: segmented words of 3 to 7 characters that are not base stop words."""
    return unstopped_words(messages, dictionary, stop_set(stop_words, "keywords"), keep)


def unstopped_words(messages: DataFrame, dictionary: Dictionary, stops: DataFrame, keep: tuple,
                    shortest: int = KEYWORD_MIN_LEN, longest: int = KEYWORD_MAX_LEN,
                    strip_ascii: bool = True) -> DataFrame:
    """Segmented words of the given lengths that are not in ``stops`` (one column, ``word``).

    The stop set is a small side input; it is broadcast after a size check.  Words of
    other lengths are left out where texts are split, before they become rows.
    """
    if strip_ascii:
        texts = messages.where(F.col("content").isNotNull()).select(*keep, F.col("content").alias("_text"))
        words = with_words(texts, dictionary, F.col("_text"), "_w", True, shortest, longest).select(
            *keep, F.explode("_w").alias("word"))
    else:
        words = segmented_words(messages, dictionary, keep, False).where(is_keyword_length(F.col("word"), shortest, longest))
    return words.join(broadcast_if_small(stops), "word", "left_anti")


def topic_keywords(msgs: DataFrame, names: DataFrame, sizes: DataFrame, dictionary: Dictionary, stops: DataFrame,
                   keep: tuple, shortest: int = KEYWORD_MIN_LEN, longest: int = KEYWORD_MAX_LEN) -> DataFrame:
    """``keep`` and ``word``: what ``unstopped_words`` finds in the messages that name no member.

    ``names`` and ``sizes`` are those of ``cleaning.beside_names``.
    """
    found = topic_words(msgs, names, sizes, dictionary, keep, shortest, longest)
    return found.select(*keep, F.explode("words").alias("word")).join(broadcast_if_small(stops), "word", "left_anti")


def word_frequencies(occ: DataFrame, by: tuple = ("talker_id",)) -> DataFrame:
    """Occurrences per group and word."""
    return occ.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("freq"))


def top_words(freqs: DataFrame, by: tuple, k: int) -> DataFrame:
    """The ``k`` highest ``freq`` per group, ties by word in binary order, with ``rank``."""
    top = ranked(freqs, list(by), [F.desc("freq"), F.asc("word")], k)
    return top.select(*by, F.col("rank").cast("int"), "word", "freq")


def top_word_lists(words: DataFrame, by: tuple, k: int) -> DataFrame:
    """``keywords``: the ``k`` commonest words of each group as a list, most frequent first."""
    top = top_words(word_frequencies(words, by), by, k)
    return top.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("keywords"))


def _period_counts(occ: DataFrame, grain: str) -> DataFrame:
    """Occurrences per conversation, first day of the calendar period of ``ts`` (``start``) and word."""
    return word_frequencies(occ.select("talker_id", period_start("ts", grain).alias("start"), "word"), ("talker_id", "start"))


def period_word_frequencies(occ: DataFrame, grain: str = "month") -> DataFrame:
    """Occurrences per conversation, calendar period of ``ts`` and word."""
    return _period_counts(occ, grain).select("talker_id", period_label("start", grain).alias("period"), "word", "freq")


def hot_topics(occ: DataFrame, grain: str = "month", k: int = HOT_TOPICS_K) -> DataFrame:
    """Top ``k`` keywords per conversation and period."""
    top = top_words(_period_counts(occ, grain), ("talker_id", "start"), k)
    return top.select("talker_id", period_label("start", grain).alias("period"), "rank", "word", "freq")


def hot_topic_report(messages: DataFrame, dictionary: Dictionary, stops: DataFrame, grain: str = "month",
                     k: int = HOT_TOPICS_K, shortest: int = KEYWORD_MIN_LEN, longest: int = KEYWORD_MAX_LEN,
                     shift_nights: bool = False, strip_ascii: bool = True) -> DataFrame:
    """Top ``k`` keywords per conversation and period, with all choices open.

    ``messages`` are topic messages and ``stops`` is a one-column frame, as
    ``stop_set`` or ``sources.scan_stopwords`` give it.  Words have ``shortest`` to
    ``longest`` characters.  ``shift_nights`` counts the hours until 06:00 toward
    the day before; ``strip_ascii=False`` keeps words in Latin script.
    """
    when = night_shifted("ts") if shift_nights else F.col("ts")
    timed = messages.select("talker_id", "content", when.alias("ts"))
    return hot_topics(unstopped_words(timed, dictionary, stops, ("talker_id", "ts"), shortest, longest, strip_ascii), grain, k)


def hot_topics_all_grains(occ: DataFrame, k: int = HOT_TOPICS_K) -> DataFrame:
    """Top ``k`` keywords per conversation and period at all five grains, one table.

    Occurrences are counted once per day; week, month, quarter and year counts
    are sums of day counts, so the segmented text is aggregated a single time.
    """
    daily = occ.groupBy("talker_id", F.to_date("ts").alias("day"), "word").agg(
        F.count(F.lit(1)).alias("freq"))
    every = reduce(DataFrame.unionByName, [
        daily.groupBy("talker_id", period_start("day", grain).alias("start"), "word").agg(F.sum("freq").alias("freq"))
        .withColumn("grain", F.lit(grain)) for grain in GRAINS])
    top = top_words(every, ("grain", "talker_id", "start"), k)
    period = F.coalesce(*[F.when(F.col("grain") == grain, period_label("start", grain)) for grain in GRAINS])
    return top.select("grain", "talker_id", period.alias("period"), "rank", "word", "freq")


def hot_topics_wide(top: DataFrame, k: int = HOT_TOPICS_K) -> DataFrame:
    """One row per conversation and period with ``word_i`` and ``freq_i`` for ranks 1..k.

    A pivot over a fixed list of ranks: one aggregation, no per-rank join.
    """
    aggs = []
    for i in range(1, k + 1):
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("word"))).alias(f"word_{i}"))
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("freq"))).alias(f"freq_{i}"))
    return top.groupBy("talker_id", "period").agg(*aggs)


def rising_keywords(occ: DataFrame, min_freq: int = 5, factor: float = 2.0,
                    grain: str = "month") -> DataFrame:
    """Words whose count in a period is at least ``min_freq`` and ``factor`` times the last one's.

    ``grain`` is 'month' or 'week'.  Counts carry the number of their period,
    taken from ``ts``; a word's last count is used only when its number is one
    less, so gaps between periods count as zero.  Words are counted once: a join of
    the counts with themselves would split all texts twice.  Occurrences without
    a time are ignored.
    """
    cur = _period_counts(occ.where(F.col("ts").isNotNull()), grain).withColumn("_m", period_number("start", grain))
    last = Window.partitionBy("talker_id", "word").orderBy("_m")
    follows = F.lag("_m").over(last) == F.col("_m") - 1
    joined = cur.withColumn("prev_freq", F.coalesce(F.when(follows, F.lag("freq").over(last)), F.lit(0)).cast("long"))
    kept = joined.where((F.col("freq") >= min_freq) & (F.col("freq") >= factor * F.col("prev_freq")))
    growth = F.when(F.col("prev_freq") > 0, F.col("freq") / F.col("prev_freq"))
    return kept.select("talker_id", period_label("start", grain).alias("period"), "word", "freq", "prev_freq",
                       growth.cast("double").alias("growth"))


def keyword_first_use(occ: DataFrame) -> DataFrame:
    """First time, message and sender of each keyword per conversation, and its total uses."""
    first = F.min(F.struct("ts", "local_id", "remark"))
    agg = occ.groupBy("talker_id", "word").agg(first.alias("_f"), F.count(F.lit(1)).alias("uses"))
    return agg.select("talker_id", "word", F.col("_f.ts").alias("first_ts"),
                      F.col("_f.local_id").alias("first_local_id"),
                      F.col("_f.remark").alias("first_member"), "uses")


def member_word_frequencies(occ: DataFrame) -> DataFrame:
    """Keyword counts per conversation, named sender and word."""
    named = occ.where(F.col("remark").isNotNull() & (F.col("remark") != ""))
    return (named.groupBy("talker_id", F.col("remark").alias("member"), "word")
            .agg(F.count(F.lit(1)).alias("freq")))


def stopword_hits(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per base stop word: segmented occurrences equal to it, and those of keyword length.

    Words are counted first (map-side partial aggregation), then the small
    stop list is joined to the counts.
    """
    counts = (words.groupBy("word")
              .agg(F.count(F.lit(1)).alias("hits"),
                   F.sum(F.when(is_keyword_length(F.col("word")), 1).otherwise(0)).alias("long_hits")))
    stops = stop_set(stop_words, "keywords")
    return (stops.join(counts, "word", "left")
            .select("word", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.coalesce("long_hits", F.lit(0)).cast("long").alias("long_hits")))


def worn_out_words(top: DataFrame) -> DataFrame:
    """Words that stand in more than half of the periods of a conversation with at least two, to extend the stop list.

    ``top`` holds the hot topics per conversation and period.  Per word:
    ``worn_count`` conversations in which it is worn out, ``talker_count`` in which
    it stands at all, and ``period_count`` of its places.
    """
    periods = top.groupBy("talker_id").agg(F.countDistinct("period").alias("_periods"))
    found = top.groupBy("talker_id", "word").agg(F.countDistinct("period").alias("_n")).join(periods, "talker_id")
    worn = (F.col("_periods") >= 2) & (F.col("_n") * 2 > F.col("_periods"))
    return found.groupBy("word").agg(F.count(F.when(worn, 1)).alias("worn_count"), F.count("*").alias("talker_count"),
                                     F.sum("_n").alias("period_count")).where("worn_count > 0")

"""Dictionary-based Chinese word segmentation as a vectorised Spark function.

A maximal run of Han characters is split into the sequence of words with the
largest sum of ``ln(freq / F)``: a word is a dictionary entry or a single Han
character (frequency 1 when it is not in the dictionary), and ``F`` is the sum
of all dictionary frequencies.  When two sequences score the same, the one
whose first differing word is longer wins.

Up to ``DICT_ROW_LIMIT`` words the dictionary is shipped once to every executor
as a broadcast variable, and the runs of a whole batch of texts are split together
(``trie.WordTrie``).  A larger dictionary stays a table: the substrings of
every different text are joined with it, and each text is split with the
entries that occur in it, which are all that matter to it.

With a broadcast dictionary the Han runs are found in the same step, for a whole
batch of texts together; otherwise ``functions.text.han_runs`` finds them.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Callable, Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from chatlens.functions.text import han_runs, strip_ascii_alnum
from chatlens.operators.trie import SCORE_TOLERANCE, WordTrie

# Largest dictionary that is broadcast; a larger one is joined.
DICT_ROW_LIMIT = 5_000_000
# Runs whose split one split function remembers.
RUN_CACHE_SIZE = 200_000


class Dictionary:
    """Word frequencies for segmentation."""

    def __init__(self, spark: SparkSession, words: DataFrame, row_limit: int = DICT_ROW_LIMIT):
        """``words`` has columns ``word`` and ``freq``; frequencies must be positive."""
        self.words = words.where("word <> ''").groupBy("word").agg(F.max(F.col("freq").cast("long")).alias("freq"))
        self.size, self.total, self.max_len = self.words.agg(
            F.count("*"), F.coalesce(F.sum("freq"), F.lit(0)), F.coalesce(F.max(F.length("word")), F.lit(1))).first()
        self._bc = None
        if self.size <= row_limit:
            freqs = {r["word"]: r["freq"] for r in self.words.collect()}
            self._bc = spark.sparkContext.broadcast(WordTrie(freqs, self.total))

    @property
    def is_broadcast(self) -> bool:
        return self._bc is not None

    def text_splitter(self, strip_ascii: bool = False, shortest: int = 1,
                      longest: int | None = None) -> Callable[[pa.Array], pa.Array]:
        """A function for tasks, from texts to the lists of their Han words of ``shortest`` to ``longest`` characters."""
        if not self.is_broadcast:
            raise ValueError(f"{self.size} words are too many for a column expression; use with_words")
        bc = self._bc
        return lambda texts: bc.value.split_texts(texts, strip_ascii, shortest, longest)

    def segment_texts(self, strip_ascii: bool = False, shortest: int = 1, longest: int | None = None) -> "arrow_udf":
        """``text_splitter`` as an Arrow UDF."""
        split = self.text_splitter(strip_ascii, shortest, longest)

        @arrow_udf("array<string>")
        def segment(texts: pa.Array) -> pa.Array:
            return split(texts)

        # Spark copies a deterministic function into the filter that it puts before explode, and so splits texts twice.
        return segment.asNondeterministic()

    def destroy(self) -> None:
        if self.is_broadcast:
            self._bc.unpersist()


def _words_of(runs: pd.Series, splits: Iterable) -> pd.Series:
    """The words of every array of runs, each split by its own function."""
    return pd.Series([None if own is None else [word for run in own for word in split(run)]
                      for own, split in zip(runs, splits)], dtype=object)


def make_splitter(freqs: dict, total: int, max_len: int, cache_size: int = RUN_CACHE_SIZE):
    """Return ``split(run) -> list[str]`` for one dictionary.

    Best splits are found right to left: ``best[i]`` is the score of the best
    split of ``run[i:]``.  First-word lengths are tried from short to long and
    a longer word takes over when it scores at least as well, which gives the
    longer first word on equal sums; the rest of the sequence is the best
    split of the remainder, which carries the same rule onward.  Lengths stop
    growing once the substring is no prefix of any dictionary word, so the
    work per position follows the dictionary's prefixes, not ``max_len``.
    """
    log_total = math.log(total) if total > 0 else 0.0
    logp = {w: math.log(f) - log_total for w, f in freqs.items() if f > 0}
    prefixes = {w[:k] for w in logp for k in range(2, len(w))}
    single_unknown = -log_total
    cache: OrderedDict = OrderedDict()

    def split(run: str) -> list[str]:
        hit = cache.get(run)
        if hit is not None:
            cache.move_to_end(run)
            return hit
        n = len(run)
        best = [0.0] * (n + 1)
        step = [1] * (n + 1)
        for i in range(n - 1, -1, -1):
            top = logp.get(run[i], single_unknown) + best[i + 1]
            top_len = 1
            for length in range(2, min(max_len, n - i) + 1):
                piece = run[i:i + length]
                lp = logp.get(piece)
                if lp is None:
                    if piece not in prefixes:
                        break
                    continue
                s = lp + best[i + length]
                if s > top - SCORE_TOLERANCE:
                    top, top_len = s, length
            best[i] = top
            step[i] = top_len
        words = []
        i = 0
        while i < n:
            words.append(run[i:i + step[i]])
            i += step[i]
        cache[run] = words
        if len(cache) > cache_size:
            cache.popitem(last=False)
        return words

    return split


def keyword_text(content) -> Column:
    """Content with every ASCII letter and digit deleted, as keyword jobs read it."""
    return strip_ascii_alnum(content)


def segment_column(dictionary: Dictionary, text, strip_ascii: bool = False) -> Column:
    """``array<string>`` of the words of all Han runs of ``text``, in text order."""
    return dictionary.segment_texts(strip_ascii)(text)


def with_words(df: DataFrame, dictionary: Dictionary, text: Column, name: str = "words", strip_ascii: bool = False,
               shortest: int = 1, longest: int | None = None) -> DataFrame:
    """Add the words of all Han runs of ``text``, in text order; null text gives null.

    With ``strip_ascii`` ASCII letters and digits are deleted from the text first.  Words
    outside ``shortest`` to ``longest`` characters are left out after the text is split.
    """
    if dictionary.is_broadcast:
        return df.withColumn(name, dictionary.segment_texts(strip_ascii, shortest, longest)(text))
    text = keyword_text(text) if strip_ascii else text
    # Texts are told apart by a digest, so that each is looked up once and travels once.
    rows = df.withColumn("_runs", han_runs(text)).withColumn("_key", F.md5(F.to_json(F.struct("_runs"))))
    longest, total = dictionary.max_len, dictionary.total

    def substrings(run: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.length(run)), lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(longest), F.length(run) - i + 1)), lambda n: F.substring(run, i, n))))

    pieces = rows.where(F.size("_runs") > 0).select("_key", "_runs").dropDuplicates(["_key"]).select(
        "_key", F.explode(F.array_distinct(F.flatten(F.transform("_runs", substrings)))).alias("word"))
    known = pieces.join(dictionary.words, "word").groupBy(F.col("_key").alias("_k")).agg(
        F.collect_list("word").alias("_words"), F.collect_list("freq").alias("_freqs"))

    @pandas_udf("array<string>")
    def split(runs: pd.Series, words: pd.Series, freqs: pd.Series) -> pd.Series:
        own = ({} if w is None else dict(zip(w, map(int, f), strict=True)) for w, f in zip(words, freqs, strict=True))
        return _words_of(runs, (make_splitter(d, total, longest) for d in own))

    joined = rows.join(known, F.col("_key") == F.col("_k"), "left").withColumn(name, split.asNondeterministic()("_runs", "_words", "_freqs"))
    if shortest > 1 or longest is not None:
        joined = joined.withColumn(name, F.filter(name, lambda w: F.length(w).between(shortest, longest or (1 << 31) - 1)))
    return joined.drop("_runs", "_key", "_k", "_words", "_freqs")


def tokens(df: DataFrame, dictionary: Dictionary, text_col: str = "content",
           keep: tuple = (), strip_ascii: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` from 1, ``word``.

    Rows with null text give no tokens.
    """
    texts = df.where(F.col(text_col).isNotNull()).select(*keep, F.col(text_col).alias("_t"))
    seg = with_words(texts, dictionary, F.col("_t"), "_w", strip_ascii)
    return seg.select(*keep, F.posexplode("_w").alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))

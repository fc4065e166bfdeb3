"""Cleaning: dropping messages that name members, stripping @-mentions, renaming senders.

Names match literally: '%', '_', '.', '*' are ordinary characters, and case and
Unicode form matter.  A conversation's messages are never compared with each of
its names: one automaton finds all of them in a single pass over a text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chatlens.functions.text import strip_mentions_expr
from chatlens.functions.timefmt import night_shifted
from chatlens.operators.activity import distinct_members
from chatlens.operators.common import broadcast_if_small, ranked
from chatlens.operators.messages import TEXT, timed
from chatlens.operators.segment import Dictionary, with_words

# A conversation with more rows than this is filtered by several tasks, each of which gets all its names.
ROWS_PER_TASK = 1_000_000


class NameMatcher:
    """Tells whether a text contains any of some names, in one pass over the text.

    All names are searched at once by an automaton, so the time does not depend
    on their number.  With ``wildcards``, '%' in a name stands for any text and
    '_' for any character: the automaton looks for the longest plain piece of such
    a name, and only where it occurs is the whole name tried.
    """

    def __init__(self, names: Iterable[str], wildcards: bool = False):
        self.always: list[re.Pattern] = []  # names without a plain piece
        found: dict[str, list[re.Pattern] | None] = {}  # None: the piece is the whole name
        for name in filter(None, names):
            if not wildcards or not re.search("[%_]", name):
                found[name] = None
                continue
            pattern = re.compile("".join({"%": ".*?", "_": "."}.get(c) or re.escape(c) for c in name), re.DOTALL)
            piece = max(re.split("[%_]", name), key=len)
            own = found.setdefault(piece, []) if piece else self.always
            if own is not None:
                own.append(pattern)
        self.automaton = ahocorasick.Automaton()
        for piece, patterns in found.items():
            self.automaton.add_word(piece, (len(piece), patterns))
        self.automaton.make_automaton()
        self.plain = not self.always and all(patterns is None for patterns in found.values())

    def __call__(self, text: str | None) -> bool:
        if text is None or not (len(self.automaton) or self.always):
            return False
        if self.plain:
            return next(self.automaton.iter(text), None) is not None
        hits = self.automaton.iter(text) if len(self.automaton) else ()
        return (any(patterns is None or any(p.search(text) for p in patterns) for _, (_, patterns) in hits)
                or any(p.search(text) for p in self.always))

    def among(self, texts: pa.StringArray) -> np.ndarray:
        """Which of the texts contain a name.  Plain names are sought in all texts at once, as they lie end to end."""
        if not self.plain:
            return np.array([self(text) for text in texts.to_pylist()], bool)
        named = np.zeros(len(texts), bool)
        if len(self.automaton) and len(texts) and texts.buffers()[2] is not None:
            first, last = np.frombuffer(texts.buffers()[1], np.int32)[[texts.offset, texts.offset + len(texts)]].tolist()
            ends = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            for last_char, (length, _) in self.automaton.iter(str(texts.buffers()[2].slice(first, last - first), "utf-8")):
                text = bisect_right(ends, last_char)
                # A name that begins in the text before is none.
                if text == 0 or last_char - length + 1 >= ends[text - 1]:
                    named[text] = True
        return named


def beside_names(msgs: DataFrame, names: DataFrame, sizes: DataFrame | None,
                 handler: Callable[[set[str]], Callable[[pa.RecordBatch], pa.RecordBatch]],
                 after: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Pass the messages of every conversation by all of its names.

    ``handler(names)`` returns a function from a batch of messages to a batch of
    the same columns.  Names and messages are shuffled by conversation and sorted
    so that a task meets a conversation's names first and then streams its
    messages past them.  Large conversations are dealt over several tasks, each
    of which gets all the names.  ``sizes`` (``talker_id``, ``rows``) tells about how
    many messages each conversation has; without it they are counted.  ``after`` turns
    what is left of a batch, of all its conversations together, into rows of ``schema``.
    """
    if sizes is None:
        sizes = msgs.groupBy("talker_id").agg(F.count("*").alias("rows"))
    # At most one row for every ROWS_PER_TASK messages, so the broadcast stays small.
    parts = F.broadcast(sizes.where(F.col("rows") > ROWS_PER_TASK).select(
        F.col("talker_id").alias("_t"), F.ceil(F.col("rows") / ROWS_PER_TASK).cast("int").alias("_parts")))
    n_parts = F.coalesce("_parts", F.lit(1))
    known = names.where("talker_id is not null and member <> ''").select("talker_id", "member").distinct()
    known = known.join(parts, F.col("talker_id") == F.col("_t"), "left").select(
        "talker_id", F.col("member").alias("_name"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("_part"),
        F.lit(0).alias("_kind"))
    texts = msgs.join(parts, F.col("talker_id") == F.col("_t"), "left").select(
        *msgs.columns, F.pmod(F.xxhash64(*msgs.columns), n_parts).cast("int").alias("_part"), F.lit(1).alias("_kind"))
    together = texts.unionByName(known, allowMissingColumns=True).repartition("talker_id", "_part")
    width = len(msgs.columns)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talker, listed, handle = None, set(), None
        for batch in batches:
            handled = []
            marks = batch["talker_id"].dictionary_encode("encode").indices.to_numpy() * 2 + batch["_kind"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)] if len(marks) else []
            for start, end in pairwise(edges):
                own, kind = batch["talker_id"][start].as_py(), batch["_kind"][start].as_py()
                if own != talker:
                    talker, listed, handle = own, set(), None
                if kind == 0:
                    new = set(batch["_name"][start:end].to_pylist()) - listed
                    listed |= new
                    handle = None if new else handle
                else:
                    texts = batch.slice(start, end - start).select(range(width))
                    handle = handle or (handler(listed) if listed else lambda own: own)
                    handled.append(handle(texts))
            if handled:
                rows = pa.concat_batches(handled)
                yield after(rows) if after else rows

    return together.sortWithinPartitions("talker_id", "_part", "_kind").mapInArrow(stream, schema or msgs.schema)


def drop_name_mentions(msgs: DataFrame, names: DataFrame, sizes: DataFrame | None = None,
                       wildcards: bool = False) -> DataFrame:
    """Drop every message whose content contains a name of its conversation.

    ``msgs`` has ``talker_id`` and ``content``, ``names`` has ``talker_id`` and
    ``member``; null and empty names are ignored, and null content is kept.
    Names match literally unless ``wildcards`` is set, which reads '%' and '_' in
    them as SQL's LIKE does.  ``sizes`` is that of ``beside_names``.
    """
    return beside_names(msgs, names, sizes, _without_names(wildcards))


def _without_names(wildcards: bool) -> Callable[[set[str]], Callable[[pa.RecordBatch], pa.RecordBatch]]:
    def keep(own: set[str]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        matcher = NameMatcher(own, wildcards)
        return lambda texts: texts.filter(pa.array(~matcher.among(texts["content"])))

    return keep


def topic_words(msgs: DataFrame, names: DataFrame, sizes: DataFrame | None, dictionary: Dictionary, keep: Sequence[str],
                shortest: int = 1, longest: int | None = None) -> DataFrame:
    """``keep`` and ``words`` of every message that names no member: its Han words of the given lengths.

    The same as ``drop_name_mentions`` and then ``with_words`` without ASCII letters and
    digits, but a text goes to Python once, and neither it nor unused columns come back.
    """
    msgs = msgs.select(*dict.fromkeys(["talker_id", "content", *keep]))
    if not dictionary.is_broadcast:
        kept = drop_name_mentions(msgs, names, sizes)
        return with_words(kept, dictionary, F.col("content"), "words", True, shortest, longest).select(*keep, "words")
    split = dictionary.text_splitter(True, shortest, longest)
    schema = StructType([*(msgs.schema[c] for c in keep), StructField("words", ArrayType(StringType()))])

    def words(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(rows[c] for c in keep), split(rows["content"])], [*keep, "words"])

    return beside_names(msgs, names, sizes, _without_names(False), words, schema)


def conversation_sizes(raw: DataFrame) -> DataFrame:
    """Rows of each conversation over all its exports."""
    return raw.groupBy("talker_id").agg(F.count("*").alias("rows"))


def topic_messages(msgs: DataFrame, raw: DataFrame, wildcards: bool = False) -> DataFrame:
    """Timed text messages that name no member of their conversation, with ``shifted_ts``.

    ``msgs`` is one row per message with ``ts``; ``raw`` is every export row,
    whose distinct sender names (any type or time) form the name list.
    """
    texts = timed(msgs).where(F.col("msg_type") == TEXT).select("local_id", "talker_id", "remark", "content", "ts")
    kept = drop_name_mentions(texts, distinct_members(raw), conversation_sizes(raw), wildcards)
    return kept.withColumn("shifted_ts", night_shifted("ts"))


def clean_rows(rows: DataFrame, talkers: DataFrame, renames: DataFrame) -> DataFrame:
    """Strip listed @-mentions from content and rename senders, keeping every row and column.

    Mentions: each non-null name of the conversation's ``mention_names``, in
    list order, removes '@' + name + exactly 8 following characters that are
    not a line feed.  Renames: an exact ``old_name`` match in the same
    conversation replaces the sender; anything else is kept as it is.
    """
    lists = broadcast_if_small(talkers.select(F.col("talker_id").alias("_t"),
                                              F.col("mention_names").alias("_names")))
    mapping = broadcast_if_small(
        renames.select(F.col("talker_id").alias("_rt"), F.col("old_name").alias("_old"),
                       F.col("new_name").alias("_new")).distinct())
    cols = rows.columns
    joined = (rows.join(lists, F.col("talker_id") == F.col("_t"), "left")
              .join(mapping, (F.col("talker_id") == F.col("_rt")) &
                    (F.col("remark") == F.col("_old")), "left"))
    replaced = {
        "content": strip_mentions_expr(F.col("content"), F.col("_names")).alias("content"),
        "remark": F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col("remark"))
        .alias("remark"),
    }
    return joined.select(*[replaced.get(c, F.col(c)) for c in cols])


def preview_clean_messages(msgs: DataFrame, talkers: DataFrame, renames: DataFrame,
                           n: int = 5) -> DataFrame:
    """The first ``n`` timed messages of each conversation, cleaned.

    Cleaning changes neither time nor id, so the cut is taken first and only
    the kept rows are cleaned.
    """
    first = ranked(timed(msgs), ["talker_id"], [F.asc("ts"), F.asc("local_id")], n, "pos")
    cleaned = clean_rows(first.select("talker_id", "pos", "local_id", "ts", "msg_type",
                                      "remark", "content"), talkers, renames)
    return cleaned.select("talker_id", F.col("pos").cast("int"), "local_id", "ts", "msg_type",
                          "remark", "content")

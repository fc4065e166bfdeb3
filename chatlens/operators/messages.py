"""Normalised views of the raw export rows.

Raw rows repeat: a line can occur twice in one export, and overlapping exports
of one conversation carry copies of the same message (same ``local_id``).
``unique_messages`` keeps one row per message.  It is one aggregation on
``local_id`` with a map-side partial step, so repeats collapse before the
shuffle, and ``local_id`` spreads evenly over partitions however skewed the
conversations are.  Later aggregations on other keys add their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.timefmt import strict_timestamp

MESSAGE_COLUMNS = ("local_id", "talker_id", "export_id", "msg_type", "sub_type",
                   "is_sender", "str_time", "remark", "content")

TEXT = 1
APP_SHARE = 49
SYSTEM_NOTICE = 10000
SYSTEM_XML = 10002
NOT_SHARE_TYPES = (TEXT, APP_SHARE, SYSTEM_NOTICE)


def with_ts(raw: DataFrame, source: str = "str_time", name: str = "ts") -> DataFrame:
    """Add the strictly parsed wall-clock time (null when the text is not a valid time)."""
    return raw.withColumn(name, strict_timestamp(F.col(source)))


def incompleteness() -> Column:
    """Orders copies of a message in one number: no valid time, no name, no content, no type, export.

    Needs ``ts`` beside the raw columns.  Export ids stay below 2^56.
    """
    missing = [F.col("ts").isNull(), F.coalesce(F.col("remark") == "", F.lit(True)),
               F.col("content").isNull(), F.col("msg_type").isNull()]
    flags = sum((m.cast("long") * (1 << 3 - i) for i, m in enumerate(missing)), F.lit(0).cast("long"))
    return F.shiftleft(flags, 56) + F.coalesce(F.col("export_id"), F.lit((1 << 56) - 1))


def with_copy(raw: DataFrame, wanted: Column) -> DataFrame:
    """All rows of the messages that have at least one ``wanted`` copy.

    A job on a rare kind of message starts here, so that all others leave
    before copies are merged.
    """
    ids = raw.where(wanted).select("local_id").distinct()
    return raw.join(ids, "local_id", "left_semi")


def unique_messages(raw: DataFrame, content: Column | None = None) -> DataFrame:
    """One row per ``local_id`` with ``ts`` added.

    Copies of a message normally agree in every column but ``export_id``.  When
    a damaged copy does not, the most complete copy is kept: one with a valid
    time first, then one with a sender name, then one with content, then one
    with a type, then the smallest ``export_id`` (rows equal in ``export_id`` and
    ``local_id`` are exact copies, so this picks a single row).  Every column is
    an aggregate of its own, so those that a job does not use are never
    shuffled; of an unused text only the check for null is left, in the scan.
    A job that needs little of the texts passes that as ``content``, to be
    carried in their place.
    """
    cols = [c for c in raw.columns if c != "local_id"] + ["ts"]
    ordered = with_ts(raw).withColumn("_order", incompleteness())
    if content is not None:
        ordered = ordered.withColumn("content", content)
    return ordered.groupBy("local_id").agg(*[F.min_by(c, "_order").alias(c) for c in cols])


def message_lengths(raw: DataFrame) -> DataFrame:
    """One row per message with the ``length`` of its content in code points in place of the content."""
    return unique_messages(raw, F.length("content")).withColumnRenamed("content", "length")


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per ``local_id``: of the given rows, the copy with the smallest ``export_id``.

    Filter before calling, so that only rows fit for the job compete.
    """
    order = F.coalesce("export_id", F.lit((1 << 63) - 1))
    cols = [c for c in rows.columns if c not in ("local_id", "export_id")]
    # Few rows are copies, so sorting them before the shuffle as well would save next to nothing.
    return rows.repartition("local_id").groupBy("local_id").agg(*[F.min_by(c, order).alias(c) for c in cols])


def text_messages(raw: DataFrame) -> DataFrame:
    """One row per text message with a valid time and content, from the first such copy."""
    return first_copies(timed(with_ts(raw)).where((F.col("msg_type") == TEXT) & F.col("content").isNotNull())
                        .select("local_id", "export_id", "talker_id", "msg_type", "remark", "content", "ts"))


def timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts").isNotNull())


def in_time_window(df: DataFrame, after=None, until=None, col: str = "ts") -> DataFrame:
    """Rows with ``after < col <= until``; either bound may be left out.

    Splicing two exports keeps the newer one's rows after a cutoff and the
    older one's up to and including it.  A null time passes no bound, so it
    is dropped whenever a bound is given.
    """
    out = df
    if after is not None:
        out = out.where(F.col(col) > (after if isinstance(after, Column) else F.lit(after)))
    if until is not None:
        out = out.where(F.col(col) <= (until if isinstance(until, Column) else F.lit(until)))
    return out


def named(df: DataFrame, col: str = "remark") -> DataFrame:
    """Rows with a sender name: not null and not '', compared exactly (no trimming)."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def as_members(df: DataFrame) -> DataFrame:
    """Named rows with the sender exposed as ``member``."""
    return named(df).withColumn("member", F.col("remark"))


def timed_members(raw: DataFrame) -> DataFrame:
    """One row per message with a valid time and a sender name, as ``member``."""
    return as_members(timed(unique_messages(raw)))


def is_share(col: str = "msg_type"):
    t = F.col(col)
    return t.isNotNull() & ~t.isin(*NOT_SHARE_TYPES)


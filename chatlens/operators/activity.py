"""Per-member and per-conversation activity figures.

Inputs are message frames from ``operators.messages``: ``unique_messages``
output (one row per message, with ``ts``), optionally restricted with
``timed`` / ``as_members``.  Every aggregation groups by ``talker_id`` first so
one plan serves many conversations; hot conversations and members are handled
by map-side partial aggregation, and windows only ever run over already
aggregated rows (per member-day or per member), never over raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timefmt import (chinese_day_label, clock_string, epoch_seconds,
                                        is_night, month_index, night_order_key,
                                        night_shifted, period_label)
from chatlens.operators.common import broadcast_if_small, ranked
from chatlens.operators.messages import TEXT, is_share, named

KEY = ["talker_id", "member"]


def distinct_members(raw: DataFrame) -> DataFrame:
    """Distinct sender names per conversation over all rows, any type or time."""
    return named(raw).select("talker_id", F.col("remark").alias("member")).distinct()


def member_text_stats(msgs: DataFrame) -> DataFrame:
    """First text time and text count per member (null content counts)."""
    return (msgs.where(F.col("msg_type") == TEXT).groupBy(*KEY)
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("text_count")))


def daily_message_counts(msgs: DataFrame, shift_nights: bool = False) -> DataFrame:
    """Messages of any type per member and calendar day."""
    day_ts = night_shifted("ts") if shift_nights else F.col("ts")
    return (msgs.groupBy(*KEY, F.to_date(day_ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("message_count")))


def member_clock_times(msgs: DataFrame) -> DataFrame:
    """Distinct 'HH:mm:ss' per member over messages of any type."""
    return msgs.select(*KEY, clock_string("ts").alias("clock_time")).distinct()


def share_counts(msgs: DataFrame) -> DataFrame:
    """Shares per member: type not null and not text, app card or system notice."""
    return (msgs.where(is_share()).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("share_count")))


def _first_text_struct():
    """Largest struct = earliest text time, then greatest content, non-null before null."""
    return F.when(F.col("msg_type") == TEXT,
                  F.struct((-epoch_seconds("ts")).alias("k"), F.col("content").alias("c"),
                           F.col("ts").alias("t")))


def first_messages(msgs: DataFrame) -> DataFrame:
    """Each member's first text message and its time (ties: greatest content)."""
    agg = msgs.groupBy(*KEY).agg(F.max(_first_text_struct()).alias("f"))
    return (agg.where(F.col("f").isNotNull())
            .select(*KEY, F.col("f.t").alias("first_ts"), F.col("f.c").alias("first_content")))


def report_days(msgs: DataFrame, shift_nights: bool = False) -> DataFrame:
    """First level of the fused report: one row per member and (optionally shifted) day.

    Every column merges with ``+``, ``min`` or ``max``, so rows for one member
    and day computed from separate batches of messages combine exactly.
    """
    day_ts = night_shifted("ts") if shift_nights else F.col("ts")
    return (msgs.groupBy(*KEY, F.to_date(day_ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("msg_type") == TEXT, 1)).alias("n_text"),
                 F.count(F.when(is_share(), 1)).alias("n_share"),
                 F.min(clock_string("ts")).alias("min_clock"),
                 F.max(F.struct(night_order_key("ts").alias("k"),
                                clock_string("ts").alias("c"))).alias("night_clock"),
                 F.max(_first_text_struct()).alias("first")))


def busiest_days(msgs: DataFrame, shift_nights: bool = False) -> DataFrame:
    """The day with most messages of any type per member, earliest on ties."""
    days = daily_message_counts(msgs, shift_nights)
    best = days.groupBy(*KEY).agg(
        F.min(F.struct((-F.col("message_count")).alias("neg"), F.col("day").alias("day"))).alias("b"))
    return best.select(*KEY, F.col("b.day").alias("busiest_day"),
                       (-F.col("b.neg")).alias("message_count"))


def earliest_clock_times(msgs: DataFrame) -> DataFrame:
    """Smallest 'HH:mm:ss' per member over all messages."""
    return msgs.groupBy(*KEY).agg(F.min(clock_string("ts")).alias("clock_time"))


def latest_night_times(msgs: DataFrame) -> DataFrame:
    """Latest clock time per member in a day running from 06:00:01 to 06:00:00."""
    best = msgs.groupBy(*KEY).agg(
        F.max(F.struct(night_order_key("ts").alias("k"), clock_string("ts").alias("c"))).alias("b"))
    return best.select(*KEY, F.col("b.c").alias("clock_time"))


def member_report(msgs: DataFrame, as_of: str | None = None, shift_nights: bool = False,
                  clock_mode: str = "earliest") -> DataFrame:
    """The ten-column member report, one row per member with at least one text message.

    One scan and two aggregation levels instead of five subqueries joined
    together: level one groups by member and day, level two by member.
    ``shift_nights`` counts night messages (00:00:00-06:00:00) toward the
    previous day's busiest-day figure only.  ``clock_mode='latest_night'``
    reports the latest clock time in a day ending at 06:00:00 instead of the
    smallest one.  ``as_of`` (a date string) defaults to today.
    """
    return report_from_days(report_days(msgs, shift_nights), as_of, clock_mode)


def report_from_days(days: DataFrame, as_of: str | None = None,
                     clock_mode: str = "earliest") -> DataFrame:
    """Second level of the fused report: one row per member from ``report_days`` rows."""
    as_of_col = F.lit(as_of).cast("date") if as_of else F.current_date()
    per_member = days.groupBy(*KEY).agg(
        F.sum("n_text").alias("text_count"),
        F.sum("n_share").alias("share_total"),
        F.min("min_clock").alias("min_clock"),
        F.max("night_clock").alias("night_clock"),
        F.max("first").alias("first"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("day").alias("day"))).alias("busiest"))
    tenure = F.datediff(as_of_col, F.to_date(F.col("first.t"))).cast("long")
    clock = F.col("min_clock") if clock_mode == "earliest" else F.col("night_clock.c")
    return (per_member.where(F.col("text_count") > 0)
            .select(*KEY,
                    F.col("first.c").alias("first_content"),
                    F.col("first.t").alias("first_ts"),
                    F.col("text_count").cast("long").alias("text_count"),
                    tenure.alias("tenure_days"),
                    F.try_divide(F.col("text_count").cast("double"), tenure.cast("double"))
                    .alias("daily_average_raw"),
                    chinese_day_label(F.col("busiest.day")).alias("busiest_day"),
                    (-F.col("busiest.neg")).cast("long").alias("busiest_day_count"),
                    clock.alias("clock_time"),
                    F.when(F.col("share_total") > 0, F.col("share_total").cast("long"))
                    .alias("share_count"))
            .withColumn("daily_average",
                        F.when(F.col("tenure_days") != 0, F.col("daily_average_raw")))
            .select(*KEY, "first_content", "first_ts", "text_count", "tenure_days",
                    "daily_average", "busiest_day", "busiest_day_count", "clock_time",
                    "share_count"))


def member_monthly_activity(msgs: DataFrame) -> DataFrame:
    """Messages, texts, shares and active days per member and calendar month."""
    return (msgs.groupBy(*KEY, period_label("ts", "month").alias("period"))
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.count(F.when(F.col("msg_type") == TEXT, 1)).alias("text_count"),
                 F.count(F.when(is_share(), 1)).alias("share_count"),
                 F.countDistinct(F.to_date("ts")).alias("active_days")))


def monthly_active_members(msgs: DataFrame) -> DataFrame:
    """Per conversation and month: messages, active members and first-time members.

    ``msgs`` are timed messages with ``remark``; unnamed ones count as messages only.
    """
    m = msgs.withColumn("period", period_label("ts", "month")).withColumn(
        "member", F.when(F.col("remark").isNotNull() & (F.col("remark") != ""), F.col("remark")))
    per_member_month = (m.groupBy("talker_id", "period", "member")
                        .agg(F.count(F.lit(1)).alias("n")))
    first_month = (per_member_month.where(F.col("member").isNotNull())
                   .groupBy("talker_id", "member").agg(F.min("period").alias("period"))
                   .groupBy("talker_id", "period").agg(F.count(F.lit(1)).alias("new_members")))
    totals = (per_member_month.groupBy("talker_id", "period")
              .agg(F.sum("n").alias("message_count"),
                   F.count("member").alias("active_members")))
    return (totals.join(first_month, ["talker_id", "period"], "left")
            .select("talker_id", "period", F.col("message_count").cast("long"),
                    F.col("active_members").cast("long"),
                    F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members")))


def hourly_activity_heatmap(msgs: DataFrame) -> DataFrame:
    """Messages per conversation, weekday (1 Monday to 7 Sunday) and hour."""
    return (msgs.groupBy("talker_id",
                         (F.weekday(F.to_date("ts")) + 1).alias("weekday"),
                         F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("message_count")))


def top_members_per_talker(msgs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active members per conversation with their share of members' messages."""
    counts = msgs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("message_count"))
    totals = counts.groupBy("talker_id").agg(F.sum("message_count").alias("total"))
    top = ranked(counts, ["talker_id"], [F.desc("message_count"), F.asc("member")], k)
    return (top.join(totals, "talker_id")
            .select("talker_id", F.col("rank").cast("int"), "member", "message_count",
                    (F.col("message_count") / F.col("total")).alias("share")))


def message_type_mix(msgs: DataFrame) -> DataFrame:
    """Messages per conversation and type (null type is its own row) with each type's share."""
    counts = msgs.groupBy("talker_id", "msg_type").agg(F.count(F.lit(1)).alias("message_count"))
    totals = counts.groupBy("talker_id").agg(F.sum("message_count").alias("total"))
    return (counts.join(totals, "talker_id")
            .select("talker_id", "msg_type", "message_count",
                    (F.col("message_count") / F.col("total")).alias("share")))


def night_owl_ranking(msgs: DataFrame, k: int = 10) -> DataFrame:
    """Members with most messages from 00:00:00 to 06:00:00, top ``k`` per conversation."""
    counts = msgs.groupBy(*KEY).agg(
        F.count(F.when(is_night("ts"), 1)).alias("night_count"),
        F.count(F.lit(1)).alias("message_count"))
    top = ranked(counts.where(F.col("night_count") > 0), ["talker_id"],
                 [F.desc("night_count"), F.asc("member")], k)
    return top.select("talker_id", F.col("rank").cast("int"), "member", "night_count",
                      "message_count")


def daily_active_members(msgs: DataFrame) -> DataFrame:
    """Per conversation and day: all messages and distinct named members."""
    member = F.when(F.col("remark").isNotNull() & (F.col("remark") != ""), F.col("remark"))
    return (msgs.groupBy("talker_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.countDistinct(member).alias("active_members")))


def member_activity_span(msgs: DataFrame) -> DataFrame:
    """First and last time, active days and messages per member."""
    return (msgs.groupBy(*KEY)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.countDistinct(F.to_date("ts")).alias("active_days"),
                 F.count(F.lit(1)).alias("message_count")))


def message_length_stats(msgs: DataFrame) -> DataFrame:
    """Text count and exact length statistics per member.

    ``msgs`` has each content's length in code points, ``length``, in place of the content.
    """
    texts = msgs.where((F.col("msg_type") == TEXT) & F.col("length").isNotNull())
    length = F.col("length").cast("long")
    return (texts.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("text_count"), F.sum(length).alias("total_length"),
                 F.max(length).alias("max_length"))
            .withColumn("avg_length", F.col("total_length") / F.col("text_count")))


def members_across_talkers(msgs: DataFrame) -> DataFrame:
    """Names seen in at least two conversations, with conversation and message counts."""
    per = msgs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("member")
            .agg(F.count(F.lit(1)).alias("talker_count"), F.sum("n").alias("message_count"))
            .where(F.col("talker_count") >= 2))


def member_longest_silence(msgs: DataFrame) -> DataFrame:
    """Longest gap between consecutive distinct message times per member.

    Works in two levels so that no task holds a whole member's history: the
    gaps inside a day come from that day's sorted distinct times (at most 86,400
    of them), the gaps between days from a window over the member's active days.
    """
    secs = epoch_seconds("ts")
    days = (msgs.select(*KEY, F.to_date("ts").alias("day"), secs.alias("s"))
            .groupBy(*KEY, "day").agg(F.array_sort(F.collect_set("s")).alias("xs")))
    n = F.size("xs")
    pairs = F.arrays_zip(F.slice("xs", 1, n - 1).alias("a"), F.slice("xs", 2, n - 1).alias("b"))
    inner = F.array_max(F.transform(
        F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<a:bigint,b:bigint>>")),
        lambda p: F.struct((p["b"] - p["a"]).alias("gap"), (-p["a"]).alias("neg_start"),
                           p["a"].alias("start"), p["b"].alias("end"))))
    day_level = days.select(*KEY, "day", F.element_at("xs", 1).alias("first_s"),
                            F.element_at("xs", -1).alias("last_s"), inner.alias("inner"))
    w = Window.partitionBy(*KEY).orderBy("day")
    prev_last = F.lag("last_s").over(w)
    between = F.when(prev_last.isNotNull(),
                     F.struct((F.col("first_s") - prev_last).alias("gap"),
                              (-prev_last).alias("neg_start"), prev_last.alias("start"),
                              F.col("first_s").alias("end")))
    gaps = day_level.select(*KEY, "inner", between.alias("between"))
    best = gaps.groupBy(*KEY).agg(F.greatest(F.max("inner"), F.max("between")).alias("g"))

    return (best.where(F.col("g").isNotNull())
            .select(*KEY, F.col("g.gap").cast("long").alias("gap_seconds"),
                    _ntz_from_seconds(F.col("g.start")).alias("gap_start"),
                    _ntz_from_seconds(F.col("g.end")).alias("gap_end")))


def _ntz_from_seconds(c):
    """Wall-clock ``timestamp_ntz`` from seconds since 1970-01-01 00:00:00 (no zone)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=c)


def member_retention_cohorts(msgs: DataFrame) -> DataFrame:
    """Members by month of first message, counted in each later month they are active."""
    months = msgs.select(*KEY, month_index("ts").alias("mi")).distinct()
    w = Window.partitionBy(*KEY)
    with_cohort = months.withColumn("cohort_mi", F.min("mi").over(w))
    cohort_label = F.format_string("%04d-%02d", F.floor(F.col("cohort_mi") / 12).cast("int"),
                                   (F.col("cohort_mi") % 12 + 1).cast("int"))
    return (with_cohort.groupBy("talker_id", cohort_label.alias("cohort"),
                                (F.col("mi") - F.col("cohort_mi")).cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("members")))


def talker_overview(talkers: DataFrame, msgs: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per conversation: kind, name, exports, messages, texts, members, time span.

    ``msgs`` is one row per message with ``ts`` (null when the time is invalid).
    """
    member = F.when(F.col("remark").isNotNull() & (F.col("remark") != ""), F.col("remark"))
    stats = (msgs.groupBy("talker_id")
             .agg(F.count(F.lit(1)).alias("message_count"),
                  F.count(F.when(F.col("msg_type") == TEXT, 1)).alias("text_count"),
                  F.countDistinct(member).alias("member_count"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    exp = exports.groupBy("talker_id").agg(F.count(F.lit(1)).alias("export_count"))
    t = talkers.select("talker_id", "kind", "talker_name")
    return (t.join(exp, "talker_id", "left").join(stats, "talker_id", "left")
            .select("talker_id", "kind", "talker_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("export_count", "message_count", "text_count", "member_count")],
                    "first_ts", "last_ts"))


def rename_members(msgs: DataFrame, renames: DataFrame) -> DataFrame:
    """Resolve each (conversation, sender name) through the rename map, with its message count."""
    counts = (named(msgs).groupBy("talker_id", "remark")
              .agg(F.count(F.lit(1)).alias("message_count")))
    mapping = broadcast_if_small(
        renames.select("talker_id", F.col("old_name").alias("remark"), "new_name").distinct())
    return (counts.join(mapping, ["talker_id", "remark"], "left")
            .select("talker_id", "remark", F.coalesce("new_name", "remark").alias("member"),
                    "message_count"))

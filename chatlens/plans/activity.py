"""Activity jobs: member report, leaderboards, per-member and per-conversation figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import activity as act
from chatlens.operators import notices as nt
from chatlens.operators.messages import as_members, message_lengths, timed, timed_members, unique_messages
from chatlens.session import new_work_dir
from chatlens.sources.csv import sink_csv
from chatlens.sources.tables import read_table

# The fixed date tenure is measured to in the reports, so results are reproducible.
REPORT_AS_OF = "2025-01-01"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_messages")


def _members(spark, base_dir):
    return timed_members(_raw(spark, base_dir))


def _unique(spark, base_dir):
    return unique_messages(_raw(spark, base_dir))


def recall_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """System notices counted per quoted name and ranked per conversation."""
    return nt.recall_leaderboard(nt.notice_messages(_raw(spark, base_dir)))


def recall_counts_by_marker(spark: SparkSession, base_dir: str) -> DataFrame:
    """True recall notices (containing 撤回) per quoted name."""
    return nt.recall_counts(nt.notice_messages(_raw(spark, base_dir)), nt.RECALL_MARKER, count_name="recall_count")


def recall_rate_by_member(spark: SparkSession, base_dir: str) -> DataFrame:
    return nt.recall_rate_by_member(unique_messages(_raw(spark, base_dir), nt.notice_text()))


def pat_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return nt.pat_pairs(nt.notice_messages(_raw(spark, base_dir)))


def invite_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return nt.invite_edges(nt.notice_messages(_raw(spark, base_dir)))


def shared_link_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return nt.shared_link_hosts(nt.link_messages(_raw(spark, base_dir)))


def member_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-column member report, tenure measured to 2025-01-01."""
    return act.member_report(_members(spark, base_dir), as_of=REPORT_AS_OF)


def member_report_night_shifted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member report with busiest days that end at 06:00:00."""
    return act.member_report(_members(spark, base_dir), as_of=REPORT_AS_OF, shift_nights=True)


def write_member_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the member report as one folder of CSV with a header and no index column, and read it back."""
    return sink_csv(member_report(spark, base_dir), out_dir)


def member_report_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member report written as CSV and read back, to check the file sink.

    The report goes to a fresh folder under the session's checkpoint folder
    and is read back with its own schema; the result equals
    ``member_report`` row for row, nulls and empty strings kept apart.
    """
    return write_member_report(spark, base_dir, new_work_dir(spark, "member-report-csv"))


def distinct_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.distinct_members(_raw(spark, base_dir))


def member_text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_text_stats(_members(spark, base_dir))


def daily_message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.daily_message_counts(_members(spark, base_dir))


def member_clock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_clock_times(_members(spark, base_dir))


def share_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.share_counts(as_members(_unique(spark, base_dir)))


def first_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.first_messages(_members(spark, base_dir))


def busiest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.busiest_days(_members(spark, base_dir))


def earliest_clock_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.earliest_clock_times(_members(spark, base_dir))


def latest_night_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.latest_night_times(_members(spark, base_dir))


def member_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_monthly_activity(_members(spark, base_dir))


def monthly_active_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.monthly_active_members(timed(_unique(spark, base_dir)))


def hourly_activity_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.hourly_activity_heatmap(timed(_unique(spark, base_dir)))


def top_members_per_talker(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.top_members_per_talker(as_members(_unique(spark, base_dir)))


def message_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.message_type_mix(_unique(spark, base_dir))


def night_owl_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.night_owl_ranking(_members(spark, base_dir))


def daily_active_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.daily_active_members(timed(_unique(spark, base_dir)))


def member_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_activity_span(_members(spark, base_dir))


def message_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.message_length_stats(as_members(message_lengths(_raw(spark, base_dir))))


def members_across_talkers(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.members_across_talkers(as_members(_unique(spark, base_dir)))


def member_longest_silence(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_longest_silence(_members(spark, base_dir))


def member_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.member_retention_cohorts(_members(spark, base_dir))


def talker_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.talker_overview(read_table(spark, base_dir, "talkers"), _unique(spark, base_dir),
                               read_table(spark, base_dir, "chat_exports"))


def rename_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.rename_members(_unique(spark, base_dir),
                              read_table(spark, base_dir, "member_renames"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "DataFrame", "SparkSession", "F", "act", "nt", "as_members", "timed",
    "timed_members", "unique_messages", "sink_csv", "read_table", "REPORT_AS_OF"}]


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# jobs above, used to check them.  ``UNIQUE_CTE`` is one row per message and
# ``_TIMED`` adds the strictly parsed time.
UNIQUE_CTE = """
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(str_time,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime(str_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM chat_messages),
timed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY local_id
      ORDER BY ts IS NULL, (remark IS NULL OR remark = ''), content IS NULL, msg_type IS NULL, export_id) AS rn
    FROM parsed) WHERE rn = 1),
unique_rows AS (SELECT * EXCLUDE (ts) FROM timed)"""

def _member_report_sql(day: str) -> str:
    """The member report with each message's day given by the SQL expression ``day``."""
    return "WITH" + UNIQUE_CTE + """,
v AS (SELECT talker_id, remark AS member, msg_type, content, ts FROM timed
      WHERE ts IS NOT NULL AND remark IS NOT NULL AND remark <> ''),
texts AS (SELECT talker_id, member, min(ts) AS first_ts, count(*) AS text_count
          FROM v WHERE msg_type = 1 GROUP BY talker_id, member),
firsts AS (SELECT v.talker_id, v.member, max(v.content) AS first_content
           FROM v JOIN texts ON v.talker_id = texts.talker_id AND v.member = texts.member
           WHERE v.msg_type = 1 AND v.ts = texts.first_ts GROUP BY v.talker_id, v.member),
days AS (SELECT talker_id, member, """ + day + """ AS d, count(*) AS n
         FROM v GROUP BY talker_id, member, """ + day + """),
busy AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY talker_id, member
                                                     ORDER BY n DESC, d) AS rn FROM days)
         WHERE rn = 1),
per AS (SELECT talker_id, member, min(strftime(ts, '%H:%M:%S')) AS clock_time,
               count(*) FILTER (WHERE msg_type IS NOT NULL AND msg_type NOT IN (1, 49, 10000))
                 AS shares
        FROM v GROUP BY talker_id, member)
SELECT t.talker_id, t.member, f.first_content, t.first_ts, t.text_count,
       date_diff('day', CAST(t.first_ts AS DATE), DATE '2025-01-01') AS tenure_days,
       CASE WHEN date_diff('day', CAST(t.first_ts AS DATE), DATE '2025-01-01') = 0 THEN NULL
            ELSE t.text_count / date_diff('day', CAST(t.first_ts AS DATE), DATE '2025-01-01')
       END AS daily_average,
       strftime(b.d, '%Y年%m月%d日') AS busiest_day, b.n AS busiest_day_count,
       p.clock_time, NULLIF(p.shares, 0) AS share_count
FROM texts t JOIN firsts f USING (talker_id, member) JOIN busy b USING (talker_id, member)
JOIN per p USING (talker_id, member)
"""


MEMBER_REPORT_SQL = _member_report_sql("CAST(ts AS DATE)")

MEMBER_REPORT_NIGHT_SHIFTED_SQL = _member_report_sql(
    "CAST(CASE WHEN strftime(ts, '%H:%M:%S') <= '06:00:00' THEN ts - INTERVAL 1 DAY ELSE ts END AS DATE)")

RECALL_LEADERBOARD_SQL = "WITH" + UNIQUE_CTE + """,
n AS (SELECT talker_id,
             CASE WHEN content IS NULL THEN NULL
                  ELSE regexp_extract(content, '"[^"]+"', 0) END AS name
      FROM unique_rows WHERE msg_type = 10000),
c AS (SELECT talker_id, name, count(*) AS notice_count FROM n GROUP BY talker_id, name)
SELECT talker_id, name, notice_count,
       CAST(row_number() OVER (PARTITION BY talker_id
                               ORDER BY notice_count DESC, name ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

MEMBER_MONTHLY_ACTIVITY_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, remark AS member, strftime(ts, '%Y-%m') AS period,
       count(*) AS message_count,
       count(*) FILTER (WHERE msg_type = 1) AS text_count,
       count(*) FILTER (WHERE msg_type IS NOT NULL AND msg_type NOT IN (1, 49, 10000))
         AS share_count,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM timed WHERE ts IS NOT NULL AND remark IS NOT NULL AND remark <> ''
GROUP BY talker_id, remark, strftime(ts, '%Y-%m')
"""

MONTHLY_ACTIVE_MEMBERS_SQL = "WITH" + UNIQUE_CTE + """,
v AS (SELECT talker_id, strftime(ts, '%Y-%m') AS period,
             CASE WHEN remark <> '' THEN remark END AS member, ts
      FROM timed WHERE ts IS NOT NULL),
firsts AS (SELECT talker_id, member, strftime(min(ts), '%Y-%m') AS period
           FROM v WHERE member IS NOT NULL GROUP BY talker_id, member),
newm AS (SELECT talker_id, period, count(*) AS new_members FROM firsts
         GROUP BY talker_id, period)
SELECT v.talker_id, v.period, count(*) AS message_count,
       count(DISTINCT v.member) AS active_members,
       coalesce(any_value(newm.new_members), 0) AS new_members
FROM v LEFT JOIN newm ON v.talker_id = newm.talker_id AND v.period = newm.period
GROUP BY v.talker_id, v.period
"""

TOP_MEMBERS_PER_TALKER_SQL = "WITH" + UNIQUE_CTE + """,
c AS (SELECT talker_id, remark AS member, count(*) AS message_count FROM unique_rows
      WHERE remark IS NOT NULL AND remark <> '' GROUP BY talker_id, remark),
r AS (SELECT *, row_number() OVER (PARTITION BY talker_id
                                   ORDER BY message_count DESC, member) AS rk,
             message_count / sum(message_count) OVER (PARTITION BY talker_id) AS share
      FROM c)
SELECT talker_id, CAST(rk AS INTEGER) AS rank, member, message_count, share FROM r WHERE rk <= 10
"""

MESSAGE_TYPE_MIX_SQL = "WITH" + UNIQUE_CTE + """,
c AS (SELECT talker_id, msg_type, count(*) AS message_count FROM unique_rows
      GROUP BY talker_id, msg_type)
SELECT talker_id, msg_type, message_count,
       message_count / sum(message_count) OVER (PARTITION BY talker_id) AS share
FROM c
"""

# Timed messages with a sender name, the input of the per-member jobs.
MEMBERS_CTE = """,
v AS (SELECT talker_id, remark AS member, msg_type, content, ts FROM timed
      WHERE ts IS NOT NULL AND remark IS NOT NULL AND remark <> '')"""

DAILY_MESSAGE_COUNTS_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """
SELECT talker_id, member, CAST(ts AS DATE) AS day, count(*) AS message_count
FROM v GROUP BY talker_id, member, CAST(ts AS DATE)
"""

DISTINCT_MEMBERS_SQL = """
SELECT DISTINCT talker_id, remark AS member FROM chat_messages
WHERE remark IS NOT NULL AND remark <> ''
"""

MEMBER_TEXT_STATS_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """
SELECT talker_id, member, min(ts) AS first_ts, count(*) AS text_count
FROM v WHERE msg_type = 1 GROUP BY talker_id, member
"""

SHARE_COUNTS_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, remark AS member, count(*) AS share_count FROM unique_rows
WHERE remark IS NOT NULL AND remark <> ''
  AND msg_type IS NOT NULL AND msg_type NOT IN (1, 49, 10000)
GROUP BY talker_id, remark
"""

FIRST_MESSAGES_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
f AS (SELECT talker_id, member, min(ts) AS first_ts FROM v WHERE msg_type = 1
      GROUP BY talker_id, member)
SELECT f.talker_id, f.member, f.first_ts, max(v.content) AS first_content
FROM f JOIN v ON v.talker_id = f.talker_id AND v.member = f.member
  AND v.ts = f.first_ts AND v.msg_type = 1
GROUP BY f.talker_id, f.member, f.first_ts
"""

BUSIEST_DAYS_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
d AS (SELECT talker_id, member, CAST(ts AS DATE) AS day, count(*) AS n FROM v
      GROUP BY talker_id, member, CAST(ts AS DATE))
SELECT talker_id, member, day AS busiest_day, n AS message_count FROM (
  SELECT *, row_number() OVER (PARTITION BY talker_id, member ORDER BY n DESC, day) AS rk
  FROM d) WHERE rk = 1
"""

EARLIEST_CLOCK_TIMES_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """
SELECT talker_id, member, min(strftime(ts, '%H:%M:%S')) AS clock_time
FROM v GROUP BY talker_id, member
"""

LATEST_NIGHT_TIMES_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
c AS (SELECT talker_id, member, strftime(ts, '%H:%M:%S') AS c FROM v)
SELECT talker_id, member,
       coalesce(max(c) FILTER (WHERE c <= '06:00:00'), max(c)) AS clock_time
FROM c GROUP BY talker_id, member
"""

MEMBER_CLOCK_TIMES_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """
SELECT DISTINCT talker_id, member, strftime(ts, '%H:%M:%S') AS clock_time FROM v
"""

DAILY_ACTIVE_MEMBERS_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, CAST(ts AS DATE) AS day, count(*) AS message_count,
       count(DISTINCT CASE WHEN remark <> '' THEN remark END) AS active_members
FROM timed WHERE ts IS NOT NULL GROUP BY talker_id, CAST(ts AS DATE)
"""

MEMBER_ACTIVITY_SPAN_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """
SELECT talker_id, member, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) AS message_count
FROM v GROUP BY talker_id, member
"""

NIGHT_OWL_RANKING_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
c AS (SELECT talker_id, member,
             count(*) FILTER (WHERE strftime(ts, '%H:%M:%S') <= '06:00:00') AS night_count,
             count(*) AS message_count
      FROM v GROUP BY talker_id, member)
SELECT talker_id, CAST(rk AS INTEGER) AS rank, member, night_count, message_count FROM (
  SELECT *, row_number() OVER (PARTITION BY talker_id ORDER BY night_count DESC, member) AS rk
  FROM c WHERE night_count > 0) WHERE rk <= 10
"""

HOURLY_ACTIVITY_HEATMAP_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS message_count
FROM timed WHERE ts IS NOT NULL GROUP BY talker_id, isodow(ts), hour(ts)
"""

MESSAGE_LENGTH_STATS_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, remark AS member, count(*) AS text_count,
       CAST(sum(length(content)) AS BIGINT) AS total_length,
       CAST(max(length(content)) AS BIGINT) AS max_length,
       sum(length(content)) / count(*) AS avg_length
FROM unique_rows
WHERE msg_type = 1 AND content IS NOT NULL AND remark IS NOT NULL AND remark <> ''
GROUP BY talker_id, remark
"""

MEMBERS_ACROSS_TALKERS_SQL = "WITH" + UNIQUE_CTE + """
SELECT remark AS member, count(DISTINCT talker_id) AS talker_count, count(*) AS message_count
FROM unique_rows WHERE remark IS NOT NULL AND remark <> ''
GROUP BY remark HAVING count(DISTINCT talker_id) >= 2
"""

MEMBER_LONGEST_SILENCE_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
d AS (SELECT DISTINCT talker_id, member, ts FROM v),
g AS (SELECT talker_id, member, ts,
             lag(ts) OVER (PARTITION BY talker_id, member ORDER BY ts) AS prev FROM d),
r AS (SELECT talker_id, member, date_diff('second', prev, ts) AS gap_seconds,
             prev AS gap_start, ts AS gap_end,
             row_number() OVER (PARTITION BY talker_id, member
                                ORDER BY date_diff('second', prev, ts) DESC, prev) AS rk
      FROM g WHERE prev IS NOT NULL)
SELECT talker_id, member, gap_seconds, gap_start, gap_end FROM r WHERE rk = 1
"""

RECALL_COUNTS_BY_MARKER_SQL = "WITH" + UNIQUE_CTE + """
SELECT talker_id, regexp_extract(content, '"[^"]+"', 0) AS name, count(*) AS recall_count
FROM unique_rows WHERE msg_type = 10000 AND contains(content, '撤回')
GROUP BY talker_id, regexp_extract(content, '"[^"]+"', 0)
"""

PAT_PAIRS_SQL = "WITH" + UNIQUE_CTE + """,
p AS (SELECT talker_id, content FROM unique_rows
      WHERE msg_type = 10000 AND regexp_full_match(content, '"[^"]+" 拍了拍 "[^"]+"'))
SELECT talker_id, regexp_extract(content, '^"([^"]+)"', 1) AS patter,
       regexp_extract(content, '"([^"]+)"$', 1) AS patted, count(*) AS pat_count
FROM p GROUP BY ALL
"""

INVITE_EDGES_SQL = "WITH" + UNIQUE_CTE + """,
p AS (SELECT talker_id, content, ts FROM timed
      WHERE msg_type = 10000 AND regexp_full_match(content, '"[^"]+"邀请"[^"]+"加入了群聊'))
SELECT talker_id, regexp_extract(content, '^"([^"]+)"', 1) AS inviter,
       regexp_extract(content, '邀请"([^"]+)"加入了群聊$', 1) AS invitee,
       count(*) AS invite_count, min(ts) AS first_ts
FROM p GROUP BY ALL
"""

RECALL_RATE_BY_MEMBER_SQL = "WITH" + UNIQUE_CTE + """,
s AS (SELECT talker_id, remark AS member, count(*) AS message_count FROM unique_rows
      WHERE remark IS NOT NULL AND remark <> '' AND msg_type NOT IN (10000, 10002)
      GROUP BY talker_id, remark),
r AS (SELECT talker_id, regexp_extract(content, '"([^"]+)"', 1) AS member,
             count(*) AS recall_count
      FROM unique_rows WHERE msg_type = 10000 AND contains(content, '撤回') GROUP BY ALL)
SELECT s.talker_id, s.member, s.message_count, coalesce(r.recall_count, 0) AS recall_count,
       coalesce(r.recall_count, 0) / (s.message_count + coalesce(r.recall_count, 0)) AS rate
FROM s LEFT JOIN r ON s.talker_id = r.talker_id AND s.member = r.member
"""

SHARED_LINK_HOSTS_SQL = "WITH" + UNIQUE_CTE + """,
u AS (SELECT talker_id, remark, regexp_extract(content, '(?s)<url>(.*?)</url>', 1) AS url
      FROM unique_rows
      WHERE msg_type = 49 AND content IS NOT NULL
        AND regexp_matches(content, '(?s)<url>.*?</url>')),
h AS (SELECT talker_id, remark, lower(regexp_extract(url, '(?i)^https?://([^/:?#]*)', 1)) AS host
      FROM u WHERE regexp_matches(url, '(?i)^https?://'))
SELECT talker_id, host, count(*) AS share_count,
       count(DISTINCT CASE WHEN remark <> '' THEN remark END) AS sharers
FROM h GROUP BY talker_id, host
"""

RENAME_MEMBERS_SQL = "WITH" + UNIQUE_CTE + """,
c AS (SELECT talker_id, remark, count(*) AS message_count FROM unique_rows
      WHERE remark IS NOT NULL AND remark <> '' GROUP BY talker_id, remark),
m AS (SELECT DISTINCT talker_id, old_name, new_name FROM member_renames)
SELECT c.talker_id, c.remark, coalesce(m.new_name, c.remark) AS member, c.message_count
FROM c LEFT JOIN m ON c.talker_id = m.talker_id AND c.remark = m.old_name
"""

TALKER_OVERVIEW_SQL = "WITH" + UNIQUE_CTE + """,
e AS (SELECT talker_id, count(*) AS n FROM chat_exports GROUP BY talker_id),
s AS (SELECT talker_id, count(*) AS message_count,
             count(*) FILTER (WHERE msg_type = 1) AS text_count,
             count(DISTINCT CASE WHEN remark <> '' THEN remark END) AS member_count
      FROM unique_rows GROUP BY talker_id),
t AS (SELECT talker_id, min(ts) AS first_ts, max(ts) AS last_ts FROM parsed GROUP BY talker_id)
SELECT k.talker_id, k.kind, k.talker_name, coalesce(e.n, 0) AS export_count,
       coalesce(s.message_count, 0) AS message_count, coalesce(s.text_count, 0) AS text_count,
       coalesce(s.member_count, 0) AS member_count, t.first_ts, t.last_ts
FROM talkers k LEFT JOIN e ON k.talker_id = e.talker_id
LEFT JOIN s ON k.talker_id = s.talker_id LEFT JOIN t ON k.talker_id = t.talker_id
"""

MEMBER_RETENTION_COHORTS_SQL = "WITH" + UNIQUE_CTE + MEMBERS_CTE + """,
mm AS (SELECT DISTINCT talker_id, member, year(ts) * 12 + month(ts) - 1 AS mi FROM v),
c AS (SELECT *, min(mi) OVER (PARTITION BY talker_id, member) AS cmi FROM mm)
SELECT talker_id, printf('%04d-%02d', cmi // 12, cmi % 12 + 1) AS cohort,
       CAST(mi - cmi AS INTEGER) AS months_since, count(*) AS members
FROM c GROUP BY ALL
"""

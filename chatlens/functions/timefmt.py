"""Time parsing, the night shift, clock strings and calendar period labels.

All of these work on ``timestamp_ntz`` wall-clock times and never go through
the session time zone, so results do not depend on it (a zone with a daylight
saving gap would otherwise move 02:30 to 03:30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted export time layout: yyyy-MM-dd HH:mm:ss with two-digit
# fields, one space, hours 00-23, minutes and seconds 00-59.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# A night message is one whose clock time is 00:00:00 to 06:00:00, both inclusive.
NIGHT_END_SECONDS = 6 * 3600

GRAINS = ("day", "week", "month", "quarter", "year")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_timestamp(col) -> Column:
    """``timestamp_ntz`` for an exact 'yyyy-MM-dd HH:mm:ss' naming a real date and time, else null."""
    s = _c(col)
    return F.when(s.rlike(STRICT_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def seconds_of_day(ts) -> Column:
    t = _c(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the wall clock (no zone)."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + seconds_of_day(t).cast("long")


def is_night(ts) -> Column:
    return seconds_of_day(ts) <= NIGHT_END_SECONDS


def night_shifted(ts) -> Column:
    """Move a time from 00:00:00 to 06:00:00 (inclusive) back one day."""
    t = _c(ts)
    return F.when(is_night(t), t - F.make_dt_interval(F.lit(1))).otherwise(t)


def clock_string(ts) -> Column:
    """'HH:mm:ss' of a wall-clock time."""
    t = _c(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def night_order_key(ts) -> Column:
    """Position of the clock time in a day that runs from 06:00:01 to 06:00:00."""
    return (seconds_of_day(ts) + (86400 - NIGHT_END_SECONDS - 1)) % 86400


def chinese_day_label(day) -> Column:
    """'yyyy年MM月dd日' of a date."""
    d = _c(day)
    return F.format_string("%04d年%02d月%02d日", F.year(d), F.month(d), F.dayofmonth(d))


def _iso_date(d: Column) -> Column:
    return F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d))


def period_label(ts, grain: str) -> Column:
    """Calendar period label of a time at one of five grains.

    day '2024-12-31', week '2024-12-30/2025-01-05' (Monday to Sunday),
    month '2024-12', quarter '2024Q4', year '2024'.
    """
    d = F.to_date(_c(ts))
    if grain == "day":
        return _iso_date(d)
    if grain == "week":
        monday = F.date_sub(d, F.weekday(d))
        sunday = F.date_add(monday, 6)
        return F.concat(_iso_date(monday), F.lit("/"), _iso_date(sunday))
    if grain == "month":
        return F.format_string("%04d-%02d", F.year(d), F.month(d))
    if grain == "quarter":
        return F.format_string("%04dQ%d", F.year(d), F.quarter(d))
    if grain == "year":
        return F.format_string("%04d", F.year(d))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_start(ts, grain: str) -> Column:
    """First day of the calendar period of a time; ``period_label`` of it is that of the time.

    Rows are grouped by this date, and only the groups are labelled.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    day = F.to_date(_c(ts))
    return day if grain == "day" else F.trunc(day, grain)


def period_number(ts, grain: str) -> Column:
    """Consecutive integers for consecutive calendar months, or weeks from Monday to Sunday."""
    if grain == "month":
        return month_index(ts)
    if grain == "week":
        monday = F.lit("1970-01-05").cast("date")
        return F.floor(F.datediff(F.to_date(_c(ts)), monday) / 7).cast("long")
    raise ValueError(f"no period number for grain {grain!r}; expected 'month' or 'week'")


def month_index(ts) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    d = F.to_date(_c(ts))
    return F.year(d) * 12 + F.month(d) - 1

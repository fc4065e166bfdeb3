"""The CSV sink and its reader give back exactly what was written."""

from __future__ import annotations

import datetime as dt

from chatlens.plans import activity as A

SCHEMA = "id long, name string, note string, n double, at timestamp_ntz, day date"


def _sorted(df):
    return sorted(df.collect(), key=lambda r: r["id"])


def test_member_report_round_trip_equals_report(spark, small_dir):
    report = A.member_report(spark, small_dir)
    back = A.member_report_csv_roundtrip(spark, small_dir)
    # CSV reads make every column nullable; names and types must match.
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0

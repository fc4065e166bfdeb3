"""The lasting master table: merged at once, in steps, after a stop and twice over."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlens.operators import master
from chatlens.operators.master import MasterTable

COLUMNS = "local_id long, talker_id long, export_id long, msg_type int, sub_type int, is_sender int, str_time string, remark string, content string"


def rows_of(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    read = spark.read.parquet
    return read(f"{odd_dir}/chat_messages.parquet"), read(f"{odd_dir}/chat_exports.parquet")


def test_late_exports_lose_to_newer_ones(spark, tmp_path):
    # Made-up messages: export 1 is the newest, but arrives first.
    raw = spark.createDataFrame([(5, 1, e, 1, 0, 0, None, None, f"copy {e}") for e in (1, 2, 9)] + [(6, 1, 2, 1, 0, 0, "", "", None)], COLUMNS)
    exports = spark.createDataFrame([(1, "2024-03-01"), (2, "2024-01-01")], "export_id long, day string").select(
        "export_id", F.to_timestamp("day").alias("exported_at"))
    table = MasterTable(spark, str(tmp_path))
    assert table.apply(raw, exports.where("export_id = 1")) == 1 and table.apply(raw, exports) == 1
    assert {r["local_id"]: r["content"] for r in table.read().collect()} == {5: "copy 1", 6: None}

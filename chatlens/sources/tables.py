"""Parquet message tables as landed from chat exports.

Tables (one Parquet dataset each, under one base folder or URI):

* ``chat_messages``  -- one row per line of an export file.
* ``chat_exports``   -- one row per export file.
* ``talkers``        -- one row per conversation, with its mention list.
* ``member_renames`` -- rename map per conversation.
* ``stop_words``     -- stop-list lines with the list they belong to.
* ``segment_dict``   -- word frequencies for Chinese segmentation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("chat_messages", "chat_exports", "talkers", "member_renames",
               "stop_words", "segment_dict")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read messages registered in the session catalog (for example ``db.chats``).

    The table must have the ``chat_messages`` columns; filters and column
    pruning reach its storage as for a path.
    """
    return spark.table(name)


@dataclass
class ChatTables:
    """Lazy handles on the tables under one base folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

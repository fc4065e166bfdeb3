"""Proposals for the rename map: spellings of one sender name that differ only in form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without edge spaces, in lower case and composed Unicode form."""
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip().lower()))


def propose_renames(raw: DataFrame, renames: DataFrame) -> DataFrame:
    """``talker_id, old_name, new_name, message_count``: names to replace by their main spelling.

    The main spelling of a person is the one with most messages, then the
    shortest, then the first in binary order; where the rename map already
    replaces it, its new name is proposed.  Names that the map covers get no
    second entry.  Only distinct names reach the Python step.
    """
    counts = (raw.where(F.col("remark").isNotNull()).select("talker_id", "remark", "local_id").distinct()
              .groupBy("talker_id", F.col("remark").alias("old_name")).agg(F.count("local_id").alias("message_count")))
    names = counts.withColumn("_plain", plain_name("old_name")).where("_plain <> ''")
    main = names.groupBy("talker_id", "_plain").agg(
        F.min(F.struct(-F.col("message_count"), F.length("old_name"), "old_name"))["old_name"].alias("_main"))
    known = renames.groupBy("talker_id", "old_name").agg(F.min("new_name").alias("_known"))
    target = main.join(known.withColumnRenamed("old_name", "_main"), ["talker_id", "_main"], "left").select(
        "talker_id", "_plain", "_main", F.coalesce("_known", "_main").alias("new_name"))
    return (names.join(target, ["talker_id", "_plain"]).join(known, ["talker_id", "old_name"], "left_anti")
            .where((F.col("old_name") != F.col("_main")) & (F.col("old_name") != F.col("new_name")))
            .select("talker_id", "old_name", "new_name", "message_count"))

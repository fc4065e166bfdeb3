"""Filter pages by a list of canonical URLs, with a blocked Bloom filter before the exact join.

An entry of the list is a host and a path.  It covers the host and all its
subdomains, and all paths that start with its own.  A URL therefore has a few
possible entries: the endings of its host times the beginnings of its path.
Those of each different URL are looked up in a blocked Bloom filter of the list, a
fixed amount of memory on every executor.  Only possible hits go on to an exact
join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import read, saved, without

BITS_PER_ENTRY = 16
MAX_BLOCKS = 1 << 17  # of 64 bytes each; a longer list gives more false positives, never wrong results
WORDS = 8
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in lower case (A-Z only)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _bits(key: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and one bit in each of its words, for 64-bit hashes."""
    spread = key[:, None] * np.array([0x9E3779B97F4A7C15 + 2 * i * 0xD1B54A32D192ED03 & (1 << 64) - 1
                                      for i in range(WORDS)], "u8")
    return (key >> np.uint64(20)) % np.uint64(blocks), np.uint64(1) << (spread >> np.uint64(58))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """A blocked Bloom filter (blocks x 8 words) of the column ``entry``.

    Every task fills the blocks of its own entries; blocks are merged by bitwise
    or, so at most ``MAX_BLOCKS`` rows reach the driver.
    """
    blocks = min(MAX_BLOCKS, entries.count() * BITS_PER_ENTRY // (64 * WORDS) + 1)
    words = [f"w{i}" for i in range(WORDS)]

    def fill(batches):
        for batch in batches:
            block, bits = _bits(batch["key"].to_numpy().view("u8"), blocks)
            yield pd.DataFrame(bits.view("i8"), columns=words).assign(block=block.astype("i8"))

    filled = entries.select(F.xxhash64("entry").alias("key")).mapInPandas(
        fill, ", ".join(f"{w} long" for w in words) + ", block long")
    table = np.zeros((blocks, WORDS), "u8")
    for row in filled.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).collect():
        table[row["block"]] = np.array(row[1:], "i8").view("u8")
    return table


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page, by its ``url``.

    ``listed``: ``entry`` (host and path in one string) and ``verdict``.  The
    longest entry that covers a URL decides (of equally long ones, the last in code-point
    order); where none does, ``rule`` is null
    and the verdict is ``default``.  A repeated entry counts once, with the
    smallest verdict.  A null url, or one without ``://``, has an empty host and
    path, which no entry covers.  Columns of the added names are replaced.
    """
    rules = saved(listed.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict"))
                  .withColumn("size", F.length("entry") - F.instr("entry", "/") + 1), "url-list")
    # Paths of entries have few different lengths, each at most that of a URL.
    sizes = sorted(r[0] for r in rules.select("size").distinct().collect())
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(rules))

    @F.pandas_udf("boolean")
    def possible(keys: pd.Series) -> pd.Series:
        block, bits = _bits(keys.to_numpy().view("u8"), len(table.value))
        return pd.Series(((table.value[block] & bits) == bits).all(axis=1))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes])
                      if sizes else F.array().cast("array<string>"), lambda p: p.isNotNull())
    candidates = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    urls = without(pages, ["host", "path", "rule", "verdict"]).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    entries = urls.select("host", "path").distinct().select("host", "path", F.explode(candidates).alias("entry"))
    exact = (entries.where(possible(F.xxhash64("entry")))
             .join(rules, "entry").groupBy("host", "path")
             .agg(F.max(F.struct(F.length("entry"), "entry", "verdict")).alias("_best"))
             .select("host", "path", F.col("_best.entry").alias("rule"), F.col("_best.verdict").alias("verdict")))
    return (urls.join(exact, ["host", "path"], "left").select(*urls.columns, "rule", "verdict")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the URL list on every page."""
    listed = spark.createDataFrame(RULES, "entry string, verdict string")
    return filter_urls(read(spark, base_dir, "pages").select("page_id", "url"), listed).select(
        "page_id", "host", "path", "rule", "verdict")

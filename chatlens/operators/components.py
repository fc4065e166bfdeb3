"""Connected components of a graph given as an edge table, by alternating star operations.

Every round replaces a node's links by links to the smallest node it can see:
first among its larger neighbours (large star), then among its smaller ones
(small star).  The number of rounds grows with the logarithm of the longest
chain, and rounds go on until nothing changes, however many that takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``edges`` (columns ``a`` and ``b``).

    Node ids are of any one orderable type.  Returns ``node`` and ``component``
    for nodes with at least one link to another node; self-links and null ends
    are ignored.  Each round is saved under the checkpoint folder, so a lost
    executor costs one round at most, and no node's links are gathered in one
    task: minima are aggregated and joined back.
    """
    links = _saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct())
    mark = _mark(links)
    while True:
        links = _saved(_small_star(_large_star(links)))
        new = _mark(links)
        if new == mark:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        mark = new


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("u", "v").union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").union(least).distinct()


def _mark(links: DataFrame) -> tuple:
    """Count and hash sum of the links: equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _saved(links: DataFrame) -> DataFrame:
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)

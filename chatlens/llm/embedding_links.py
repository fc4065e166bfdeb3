"""Near-duplicate embeddings: exact links above a cosine threshold, by traversing cover trees in pairs.

On the unit sphere a cosine threshold is a distance.  For each label a cover tree
is laid over the vectors: levels of balls, each level with half the radius of the
one above.  The tree is fitted to a bounded sample, and every vector then
descends it, so that the radii hold for all.  Pairs of nodes are traversed from
the roots down.  A pair whose balls are too far apart is dropped; one whose balls
lie wholly within the threshold is linked without comparing anything; only the
leaf pairs in between are compared, in blocks of bounded size.

Every comparison returns counts and a spanning forest of its links, never the
links themselves, so a dense group of near copies costs no quadratic output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import read, saved, unit_draw
from chatlens.llm.vectors import matrix, usable
from chatlens.operators.components import connected_components

THRESHOLD = 0.93
SAMPLE_ROWS = 20_000
NODE_MIN = 20  # sampled vectors that a ball needs to become a node
BLOCK_ROWS = 4096
STRIP = 256
SLACK = 1e-7  # keeps rounding from deciding a bound


@dataclass
class Node:
    """A ball of the cover tree; a leaf holds the vectors that no child covers."""

    center: np.ndarray
    radius: float
    leaf: int
    children: list[Node] = field(default_factory=list)

    def leaves(self) -> list[int]:
        return [self.leaf, *(n for child in self.children for n in child.leaves())]


def build_tree(points: np.ndarray, numbers, smallest: float) -> Node:
    """Cover unit vectors with nested balls of halving radii, down to ``smallest`` or ``NODE_MIN`` points."""

    def split(rows: np.ndarray, node: Node) -> Node:
        half, rest = node.radius / 2, rows
        while node.radius > smallest and len(rest) >= NODE_MIN:
            near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= half
            if near.sum() >= NODE_MIN:
                node.children.append(split(rest[near], Node(points[rest[0]], half, next(numbers))))
                rest = rest[~near]
            else:  # too few for a ball of their own: they stay with this node
                rest = rest[1:]
        return node

    return split(np.arange(len(points)), Node(points[0], 2.0, next(numbers)))


def descend(node: Node, points: np.ndarray) -> np.ndarray:
    """The leaf of each point: down to the nearest child as long as its ball covers the point."""
    out = np.full(len(points), node.leaf)
    if node.children and len(points):
        gaps = np.stack([np.linalg.norm(points - c.center, axis=1) for c in node.children])
        best = gaps.argmin(axis=0)
        for k, child in enumerate(node.children):
            own = np.flatnonzero((best == k) & (gaps[k] <= child.radius))
            out[own] = descend(child, points[own])
    return out


def traverse(root: Node, reach: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Leaf pairs to compare, and leaf pairs that are linked throughout, each pair once."""
    compare, linked = set(), set()

    def visit(a: Node, b: Node, a_only: bool, b_only: bool) -> None:
        """``a_only``: of this node, only the vectors that no child covers."""
        apart = np.linalg.norm(a.center - b.center)
        if apart > a.radius + b.radius + reach + SLACK:
            return
        whole = apart + a.radius + b.radius <= reach - SLACK
        if whole or (a_only or not a.children) and (b_only or not b.children):
            left = [a.leaf] if a_only else a.leaves()
            right = [b.leaf] if b_only else b.leaves()
            (linked if whole else compare).update((min(x, y), max(x, y)) for x in left for y in right)
        elif b_only or not b.children or not a_only and a.children and a.radius >= b.radius:
            for part, only in [(a, True), *((c, False) for c in a.children)]:
                visit(part, b, only, b_only)
        else:
            for part, only in [(b, True), *((c, False) for c in b.children)]:
                visit(a, part, a_only, only)

    visit(root, root, False, False)
    return sorted(compare - linked), sorted(linked)


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of linked rows: every row ends with the smallest row of its class."""
    while True:
        open_links = roots[a] != roots[b]
        a, b = a[open_links], b[open_links]
        if not len(a):
            return roots
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Counts of links, and one link towards the class, for two blocks (or one with itself)."""
    points, ids, weight = matrix(group["vector"]), group["id"].to_numpy(), group["weight"].to_numpy("f8")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = np.flatnonzero(group["side"] <= 0), np.flatnonzero(group["side"] >= 0)
    same = (group["side"] == 0).to_numpy()
    counts, roots = np.zeros(len(group)), np.arange(len(group))
    for at in range(0, len(left), STRIP):
        rows = left[at:at + STRIP]
        near = points[rows] @ points[right].T >= threshold
        near &= rows[:, None] != right[None]
        counts[rows] += near @ weight[right]
        counts[right] += np.where(same[right], 0, weight[rows] @ near)
        i, j = np.nonzero(near)
        roots = _joined(roots, rows[i], right[j])
    found = counts > 0
    return pd.DataFrame({"id": ids[found], "n": counts[found].astype("i8"), "root": ids[roots[found]]})


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``vec_id``, ``embedding``, ``label``.

    Vectors of one label are linked when their cosine, in double precision, is
    at least ``threshold`` (above 0).  Equal vectors are compared once, as one
    row with a weight.  Vectors with a null label, and null, zero or non-finite
    ones, link with nothing.  Vectors of different lengths are never linked.
    Repeated ids count as so many vectors and share the links and the component
    of the smallest vector under that id.  Returns one row per input row.
    """
    spark, reach = vectors.sparkSession, float(np.sqrt(2 - 2 * threshold))
    rows = saved(vectors.select("vec_id", "label", "embedding").withColumn(
        "class", F.when(F.col("label").isNotNull() & usable(F.col("embedding")),
                        F.xxhash64("label", "embedding"))), "vectors")
    classes = saved(rows.where("class is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("class").alias("class")), "vector-classes")
    kind = F.struct(F.col("label"), F.size("embedding").alias("size"))

    share = min(1.0, SAMPLE_ROWS / max(1, classes.count()))
    sample = classes.where(unit_draw(F.col("class"), seed=3) <= share).select(kind.alias("kind"), "embedding").toPandas()
    numbers = iter(range(1 << 40))
    trees: dict[tuple, Node] = {}
    compare, linked = [], []
    for key, own in sample.groupby(sample["kind"].map(tuple))["embedding"]:
        points = matrix(own)
        trees[key] = build_tree(points / np.linalg.norm(points, axis=1, keepdims=True), numbers, reach / 4)
        pairs = traverse(trees[key], reach)
        compare, linked = compare + pairs[0], linked + pairs[1]
    shared = spark.sparkContext.broadcast(trees)

    def place(batches):
        """Leaf of each vector; kinds that the sample missed get a leaf of their own, below zero."""
        for batch in batches:
            leaf = np.zeros(len(batch), "i8")
            for (label, size), own in batch.groupby([batch["label"], batch["embedding"].map(len)]).indices.items():
                points = matrix(batch["embedding"].iloc[own])
                tree = shared.value.get((label, size))
                leaf[own] = (descend(tree, points / np.linalg.norm(points, axis=1, keepdims=True)) if tree
                             else -1 - (hash((int(label), size)) & (1 << 40) - 1))
            yield pd.DataFrame({"id": batch["id"], "weight": batch["weight"], "class": batch["class"],
                                "vector": batch["embedding"], "leaf": leaf})

    placed = saved(classes.select("id", "weight", "class", "label", "embedding").mapInPandas(
        place, "id long, weight long, class long, vector array<double>, leaf long"), "leaves")

    # Leaves of more than BLOCK_ROWS vectors are cut into blocks.
    leaves = saved(placed.groupBy("leaf").agg(F.count("*").alias("n"), F.sum("weight").alias("leaf_weight"),
                                              F.min("id").alias("first_id")), "leaf-sizes")
    blocks = leaves.select("leaf", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / BLOCK_ROWS).cast("int"))).alias("block"))
    pairs = spark.createDataFrame(compare, "a long, b long").union(
        leaves.where("leaf < 0").select(F.col("leaf").alias("a"), F.col("leaf").alias("b")))
    tasks = (pairs.join(blocks.toDF("a", "a_block"), "a").join(blocks.toDF("b", "b_block"), "b")
             .where("a <> b or a_block <= b_block").withColumn("task", F.xxhash64("a", "a_block", "b", "b_block")))
    alone = (F.col("a") == F.col("b")) & (F.col("a_block") == F.col("b_block"))
    sides = tasks.select("task", F.explode(F.when(alone, F.array(F.struct(
        F.col("a").alias("leaf"), F.col("a_block").alias("block"), F.lit(0).alias("side")))).otherwise(F.array(
            F.struct(F.col("a").alias("leaf"), F.col("a_block").alias("block"), F.lit(-1).alias("side")),
            F.struct(F.col("b").alias("leaf"), F.col("b_block").alias("block"), F.lit(1).alias("side"))))).alias("s"))
    blocked = placed.join(leaves.select("leaf", "n"), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("class", F.lit(1)), F.floor(F.col("n") / BLOCK_ROWS) + 1).cast("int"))
    found = saved(blocked.join(sides.select("task", "s.*"), ["leaf", "block"])
                  .select("task", "side", "id", "weight", "vector").groupBy("task")
                  .applyInPandas(lambda group: _compare(group, threshold), "id long, n long, root long"), "links-found")

    # Leaf pairs that are linked throughout: count the partners' weights, link to the partner's first vector.
    whole = spark.createDataFrame(linked, "a long, b long")
    whole = whole.union(whole.where("a <> b").select("b", "a")).join(
        leaves.select(F.col("leaf").alias("b"), "leaf_weight", "first_id"), "b")
    inside = placed.select("id", "weight", F.col("leaf").alias("a")).join(whole, "a").select(
        "id", (F.col("leaf_weight") - F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias("n"),
        F.col("first_id").alias("root"))
    links = saved(found.union(inside), "vector-links")

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    result = (classes.select("id", "weight", "class").join(counts, "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("class", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(saved(result, "vector-results"), "class", "left")
            .select("vec_id", "label", "embedding", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding."""
    return link_embeddings(read(spark, base_dir, "embeddings")).select("vec_id", "n_links", "component_id", "kept")

"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Rows are the leaves.  Within a source they are ordered by id, and every three
neighbours are hashed into a parent until one node, the source's root, remains.
The sources' roots are hashed up to the root of the dataset in the same way.

Method: time-forward processing.  Nodes are labelled so that parents come after
their children.  A sweep in label order takes each node's child digests from a
priority queue and puts the node's own digest there for its parent.  A sweep in
reverse order hands every node the way from its parent up to the root, so that
leaves end up with their proofs.  Blocks of ``BLOCK`` neighbouring nodes are
swept in one task each; between blocks, Spark's shuffle by block is the queue.
A block rises eight levels, so three rounds serve a source of 280 billion rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import read, saved

FAN = 3
BLOCK_LEVELS = 8
BLOCK = FAN ** BLOCK_LEVELS
PATH = "array<struct<left:string,right:string>>"
ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is '-'."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def placed(nodes: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``tree`` (a number per group, in the groups' order), ``pos`` (from 0) and ``size``.

    Rows are sorted over all tasks and numbered within each; one row per task
    and group then tells how many rows of the group lie in earlier tasks.
    """
    keys = [*group, *order]
    ordered = saved(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("_row", 33).alias("_task")
    whole = Window.partitionBy(*group)
    parts = ordered.groupBy(task, *group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_task", "_first", *[F.col(c).alias(f"_{c}") for c in group],
                         F.coalesce(before, F.lit(0)).alias("_before"),
                         F.sum("_n").over(whole).alias("size"), F.min("_first").over(whole).alias("tree"))
    same = F.shiftright("_row", 33) == F.col("_task")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ordered.join(parts, same).select(
        *nodes.columns, "tree", "size", (F.col("_row") - F.col("_first") + F.col("_before")).alias("pos"))


class Block:
    """Neighbouring nodes of one tree and the nodes above them, up to one node or ``BLOCK_LEVELS`` levels."""

    def __init__(self, digests: Sequence[str], size: int):
        # Labels run through the levels from below, so that a parent's label is larger than its children's.
        self.starts, width = [0], len(digests)
        while (width > 1 or size > BLOCK) and len(self.starts) <= BLOCK_LEVELS:
            self.starts.append(self.starts[-1] + width)
            width = -(-width // FAN)
        self.digests = list(digests)
        queue: list[tuple] = []  # (label of the parent, label of the child, level of the parent, digest)
        for label in range(len(digests)):
            self._send(queue, label, 0)
        while queue:
            label, _, level, _ = queue[0]
            children = []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[3])
            self.digests.append(_digest(children))
            self._send(queue, label, level)

    def _send(self, queue: list[tuple], label: int, level: int) -> None:
        """Put a node's digest into the queue for its parent; the top node has none."""
        if level + 1 < len(self.starts):
            parent = self.starts[level + 1] + (label - self.starts[level]) // FAN
            heapq.heappush(queue, (parent, label, level + 1, self.digests[label]))

    def paths(self, above: list[tuple]) -> list[list[tuple]]:
        """The way of every lowest node to the root, given that of the block's top node."""
        queue = [(-(len(self.digests) - 1), len(self.starts) - 1, above)]  # (-label, level, way)
        lowest = []
        while queue:
            label, level, way = heapq.heappop(queue)
            if level == 0:
                lowest.append(way)
                continue
            first = self.starts[level - 1] + (-label - self.starts[level]) * FAN
            run = self.digests[first:min(first + FAN, self.starts[level])]
            for i in range(len(run)):
                siblings = ("".join(run[:i]), "".join(run[i + 1:]))
                heapq.heappush(queue, (-(first + i), level - 1, [siblings, *way]))
        return lowest[::-1]


def _digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _block_of(nodes: pa.Table) -> tuple[pa.Table, Block]:
    ordered = nodes.sort_by("pos")
    return ordered, Block(ordered["digest"].to_pylist(), ordered["size"][0].as_py())


def _rise(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as the nodes of the next layer."""
    def top(nodes: pa.Table) -> pa.Table:
        first, block = _block_of(nodes)
        tree, pos, size = (first[c][0].as_py() for c in ("tree", "pos", "size"))
        return pa.table({"tree": [tree], "pos": [pos // BLOCK], "size": [-(-size // BLOCK)],
                         "digest": [block.digests[-1]]})

    return (nodes.select("tree", "pos", "size", "digest").groupBy("tree", F.expr(f"pos div {BLOCK}"))
            .applyInArrow(top, "tree long, pos long, size long, digest string"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the layers above: tops of blocks, tops of blocks of these, until each tree has one."""
    layers = [nodes]
    while layers[-1].where("size > 1").take(1):
        layers.append(saved(_rise(layers[-1]), "manifest-layer"))
    return layers


def _descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``path`` to the lowest layer, given ``tree`` and ``path`` of the trees' top nodes."""
    def ways(nodes: pa.Table, top: pa.Table) -> pa.Table:
        ordered, block = _block_of(nodes)
        above = [(step["left"], step["right"]) for step in top["path"][0].as_py()]
        return ordered.append_column("path", pa.array(block.paths(above), ARROW_PATH))

    paths = layers[-1].join(tops.select("tree", "path"), "tree")
    for layer in reversed(layers[:-1]):
        schema = f"{layer.schema.simpleString()[7:-1]},path:{PATH}"
        above = saved(paths.select("tree", "pos", "path"), "manifest-paths")
        paths = (layer.groupBy("tree", F.expr(f"pos div {BLOCK}"))
                 .cogroup(above.groupBy("tree", "pos")).applyInArrow(ways, schema))
    return paths


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Prove every leaf: ``subroot`` of its source, ``root`` of the dataset and ``path`` to it.

    ``leaves`` has ``source``, ``doc_id``, ``digest`` and ``claimed``, a digest to
    be checked along the path; other columns are ignored.  ``path`` holds, level
    by level from the leaf up, the digests left and right of the node on the
    way, each side joined into one string, so ``folded`` leads from a leaf to
    the root.  Leaves without a source are a source of their own, which comes
    first; leaves without an id come first in their source.  Repeated rows are
    leaves side by side.  No leaves give no rows.
    """
    rows = placed(leaves.select("source", "doc_id", "digest", "claimed"), ["source"], ["doc_id", "digest", "claimed"])
    layers = _climb(saved(rows.drop("source"), "manifest-leaves"))
    subroots = layers[-1].select(F.col("tree").alias("source_tree"), F.col("digest"))
    top_layers = _climb(saved(placed(subroots, [], ["source_tree"]), "manifest-sources"))
    top = top_layers[-1].select("tree", "digest").take(1)
    no_path = top_layers[-1].select("tree", F.expr(f"cast(array() as {PATH})").alias("path"))
    sources = saved(_descend(top_layers, no_path).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-subroots")
    return (_descend(layers, sources).join(sources.drop("path"), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "claimed", "subroot",
                    F.lit(top[0]["digest"] if top else None).cast("string").alias("root"), "path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]).cast("binary"), 256))


def proven_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A proof for every document, tried on its text without line feeds for every second id.

    Ids are split by their CRC-32.  A changed document must fail: ``folded_root``
    is where its digest leads, ``verified`` whether that is the dataset's root.
    """
    docs = read(spark, base_dir, "documents")
    columns = {c: F.col(c) for c in LEAF_COLUMNS}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("source", "doc_id", leaf_digest(*columns.values()).alias("digest"),
                         leaf_digest(*(columns | {"text": text}).values()).alias("claimed"))
    proven = build_manifest(saved(leaves, "leaf-digests"))
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return (proven.withColumn("folded_root", folded(F.col("claimed"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))

"""Ranked lexical search: the documents of a corpus that answer each of a set of items best.

Method: bag deduplication.  Only the terms of the items matter for a score, so
every document shrinks to its counts of those terms and one number ``m`` that
stands for its length.  Documents that agree in all of this form a class, found
by a hash and confirmed by comparing the counts.  Each class is scored once, and
the best classes are expanded into their members by ascending id.  As at most k
members of a class can be among an item's k best, a class keeps its k smallest
ids, and no class gathers its members in one task.

Scores are whole numbers, so they do not depend on the order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import in_small_batches, read, saved
from chatlens.llm.pieces import ragged

TOP_K = 10
# Items are searched in blocks of about this many characters, which bounds what every task holds of them.
BLOCK_CHARS = 8_000_000
# Scores held at a time in one task, classes by items.
SCORES_AT_ONCE = 2_000_000
# Bytes of UTF-8 text that are no ASCII letter or digit part terms; capital ASCII letters become small.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and all other characters above ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list]:
    """The different rows of ``items`` (``item_id``, ``text``), block by block."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n`` and, for those in ``terms``, their numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                known = [i for i in map(shared.value.get, words) if i is not None]
                rows.append((len(words), *np.unique(np.array(known, "i4"), return_counts=True)))
            n, numbers, counts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, schema.field(1).type), pa.array(numbers, schema.field(2).type),
                                   pa.array(counts, schema.field(3).type)], schema)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def bag_classes(counted: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """One row per different (``m``, ``terms``, ``counts``), with the ``k`` smallest ids as ``members``."""
    length = F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_terms, 1)}L")
    bags = counted.where("doc_id is not null and size(terms) > 0").select("doc_id", length.alias("m"), "terms", "counts")
    # The hash leads, so the counts themselves are compared only where it agrees.
    key = ["hash", "m", "terms", "counts"]
    bags = bags.withColumn("hash", F.xxhash64("m", "terms", "counts"))
    first = bags.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))).where(F.col("rank") <= k)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).drop("hash")


class ItemWeights:
    """The weights of a block's items: for every term, the items that hold it and what it counts there."""

    def __init__(self, items: Sequence[Sequence[int]], weights: np.ndarray):
        holds = np.array([(term, item) for item, own in enumerate(items) for term in own], "i8").reshape(-1, 2)
        pairs, times = np.unique(holds, axis=0, return_counts=True)
        self.size = len(items)
        self.item, self.weight = pairs[:, 1], weights[pairs[:, 0]] * times
        self.start = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))

    def scores(self, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores of some classes (rows) for all items (columns)."""
        row = np.repeat(np.arange(len(m)), sizes)
        part = 1_000_000_000 * counts // (1000 * counts + 8 * m[row])
        n = self.start[terms + 1] - self.start[terms]
        at = ragged(self.start[terms], n)
        cell = np.repeat(row * self.size, n) + self.item[at]
        gain = np.repeat(part, n) * self.weight[at]
        # Sums of doubles are exact below 2^53, so high and low halves are summed apart.
        high, low = (np.bincount(cell, half, len(m) * self.size).astype("i8") for half in (gain >> 24, gain & 0xFFFFFF))
        return ((high << 24) + low).reshape(len(m), self.size)


def best_classes(classes: DataFrame, weights: ItemWeights, k: int) -> DataFrame:
    """Every task's ``k`` best classes of each item: ``item`` (its number), ``score`` and ``members``."""
    shared = classes.sparkSession.sparkContext.broadcast(weights)
    names = ["item", "score", "members"]

    def cut(item: np.ndarray, score: np.ndarray, members: pa.Array) -> tuple:
        first = members.flatten().to_numpy()[members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()]
        order = np.lexsort((first, -score, item))
        starts = np.searchsorted(item[order], item[order])
        order = order[np.arange(len(order)) - starts < k]
        return item[order], score[order], members.take(pa.array(order))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        best = (np.zeros(0, "i8"), np.zeros(0, "i8"), pa.array([], pa.list_(pa.int64())))
        least = np.ones(own.size, "i8")  # the score that an item's classes must reach
        step = max(1, SCORES_AT_ONCE // max(own.size, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                m, terms, counts, members = batch.slice(start, step).columns
                scores = own.scores(m.to_numpy(), terms.value_lengths().to_numpy().astype("i8"),
                                    terms.flatten().to_numpy().astype("i8"), counts.flatten().to_numpy().astype("i8"))
                if len(scores) > k:
                    needed = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                else:
                    needed = least
                row, item = np.nonzero(scores >= needed)
                best = cut(np.r_[best[0], item], np.r_[best[1], scores[row, item]],
                           pa.concat_arrays([best[2], members.take(pa.array(row)).cast(best[2].type)]))
                full = np.bincount(best[0], minlength=own.size) == k
                last = np.searchsorted(best[0], np.arange(own.size), side="right") - 1
                least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), best[2]], names)

    return classes.mapInArrow(search, "item long, score long, members array<long>")


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Only scores above 0 count, and equal
    scores rank by ascending id.  Documents without an id count in the
    statistics but are no answers; repeated documents are answers of their own.
    Repeated items are searched once; different texts under one id are items of
    their own, each ranked from 1.  Null texts have no terms.  An empty table on
    either side gives no rows.
    """
    spark = docs.sparkSession
    found = None
    for block in item_blocks(items):
        texts = [terms_of((item["text"] or "").encode()) for item in block]
        numbers = {term: i for i, term in enumerate(sorted({term for text in texts for term in text}))}
        counted = saved(term_counts(docs, numbers), "term-counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(len(numbers), "i8")
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[row["term"]] = row["count"]
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()]
        scored = best_classes(bag_classes(counted, n_docs, n_terms, k),
                              ItemWeights([[numbers[term] for term in text] for text in texts], np.array(weights, "i8")), k)
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], "item long, item_id long")
        by_item = Window.partitionBy("item")
        top = scored.withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), F.col("members")[0])))
        each = top.where(F.col("rank") <= k).select("item", "score", F.explode("members").alias("doc_id"))
        ranked = each.withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), "doc_id")))
        answers = (ranked.where(F.col("rank") <= k).join(names, "item")
                   .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
        found = answers if found is None else found.unionByName(answers)
    return found


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to see which items leaked into the corpus."""
    return search_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))

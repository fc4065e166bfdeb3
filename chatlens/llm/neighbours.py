"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates lose as little as
possible (iterative quantisation, fitted on a bounded sample), which gives a
64-bit code each.  Every block of codes is indexed eight times, by each of its
bytes.  If two codes differ in at most R bits, then by the pigeonhole principle one of
their bytes differs in at most R // 8 bits, so looking up all such bytes retrieves every
code within R.  What is retrieved is ranked by the exact distance of the original
vectors.  R itself is learned from the sample, for a recall above the one asked for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import read, saved, unit_draw
from chatlens.llm.vectors import matrix, usable

NEIGHBOURS = 10
QUERY_EVERY = 100
BITS = 64
RECALL = 0.97  # on the sample, where neighbours are farther away than in the full table
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 300
# Queries go to the executors in blocks of at most this many rows.
QUERY_BLOCK = 20_000
INDEX_ROWS = 20_000
RESULT = "query_id long, vec_id long, score double"


class CodeModel:
    """A centre and a rotation that turn vectors into 64-bit codes, and the search radius."""

    def __init__(self, sample: np.ndarray, k: int, rounds: int = 30) -> None:
        rng = np.random.default_rng(1)
        self.center = sample.mean(axis=0)
        centered = sample - self.center
        # Principal directions, repeated in turn where the vectors have fewer than 64 of them.
        axes = np.linalg.eigh(centered.T @ centered)[1][:, ::-1]
        projected = centered @ axes[:, np.arange(BITS) % axes.shape[1]]
        turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        self.rotation = axes[:, np.arange(BITS) % axes.shape[1]] @ turn
        self.radius = self._learn_radius(sample, k)

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Codes as rows of eight bytes."""
        return np.packbits((points - self.center) @ self.rotation > 0, axis=1)

    def _learn_radius(self, sample: np.ndarray, k: int) -> int:
        codes, needed = self.codes(sample), []
        for row in range(min(SAMPLE_QUERIES, len(sample))):
            gaps = ((sample - sample[row]) ** 2).sum(axis=1)
            gaps[row] = np.inf
            near = np.argsort(gaps)[:min(k, len(sample) - 1)]
            needed.append(np.bitwise_count(codes[near] ^ codes[row]).sum(axis=1))
        needed = np.concatenate([*needed, [0]])
        return int(np.quantile(needed, RECALL, method="higher"))


class CodeIndex:
    """One inverted index of a block of codes for each of the eight bytes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        every = np.arange(256, dtype="u1")
        for j, (order, starts) in enumerate(zip(self.order, self.starts, strict=True)):
            # The first radius % 8 + 1 bytes may differ in radius // 8 bits, the others in one less.
            allowed = radius // 8 - (j > radius % 8)
            for value in np.flatnonzero(np.bitwise_count(every ^ code[j]) <= allowed):
                found[order[starts[value]:starts[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def _search(vectors: DataFrame, queries: pd.DataFrame, model: CodeModel, radius: int, k: int) -> DataFrame:
    """The ``k`` nearest of each query within ``radius`` bits, per task; one pass over all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (queries["vec_id"].to_numpy(), matrix(queries["embedding"]), model))

    def search(batches):
        query_ids, points, own = shared.value
        query_codes = own.codes(points)
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def scan(frames: list[pd.DataFrame]) -> None:
            ids = np.concatenate([f["vec_id"].to_numpy() for f in frames])
            block = np.concatenate([matrix(f["embedding"]) for f in frames])
            index = CodeIndex(own.codes(block))
            for q, (query_id, point, code) in enumerate(zip(query_ids, points, query_codes, strict=True)):
                rows = index.within(code, radius)
                rows = rows[ids[rows] != query_id]
                gaps, found = np.sqrt(((block[rows] - point) ** 2).sum(axis=1)), ids[rows]
                if q in best:
                    gaps, found = np.append(best[q][0], gaps), np.append(best[q][1], found)
                if len(gaps) > k:
                    close = np.flatnonzero(gaps <= np.partition(gaps, k - 1)[k - 1])
                    gaps, found = gaps[close], found[close]
                order = np.lexsort((found, gaps))[:k]
                best[q] = gaps[order], found[order]

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= INDEX_ROWS:
                scan(waiting)
                waiting = []
        if waiting:
            scan(waiting)
        for q, (gaps, found) in best.items():
            yield pd.DataFrame({"query_id": np.full(len(gaps), query_ids[q]), "vec_id": found, "score": gaps})

    return vectors.select("vec_id", "embedding").mapInPandas(search, RESULT)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames hold ``vec_id`` and ``embedding``.  The score is the Euclidean
    distance of the original vectors; ties go to the smaller id.  A query's own
    id is no candidate.  Null, zero and non-finite vectors take no part, nor do
    those whose length is not the most frequent one.  Repeated query ids are
    searched once, repeated candidates count once.  Every vector is indexed; a
    query that finds fewer than ``k`` within the radius is searched again among
    all vectors.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = saved(good.where(F.size("embedding") == sizes["n"]).dropDuplicates(["vec_id"]), "vectors")
    share = SAMPLE_ROWS / max(1, sizes["count"])
    sample = matrix(good.where(unit_draw(F.col("vec_id"), seed=7) <= share).select("embedding").toPandas()["embedding"])
    model = CodeModel(sample, k)

    asked = saved(queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                  .where(F.size("embedding") == sizes["n"]).select("vec_id", "embedding").dropDuplicates(["vec_id"]),
                  "queries")
    blocks = asked.count() // QUERY_BLOCK + 1
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def searched(open_queries: DataFrame, radius: int) -> list[DataFrame]:
        """One pass over the index for each block of queries."""
        found = []
        for b in range(blocks):
            own = open_queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas()
            if len(own):
                ranked = _search(good, own, model, radius, k).withColumn("rank", F.row_number().over(best))
                found.append(saved(ranked.where(F.col("rank") <= k), "neighbours"))
        return found

    none = vectors.sparkSession.createDataFrame([], RESULT + ", rank int")
    near = none
    for part in searched(asked, model.radius):
        near = near.union(part)
    complete = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = none
    for part in searched(asked.join(complete, "vec_id", "left_anti"), BITS):
        rest = rest.union(part)
    return (near.join(complete.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(rest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))

"""Near-duplicate documents by SimHash fingerprints, found around the codewords of a covering code.

A fingerprint has 64 bits.  Two blocks of 23 bits are each covered by the
perfect binary Golay code: every block value lies within 3 bits of exactly one
codeword.  The pair of codewords nearest to a fingerprint is its home anchor.
If two fingerprints differ in at most t bits, the second lies within 3 + t bits
of the first one's home, so every fingerprint visits all anchors that close and
is compared only with the fingerprints at home there.  With t = 2 that is about
60 visits among 16.7 million anchors, and no pair is missed.

Equal fingerprints are one node before any comparison.  Where very many
different fingerprints share a home (one text copied with countless small
edits), every point of the cube serves as an anchor for them instead: two
fingerprints within 2r bits meet at a point within r bits of both, and all that
meet at a point are linked in a star, so the work stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import in_small_batches, read, saved
from chatlens.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 23
GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, written from x^0 up
COVERING_RADIUS = 3
# Homes with more different fingerprints than this are compared point by point instead.
CROWDED_HOME = 500


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is 1 if set in over half of the shingle hashes."""
    import xxhash

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) \
        if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, "i8")
    for part in range(0, len(hashes), 65_536):
        octets = hashes[part:part + 65_536].view("u1").reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, row_key: Column | None = None) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fp`` of each whole text; null texts count as empty.

    ``row_key``, a string that tells rows apart, is passed on as a column of that name.
    """
    schema = "doc_id long, fp long" + (", row_key string" if row_key is not None else "")
    kept = [row_key.alias("row_key")] if row_key is not None else []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view("i8")), *batch.columns[2:]],
                                             ["doc_id", "fp", *batch.schema.names[2:]])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(scan, schema)


@lru_cache(maxsize=1)
def _syndromes() -> np.ndarray:
    """The remainder of every 23-bit value by the Golay generator polynomial."""
    values = np.arange(1 << BLOCK, dtype="u4")
    for bit in range(BLOCK - 1, 10, -1):
        values = np.where(values >> bit & 1, values ^ (GOLAY_GENERATOR << bit - 11), values)
    return values.astype("u2")


@lru_cache(maxsize=4)
def _nearby(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns that lead to codewords within reach, and their weights.

    Padded with weight 99.  A block value xor a pattern of its syndrome is a codeword.
    """
    syndrome = _syndromes()
    found: list[list[tuple[int, int]]] = [[] for _ in range(2048)]
    for weight in range(COVERING_RADIUS + max_bits + 1):
        for bits in combinations(range(BLOCK), weight):
            pattern = sum(1 << b for b in bits)
            found[syndrome[pattern]].append((pattern, weight))
    width = max(map(len, found))
    table = np.array([f + [(0, 99)] * (width - len(f)) for f in found])
    return table[..., 0].astype("i8"), table[..., 1]


def anchor_visits(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All anchors within covering radius plus ``max_bits`` of each ``fp``: ``anchor``, ``fp``, ``home``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        syndrome, (patterns, weights) = _syndromes(), _nearby(max_bits)
        mask = (1 << BLOCK) - 1
        for batch in batches:
            for part in range(0, batch.num_rows, 2000):
                fp = batch.column(0)[part:part + 2000].to_numpy(zero_copy_only=False)
                low, high = fp & mask, fp >> BLOCK & mask
                near_low, near_high = syndrome[low], syndrome[high]
                # Bits beyond the covering radius may not exceed max_bits over both blocks together.
                over_low = np.maximum(weights[near_low] - COVERING_RADIUS, 0)
                over_high = np.maximum(weights[near_high] - COVERING_RADIUS, 0)
                row, i, j = np.nonzero(over_low[:, :, None] + over_high[:, None, :] <= max_bits)
                anchor = (low[row] ^ patterns[near_low[row], i]) | (high[row] ^ patterns[near_high[row], j]) << BLOCK
                home = (over_low[row, i] + over_high[row, j]) == 0
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(fp[row]), pa.array(home)],
                                                 ["anchor", "fp", "home"])

    return fps.select("fp").mapInArrow(visit, "anchor long, fp long, home boolean")


def _ball(fp, radius: int):
    """Array of all 64-bit points within ``radius`` bits of a fingerprint."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    signed = np.array(masks, "u8").view("i8").tolist()
    return F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseXOR(fp))


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED_HOME) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints at most ``max_bits`` apart.

    ``fps`` is a saved table of distinct ``fp``.  Each pair within reach is
    linked, but for those around crowded homes: they are linked through the
    smallest fingerprint among all that come within half of ``max_bits`` of one
    point, which is itself within ``max_bits`` of them.  Odd distances have no
    such middle point, so there every home is compared pair by pair.
    """
    visits = saved(anchor_visits(fps, max_bits), "anchor-visits")
    homes = visits.where("home").select("anchor", F.col("fp").alias("a"))

    def compared(visitors: DataFrame) -> DataFrame:
        apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        return (visitors.select("anchor", F.col("fp").alias("b")).join(homes, "anchor")
                .where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b"))

    full = saved(homes.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "crowded-homes")
    if max_bits % 2 or full.isEmpty():
        return compared(visits)
    crowd = visits.join(full, "anchor", "left_semi").select("fp").distinct()
    points = saved(crowd.select("fp", F.explode(_ball(F.col("fp"), max_bits // 2)).alias("point")), "points")
    star = points.groupBy("point").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    return compared(visits.join(full, "anchor", "left_anti")).union(
        points.join(star, "point").where("a <> fp").select("a", F.col("fp").alias("b")))


def _with_components(classes: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, the smallest ``fp`` reachable over links, to a saved table of distinct ``fp``."""
    groups = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    return classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))


def first_rows(docs: DataFrame, row_key: Column, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The ``row_key`` of one row of each near-duplicate group: the smallest doc_id, then the smallest key.

    Rows without an id come last.  Ids may be null or repeated; groups are told
    apart by their fingerprints.  Minima are aggregated, so no group meets in one task.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = saved(fingerprints(docs, words, row_key).groupBy("fp").agg(F.min(rank).alias("first")),
                    "fingerprint-classes")
    return _with_components(classes, max_bits).groupBy("component").agg(F.min("first").alias("first")).select(
        "first.row_key")


def near_duplicate_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest doc_id reachable over near-duplicate links.

    One output row per input row; repeated rows and equal texts share a
    component.  Documents without words have fingerprint zero and are linked
    like any other.  A null doc_id stays null and never names a component unless
    all its members are null.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    classes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    reached = _with_components(classes, max_bits)
    least = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(saved(reached.join(least, "component").select("fp", "component_id"), "components"), "fp")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

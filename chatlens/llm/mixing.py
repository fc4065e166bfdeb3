"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight.  Within a source,
long documents are taken rather more often than short ones, as they hold more
connected text: a document's expected number of copies grows with the eighth root
of its length, up to ``max_copies``, and is scaled so that the source expects its
target.  The whole part of that number is certain; the rest is the document's
inclusion probability for one more copy.  For that copy the documents of a source
are ranked by their random odds divided by their inclusion odds (Pareto order
sampling) and taken in this order, each if it still fits into the words wanted.

No source is sorted for this: sums over bins of ranks tell how far its documents
fit, and finer bins find the first one that does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import WORD_PATTERN, read, saved, unit_draw, without

MAX_COPIES = 3.0
SEED = 17
# Copies grow with this root of a document's length.
LENGTH_ROOT = 8
# Ranks are whole numbers of this many bits, searched BIN_BITS at a time.
RANK_BITS = 42
BIN_BITS = 14
ADDED = ["size", "source_size", "target", "copies"]


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the distinct ``source`` values, in code-point order with null last, repeating weights.

    Sorted and numbered over many tasks, so the number of sources is not bounded.
    """
    spark = sources.sparkSession
    ordered = sources.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], weights[x[1] % len(weights)]))
    return spark.createDataFrame(numbered, "source string, weight double")


def source_targets(sizes: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Share the words of all sources out by weight, none above ``max_copies`` times its size.

    ``sizes``: source, weight, source_size.  The excess over a source's cap is
    shared again by weight among the others until none is above its cap; each
    round is one aggregation that brings back two sums.  Sources without words
    get a target of 0.
    """
    cap = F.col("source_size") * F.lit(max_copies)
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    share, n_capped = 0.0, -1  # words per unit of weight, which only grows
    while True:
        capped = F.col("weight") * F.lit(share) >= cap
        full, weight, n = sizes.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))),
                                    F.count(F.when(capped, True))).first()
        if n == n_capped or not weight:
            break
        share, n_capped = (total - (full or 0.0)) / weight, n
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(share), cap))


def _rank(pi: Column, draw: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to whole numbers below 2^RANK_BITS in the same order."""
    odds = draw * (1 - pi)
    return F.floor(odds / (odds + pi * (1 - draw)) * F.lit(float(2 ** RANK_BITS)))


def _length_class(size: Column) -> Column:
    """Documents of a class differ in length by less than a factor of two."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def expected_copies(lengths: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``times``, the copies expected of each document of a length class, so that its source expects its target.

    ``lengths``: source, target, class and the ``words`` of the class.  Classes are
    filled up from the longest: those that would go above ``max_copies`` stay there,
    and the others share what is left.
    """
    lean = F.pow(F.lit(2.0), F.col("class") / LENGTH_ROOT)
    source = Window.partitionBy("source")
    longer = source.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    shorter = source.orderBy(F.desc("class")).rowsBetween(0, Window.unboundedFollowing)
    # How often a class is taken per unit of ``lean`` if all longer ones are full.
    share = ((F.col("target") - F.lit(max_copies) * F.coalesce(F.sum("words").over(longer), F.lit(0)))
             / F.sum(F.col("words") * lean).over(shorter))
    shared = lengths.withColumn("_share", share).withColumn("_fits", F.col("_share") * lean <= max_copies)
    # The first class that fits sets the share of all shorter ones.
    first = F.max(F.when(F.col("_fits"), F.struct("class", "_share"))).over(source)
    times = F.when(F.col("class") <= first["class"], first["_share"] * lean).otherwise(F.lit(max_copies))
    return shared.withColumn("times", F.greatest(times, F.lit(0.0))).drop("_share", "_fits")


def _first_too_many(ranks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the rank ``stop`` of the first document that does not fit, and the ``gap`` left before it.

    ``ranks``: source, size and rank.  ``wanted``: source and the words ``gap``
    wanted of it.  Sources whose documents all fit have no row.
    """
    state = wanted.select(F.col("source").alias("_s"), F.col("gap").alias("_gap"), F.lit(0).cast("long").alias("_at"))
    for level in range(RANK_BITS // BIN_BITS - 1, -1, -1):
        inside = ranks.join(state, F.col("source").eqNullSafe(F.col("_s"))).where(
            F.shiftright("rank", (level + 1) * BIN_BITS) == F.col("_at"))
        bins = inside.groupBy("_s", "_gap", F.shiftright("rank", level * BIN_BITS).alias("_bin")).agg(
            F.sum("size").alias("_n")).withColumn("_sum", F.sum("_n").over(Window.partitionBy("_s").orderBy("_bin")))
        left = (F.col("_gap") - F.col("_sum") + F.col("_n")).alias("_gap")
        full = bins.where(F.col("_sum") > F.col("_gap")).groupBy("_s").agg(F.min(F.struct("_bin", left)).alias("_f"))
        state = saved(full.select("_s", "_f._gap", F.col("_f._bin").alias("_at")), "source-bins")
    return state.select(F.col("_s").alias("source"), F.col("_at").alias("stop"), F.col("_gap").alias("gap"))


def _fill_gap(gap: Column, documents: Column) -> Column:
    """The documents (rank, size, words) that fit, taken in the order of their ranks."""
    none = F.array().cast("array<struct<rank:bigint,size:bigint,words:bigint>>")

    def take(acc: Column, document: Column) -> Column:
        fits = document["words"] <= acc["gap"]
        return F.struct((acc["gap"] - F.when(fits, document["words"]).otherwise(0)).alias("gap"),
                        F.when(fits, F.array_append(acc["taken"], document)).otherwise(acc["taken"]).alias("taken"))

    return F.aggregate(F.array_sort(documents), F.struct(gap.alias("gap"), none.alias("taken")), take, lambda acc: acc["taken"])


def fitting_documents(ranks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, which ranks are ``taken``: stretches of them, some for documents of one ``size`` only.

    They hold the documents that fit when a source's documents are taken in the
    order of their ranks, each if it does not exceed the words left.  Up to the
    first that does not fit, all are taken.  What is left then is less than one
    document, and of every size s only the next gap / s documents can still
    matter: so few rows that one task per source looks at them.
    """
    stops = _first_too_many(ranks, wanted)
    largest = stops.agg(F.max("gap")).first()[0] or 0
    behind = ranks.join(stops.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).where(
        (F.col("rank") > F.col("stop")) & (F.col("size") <= F.col("gap")))
    # Repeated rows share a rank and are taken together.
    alike = behind.groupBy("source", "size", "rank", "gap").agg(F.sum("size").alias("words"))
    nth = F.row_number().over(Window.partitionBy("source", "size").orderBy("rank"))
    near = alike.withColumn("nth", nth).where((F.col("nth") <= F.lit(int(largest) + 1)) & (F.col("nth") * F.col("size") <= F.col("gap")))
    listed = near.groupBy("source", "gap").agg(F.collect_list(F.struct("rank", "size", "words")).alias("documents"))
    more = listed.select("source", F.explode(_fill_gap(F.col("gap"), F.col("documents"))).alias("d")).select("source", "d.*")
    all_before = wanted.join(stops.select(F.col("source").alias("_s"), "stop"), F.col("source").eqNullSafe(F.col("_s")), "left")
    stretches = all_before.select("source", F.struct(
        F.lit(None).cast("long").alias("size"), F.lit(-1).cast("long").alias("after"),
        F.coalesce("stop", F.lit(1 << RANK_BITS)).alias("stop")).alias("t"))
    singles = more.select("source", F.struct("size", (F.col("rank") - 1).alias("after"), (F.col("rank") + 1).alias("stop")).alias("t"))
    return saved(stretches.unionByName(singles).groupBy("source").agg(F.collect_list("t").alias("taken")), "source-cuts")


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: float = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """Add how often each document is taken, so that each source meets its target.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (null is a source of its
    own); ``weights`` holds one positive ``weight`` per ``source``.  Adds
    ``size`` (words), ``source_size``, ``target`` and ``copies``, replacing
    columns of these names.  A source misses its target by less than the size of
    any document that could be added to it.  Draws depend on the seed, id, source
    and size, so reruns agree; repeated rows share one draw and are taken equally
    often.  Documents without words are never taken.
    """
    draw = unit_draw(F.col("doc_id"), F.col("source"), F.col("size"), seed=seed)
    skinny = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .select("source", "size", draw.alias("draw"), _length_class(F.col("size")).alias("class")), "sizes")
    lengths = saved(skinny.groupBy("source", "class").agg(F.sum("size").alias("words")), "source-lengths")
    sizes = saved(lengths.groupBy("source").agg(F.sum("words").alias("source_size"))
                  .join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                  .drop("_s"), "source-sizes")
    targets = source_targets(sizes, max_copies).select(F.col("source").alias("_s"), "source_size", "target")
    plan = expected_copies(lengths.where("words > 0").join(targets, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), max_copies)
    plan = saved(plan.withColumn("_whole", F.floor("times")).withColumn("_pi", F.col("times") - F.col("_whole")), "source-plan")
    by_class = plan.select(F.col("source").alias("_source"), F.col("class").alias("_class"), "_whole", "_pi")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))
    ranks = saved(skinny.join(by_class, same).where("_pi > 0 and size > 0")
                  .select("source", "size", _rank(F.col("_pi"), F.col("draw")).alias("rank")), "source-ranks")
    wanted = saved(plan.groupBy("source").agg((F.first("target") - F.sum(F.col("_whole") * F.col("words"))).alias("gap"))
                   .where("gap > 0"), "source-gaps")
    taken = fitting_documents(ranks, wanted).select(F.col("source").alias("_t"), "taken")

    whole_plan = saved(targets.join(taken, F.col("_s").eqNullSafe(F.col("_t")), "left").drop("_t"), "source-cut-plan")
    sized = without(docs, ADDED).withColumn("size", word_count(F.col("text")))
    placed = (sized.join(whole_plan, F.col("source").eqNullSafe(F.col("_s")))
              .join(by_class, F.col("source").eqNullSafe(F.col("_source")) & (_length_class(F.col("size")) == F.col("_class")), "left"))
    rank = _rank(F.col("_pi"), draw)
    more = (F.col("_pi") > 0) & F.exists("taken", lambda t: (
        (rank > t["after"]) & (rank < t["stop"]) & (t["size"].isNull() | (t["size"] == F.col("size")))))
    copies = F.when(F.col("size") > 0, F.col("_whole") + F.coalesce(more, F.lit(False)).cast("long")).otherwise(0)
    return placed.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long")).drop(
        "_s", "taken", "_source", "_class", "_whole", "_pi")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, sources weighing 1, 2, 3 in turn."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, repeating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))

"""Pairwise dot products of sparse row vectors within a group, computed in blocks.

Several member-pair figures are entries of a Gram matrix.  Take one row per
member and one column per feature (an active day, a keyword): shared active
days are the dot products of 0/1 rows, and keyword similarity is the dot
product of count rows divided by their lengths.  Joining the entries on the
feature would emit, for every feature, every pair of members that share it:
a word used by all members of a large conversation alone gives the square of
its users, and a common word is shared by many.

Here each group's rows are split into about ``ceil(n / block_rows)`` blocks
by a hash of the row key.  The entries of a block are sent to every block
pair it belongs to, and one task multiplies the two blocks with numpy, a
chunk of features at a time.  A task holds two blocks whatever the size of
the conversation, so a group of ``n`` rows becomes about
``(n / block_rows)^2 / 2`` tasks and every entry is sent to as many block
pairs as its group has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chatlens.operators.common import ranked
from chatlens.session import session_checkpoint_dir

# Rows per block, on average: two blocks of this many rows fit one task easily.
BLOCK_ROWS = 256
# Features multiplied at once inside a task, to bound the dense matrices.
FEATURE_CHUNK = 4096
# Similarities are ranked on this many decimals, so that values equal in exact
# arithmetic but summed in a different order still tie.
RANK_DECIMALS = 12


def _blocked(entries: DataFrame, group: Sequence[str], row: str, block_rows: int) -> DataFrame:
    """Entries with ``_bi, _bj, _side``: one copy per block pair the entry's row belongs to.

    A row of block ``b`` out of ``nb`` is the left side of pairs ``(b, j)``,
    ``j >= b``, and the right side of pairs ``(i, b)``, ``i < b``.  Block
    counts come from the number of distinct rows per group, a table of one
    row per member, so a hot group costs no more there than a small one.
    """
    members = entries.select(*group, row).distinct()
    sizes = members.groupBy(*group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).cast("int").alias("_nb"))
    blocks = (members.join(sizes, list(group))
              .withColumn("_b", F.pmod(F.xxhash64(F.col(row)), F.col("_nb")).cast("int")))
    b, nb = F.col("_b"), F.col("_nb")
    as_left = F.transform(F.sequence(b, nb - 1),
                          lambda j: F.struct(b.alias("bi"), j.alias("bj"), F.lit("L").alias("side")))
    as_right = F.transform(F.sequence(F.lit(0), b),
                           lambda i: F.struct(i.alias("bi"), b.alias("bj"), F.lit("R").alias("side")))
    # sequence(0, b) includes b itself; that copy is dropped below (the left copy serves it).
    copies = F.filter(F.concat(as_left, as_right),
                      lambda p: (p["side"] == "L") | (p["bi"] < p["bj"]))
    return (entries.join(blocks, list(group) + [row])
            .select(*group, row, "_f", "_v", F.explode(copies).alias("_p"))
            .select(*group, row, "_f", "_v", F.col("_p.bi").alias("_bi"),
                    F.col("_p.bj").alias("_bj"), F.col("_p.side").alias("_side")))


def _matrices(pdf: pd.DataFrame, row: str):
    """Left and right row keys, and a function yielding dense feature chunks of both."""
    left = pdf[pdf["_side"] == "L"]
    same = bool((pdf["_bi"] == pdf["_bj"]).iloc[0])
    right = left if same else pdf[pdf["_side"] == "R"]
    lkeys, lidx = np.unique(left[row].to_numpy(dtype=object), return_inverse=True)
    rkeys, ridx = np.unique(right[row].to_numpy(dtype=object), return_inverse=True)
    fkeys, fidx = np.unique(pd.concat([left["_f"], right["_f"]]).to_numpy(dtype=object),
                            return_inverse=True)
    lf, rf = fidx[:len(left)], fidx[len(left):]
    lv = left["_v"].to_numpy(dtype=np.float64)
    rv = right["_v"].to_numpy(dtype=np.float64)

    def products():
        gram = np.zeros((len(lkeys), len(rkeys)))
        for start in range(0, len(fkeys), FEATURE_CHUNK):
            stop = start + FEATURE_CHUNK
            a = np.zeros((len(lkeys), min(stop, len(fkeys)) - start))
            bm = np.zeros((len(rkeys), a.shape[1]))
            ml = (lf >= start) & (lf < stop)
            mr = (rf >= start) & (rf < stop)
            np.add.at(a, (lidx[ml], lf[ml] - start), lv[ml])
            np.add.at(bm, (ridx[mr], rf[mr] - start), rv[mr])
            gram += a @ bm.T
        return gram

    lnorm = np.sqrt(np.bincount(lidx, weights=lv * lv, minlength=len(lkeys)))
    rnorm = np.sqrt(np.bincount(ridx, weights=rv * rv, minlength=len(rkeys)))
    return same, lkeys, rkeys, products, lnorm, rnorm


def _schema(entries: DataFrame, group: Sequence[str], extra: list[StructField]) -> StructType:
    fields = {f.name: f for f in entries.schema.fields}
    return StructType([StructField(g, fields[g].dataType, True) for g in group] + extra)


def _run(entries: DataFrame, group: Sequence[str], row: str, feature: str, value: str,
         block_rows: int, fn: Callable, schema: StructType) -> DataFrame:
    # Blocks are dealt out after all rows of a group are known, so the entries are read twice: save them first.
    session_checkpoint_dir(entries.sparkSession)
    flat = entries.select(*group, row, F.col(feature).alias("_f"),
                          F.col(value).cast("double").alias("_v")).checkpoint()
    return _blocked(flat, group, row, block_rows).groupBy(*group, "_bi", "_bj").applyInPandas(
        fn, schema)


def pair_dot_products(entries: DataFrame, group: Sequence[str], row: str, feature: str,
                      value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``*group, row_a, row_b, dot``: every pair of rows with a non-zero dot product.

    ``entries`` has one row per ``(*group, row, feature)`` with a numeric
    ``value``; rows are string keys.  Each unordered pair appears once, with
    ``row_a`` before ``row_b`` in binary order.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        same, lkeys, rkeys, products, _, _ = _matrices(pdf, row)
        gram = products()
        i, j = np.nonzero(gram)
        a, b, dot = lkeys[i], rkeys[j], gram[i, j]
        if same:
            keep = a < b
            a, b, dot = a[keep], b[keep], dot[keep]
        swap = b < a
        a2 = np.where(swap, b, a)
        b2 = np.where(swap, a, b)
        out = pd.DataFrame({"row_a": a2, "row_b": b2, "dot": dot})
        for g in reversed(group):
            out.insert(0, g, pdf[g].iloc[0])
        return out

    schema = _schema(entries, group, [StructField("row_a", StringType()),
                                      StructField("row_b", StringType()),
                                      StructField("dot", DoubleType())])
    return _run(entries, group, row, feature, value, block_rows, fn, schema)


def top_cosine_neighbours(entries: DataFrame, group: Sequence[str], row: str, feature: str,
                          value: str, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``*group, row, other, similarity, rank``: each row's ``k`` most similar other rows.

    Similarity is the cosine of the two value vectors (capped at 1); only
    values above 0 count, ties (equal to ``RANK_DECIMALS`` places) go to the
    smaller ``other`` in binary order.
    Each block pair keeps its own best ``k`` per row, and a final ranking
    over those candidates (at most ``k`` per row and block) picks the result.
    """
    def best(keys, others, sims, exclude_self):
        # ``others`` is sorted (it comes from np.unique), so its positions
        # order ties by the other row's key.
        rows = []
        position = np.arange(len(others))
        for n, key in enumerate(keys):
            s = sims[n]
            order = np.lexsort((position, -np.round(s, RANK_DECIMALS)))
            taken = 0
            for m in order:
                if s[m] <= 0 or taken == k:
                    break
                if exclude_self and others[m] == key:
                    continue
                rows.append((key, others[m], min(float(s[m]), 1.0)))
                taken += 1
        return rows

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        same, lkeys, rkeys, products, lnorm, rnorm = _matrices(pdf, row)
        gram = products()
        denom = np.outer(lnorm, rnorm)
        sims = np.divide(gram, denom, out=np.zeros_like(gram), where=denom > 0)
        rows = best(lkeys, rkeys, sims, same)
        if not same:
            rows += best(rkeys, lkeys, sims.T, False)
        out = pd.DataFrame(rows, columns=["row", "other", "similarity"])
        for g in reversed(group):
            out.insert(0, g, pdf[g].iloc[0])
        return out

    schema = _schema(entries, group, [StructField("row", StringType()),
                                      StructField("other", StringType()),
                                      StructField("similarity", DoubleType())])
    cands = _run(entries, group, row, feature, value, block_rows, fn, schema)
    return ranked(cands, list(group) + ["row"],
                  [F.desc(F.round("similarity", RANK_DECIMALS)), F.asc("other")], k)


__all__ = ["pair_dot_products", "top_cosine_neighbours", "BLOCK_ROWS"]

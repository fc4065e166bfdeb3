"""Small helpers shared by operators: ranked top-k and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Side inputs (name lists, dictionaries, stop lists, rename maps) are broadcast
# only when their row count is at most this; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000
# A side input whose size the optimizer estimates at or below this many bytes
# is broadcast without counting it.  Estimates follow compressed file sizes,
# so the limit leaves room for data several times larger once decoded.
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when it is not available.

    Without cost-based statistics the estimate follows the files read, scaled
    to the columns kept; filters and aggregations do not lower it, so it
    seldom understates a side input.
    """
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast join for ``df`` after checking its size.

    When the optimizer's estimate is within ``byte_limit`` (a small file, or
    a small slice of one) the frame is broadcast without running anything.
    Otherwise one count on the side input decides: above ``row_limit`` the
    frame is returned unhinted and Spark plans a shuffle join (with adaptive
    execution splitting skewed partitions).
    """
    size = estimated_bytes(df)
    if size is not None and size <= byte_limit:
        return F.broadcast(df)
    n = df.count()
    return F.broadcast(df) if n <= row_limit else df


def ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
           k: int | None = None, rank_name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 ... within each partition, optionally keeping the first ``k``.

    Used on aggregated rows only.  Filtering on a literal rank lets Spark plan a
    WindowGroupLimit, which keeps at most ``k`` rows per group before the
    shuffle and again after it.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rank_name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_name) <= k)
    return out

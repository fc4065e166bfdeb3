"""Validity of embedding vectors, shared by near-duplicate linking and nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero, and has finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length as one double-precision matrix."""
    return np.stack(vectors.to_numpy()).astype("f8") if len(vectors) else np.zeros((0, 1))

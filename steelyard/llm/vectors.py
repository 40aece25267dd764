"""What the vector operators share: usable vectors, and cosines in double precision."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows that have a direction.

    Left out: null ids and vectors, vectors that hold null or non-finite
    components or only zeros, and those of another length than most.
    """
    e = F.col("embedding")
    sound = vectors.select("vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0"
    ).filter(F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).filter(F.exists(e, lambda x: x != 0))
    length = sound.agg(F.mode(F.size("embedding"))).first()[0]
    return sound.filter(F.size("embedding") == (length or 0)).distinct()


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired unit rows, summed row by row so that equal pairs give equal values."""
    return np.clip((a * b).sum(axis=1), -1, 1)

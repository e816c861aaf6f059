"""Vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are held between these bounds, within which distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, scale: int, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` and ``values``: ``embedding`` with each component x turned into floor(scale * x).

    Vectors that are null, or hold a null or a component that is not finite,
    are left out.
    """
    infinite = float("inf")
    usable = F.forall("embedding", lambda x: (x < infinite) & (x > -infinite))
    whole = lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int")
    return vectors.where(usable).select(*keep, F.transform("embedding", whole).alias("values"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def floor_mean(total: str, n: str) -> F.Column:
    """Exact floor of ``total`` / ``n`` for whole numbers of any sign."""
    return F.expr(f"({total} - pmod({total}, {n})) div {n}")

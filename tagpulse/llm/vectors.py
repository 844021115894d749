"""Reading embedding columns: which vectors count, and their values as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero, holds no null or non-finite component, and has the usual length."""
    size = vectors.where(F.size(column) > 0).select(F.mode(F.size(column), True)).first()[0]
    infinity = float("inf")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity)

    return vectors.where(
        (F.size(column) == (size or 0)) & F.forall(column, finite) & F.exists(column, lambda x: x != 0)
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)

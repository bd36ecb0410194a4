"""Embedding vectors as whole numbers, for operators that must add them up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole components stop at this size, so that sums of their squares stay exact in 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, column: str, scale: int, name: str) -> DataFrame:
    """``vectors`` with ``name`` (array<int>): floor(scale * c) of each component c.

    Rows are dropped whose vector is NULL or empty or holds a NULL or non-finite component,
    and rows whose length is not the table's most frequent one (of equally frequent
    lengths, the greatest). Components beyond ``LARGEST`` become that number.
    """
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    known = vectors.where(value.isNotNull() & finite)
    sizes = known.groupBy(F.size(value).alias("n")).count().where("n > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    bounded = F.transform(
        value, lambda c: F.floor(F.greatest(F.least(c * float(scale), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    )
    return known.where(F.size(value) == (usual.n if usual else 0)).withColumn(name, bounded)


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as a matrix of 64-bit integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)

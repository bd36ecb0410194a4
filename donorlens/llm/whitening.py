"""Embedding whitening: components of equal variance from exact integer sums.

Vectors are scaled to whole numbers. Each task shifts its vectors to start at zero, packs
every bit of every dimension across rows into 64-bit words, and counts the ones that two
dimensions' words share. These counts, weighted by the bits' values, are exact
cross-products. They are added up by Spark and centred as integers; only then does the
small matrix become floating point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from donorlens.llm.common import read_table, stored
from donorlens.llm.vectors import as_matrix, whole_vectors

SCALE = 256
# Words that two groups of dimensions are compared in at a time.
WORDS_AT_ONCE = 1 << 20
# Components whose share of the variance is below this are rounding errors.
NO_VARIANCE = 1e-13


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over rows of ``x[:, i] * x[:, j]``, as Python integers.

    A column of ones is added first, so the last row and column hold the sums of ``x``, and
    the corner the number of rows.
    """
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = (x - low).T
    bits = int(shifted.max()).bit_length()
    words = -(-rows // 64)
    planes = np.zeros((bits, dims, words * 8), np.uint8)
    for k in range(bits):
        packed = np.packbits(((shifted >> k) & 1).astype(np.uint8), axis=1)
        planes[k, :, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    total = np.zeros((dims, dims), object)
    step = max(1, WORDS_AT_ONCE // max(dims * words, 1))
    for k in range(bits):
        for j in range(k, bits):
            shared = np.concatenate(
                [np.bitwise_count(planes[k, a : a + step, None] & planes[j, None]).sum(axis=2, dtype=np.int64) for a in range(0, dims, step)]
            ).astype(object)
            total += (shared if j == k else shared + shared.T) * (1 << (k + j))
    sums, base = shifted.sum(axis=1).astype(object), low.astype(object)
    out = np.empty((dims + 1, dims + 1), object)
    out[:dims, :dims] = total + np.outer(base, sums) + np.outer(sums, base) + rows * np.outer(base, base)
    out[:dims, dims] = out[dims, :dims] = sums + rows * base
    out[dims, dims] = rows
    return out


def _sums_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(i, j, total)`` for i <= j: the cross-products over all rows of the task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            found = cross_products(as_matrix(batch.column(0)))
            total = found if total is None else total + found
    if total is not None:
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype("int32")), pa.array(j.astype("int32")), values], ["i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: row ``c`` of ``axes`` is component c+1, a unit eigenvector."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(fit: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit on every row of ``fit``; None without rows. Components without variance are left out."""
    parts = fit.select(column).mapInArrow(_sums_of_task, "i int, j int, total decimal(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    dims = max(r.j for r in rows)
    total = np.zeros((dims + 1, dims + 1), object)
    for r in rows:
        total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    n, sums = total[dims, dims], total[dims, :dims]
    covariance = ((n * total[:dims, :dims] - np.outer(sums, sums)) / (n * n)).astype(float)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NO_VARIANCE * max(np.trace(covariance), 1e-300)]
    return Whitening(n, sums, vectors[:, order].T, variances[order], variances[order] / np.trace(covariance))


def whiten(vectors: DataFrame, model: Whitening, column: str) -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>, one entry a component) and ``deviation``.

    ``deviation`` is the exact sum over dimensions of (n*x - S)^2, where S are the fit
    list's sums, or NULL where it does not fit into a long.
    """
    n, sums = model.n, np.array([int(s) for s in model.sums], dtype=object)
    # Unsigned arithmetic wraps, and is exact whenever the true result fits.
    wrapped = np.array([int(s) % (1 << 64) for s in sums], np.uint64)
    mean = np.array([float(s / n) for s in sums])
    rotate = model.axes.T / np.sqrt(model.variances)
    at = vectors.columns.index(column)
    added = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(at)) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            centred = x - mean
            about = n * (n * (centred**2).sum(axis=1))
            gap = x.astype(np.uint64) * np.uint64(n % (1 << 64)) - wrapped
            exact = (gap * gap).sum(axis=1, dtype=np.uint64).astype(np.int64)
            out = np.ascontiguousarray(centred @ rotate)
            lists = pa.ListArray.from_arrays(np.arange(0, out.size + 1, max(out.shape[1], 1), dtype=np.int32)[: len(x) + 1], pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists, pa.array(exact, mask=about > 9.2e18)], [*batch.schema.names, "whitened", "deviation"]
            )

    return vectors.mapInArrow(project, StructType([*vectors.schema.fields, *added]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened``'s vectors minus the identity."""
    w = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    row = whitened.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding, one row for each.

    The covariance is over distinct vectors, so repeated ones don't count more. Without any
    vector, or where all are equal, the result is empty.
    """
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whole = whole_vectors(table, "embedding", SCALE, "x").select("vec_id", "x")
    fit = stored(whole.select("x").distinct(), "whitening")
    model = fit_whitening(fit, "x", components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(whiten(fit, model, "x"), len(model.variances))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (
        whiten(whole, model, "x")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )

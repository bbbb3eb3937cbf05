"""Whitening embeddings: uncorrelated components of variance one, from exact sums.

Vectors become integers first.  Each task lays their bits out in planes: one plane per dimension and binary place,
with one bit per row, 64 rows to a word.  The number of ones that two planes share, weighted by their places, adds up to the exact
sum of products of two dimensions.  Every batch is shifted by its own minimum, which keeps the planes few, and shifted back
in the sums.  A plane of ones stands for a dimension that is always 1; its products are the sums and the row count.

The covariance is centred in integers, so only its eigenvectors and the projection are subject to rounding.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import read
from scoreboard.llm.vectors import added_up, as_integers, matrix, whole_vectors
from scoreboard.llm.words import with_computed

SCALE = 1024
OFFSET = 100_000
#: Integers beyond this (entries beyond 262,144) count as this, so that all sums fit.
LIMIT = 1 << 28
WHITENED = T.StructType([T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])


class Whitening(NamedTuple):
    """What was fitted: the vectors' number and sums, and a column of ``projection`` for each component."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float | None]


def _integers(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return as_integers(matrix(batch.column("embedding"), dims), SCALE, LIMIT) + OFFSET


def sums_of_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of all products of two columns, after a first column of ones."""
    least = x.min(axis=0)
    columns = [np.ones(len(x), np.int64), *(x - least).T]
    sizes = [max(1, int(c.max()).bit_length()) for c in columns]
    bits = np.stack([np.packbits((c >> place & 1).astype(np.uint8)) for c, size in zip(columns, sizes) for place in range(size)])
    planes = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
    firsts = np.cumsum([0, *sizes[:-1]])
    small = 2 * max(sizes) + len(x).bit_length() < 63
    weights = np.concatenate([1 << np.arange(size) for size in sizes]).astype(np.int64 if small else object)

    out = np.zeros((len(columns), len(columns)), weights.dtype)
    for i, (first, size) in enumerate(zip(firsts, sizes)):
        for plane in range(first, first + size):
            shared = np.bitwise_count(planes[first:] & planes[plane]).sum(axis=1, dtype=np.int64)
            out[i, i:] += np.add.reduceat(shared * weights[first:], firsts[i:] - first) * weights[plane]
    out = (np.triu(out) + np.triu(out, 1).T).astype(object)
    shift = np.array([0, *least.tolist()], object)
    moved = np.outer(shift, out[0])
    return out + moved + moved.T + np.outer(shift, shift) * out[0, 0]


def fit(vectors: DataFrame, dims: int, components: int = 8) -> Whitening | None:
    """The whitening of ``vectors``, all of ``dims`` components; null for an empty table.

    Components are those of greatest variance.  Where the vectors don't vary, projections are not a number.
    """
    upper = np.triu_indices(dims + 1)

    def figures(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([Decimal(x) for x in sums_of_products(_integers(batch, dims))[upper]], object)

    totals = added_up(vectors, T.DecimalType(38, 0), figures)
    if not totals:
        return None
    products = np.zeros((dims + 1, dims + 1), object)
    products[upper] = products.T[upper] = [int(x) for x in totals]
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((products[1:, 1:] * n - np.outer(sums, sums)) / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = covariance.trace()
    varied = values > trace * dims * np.finfo(float).eps
    return Whitening(n, sums.tolist(), directions / np.sqrt(np.where(varied, values, np.nan)),
                     [max(v, 0.0) / trace if trace else None for v in values.tolist()])


def whiten(vectors: DataFrame, dims: int, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, their fitted components, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, in integer steps, times the squared number of fitted vectors.
    A component in which the fitted vectors don't vary is null.  Columns with these names are replaced.
    """
    sums = np.array(fitted.sums, np.int64)

    def compute():
        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            apart = fitted.n * _integers(batch, dims) - sums
            exact = apart if dims * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63 else apart.astype(object)
            whitened = (apart / fitted.n) @ fitted.projection
            rows = pa.array(whitened.ravel(), from_pandas=True)
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            return [pa.array([Decimal(x) for x in (exact * exact).sum(axis=1).tolist()], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, rows)]

        return of_batch

    return with_computed(vectors, WHITENED, compute)


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of ``whitened`` is from the identity: the largest absolute difference of an entry.

    Null components are left out; null if nothing is left.
    """
    def figures(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column("whitened")
        rows = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float).reshape(len(column), -1)
        rows = np.hstack([np.ones((len(rows), 1)), rows])
        return (rows.T @ rows).ravel()

    totals = np.array(added_up(whitened.select("whitened"), T.DoubleType(), figures))
    products = totals.reshape(round(len(totals) ** 0.5), -1)
    if not len(products):
        return None
    means = products[0] / products[0, 0]
    error = np.abs(products / products[0, 0] - np.outer(means, means) - np.eye(len(products)))[1:, 1:]
    return None if np.isnan(error).all() else float(np.nanmax(error))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A row for each embedding and each of its eight main whitened components.

    ``deviation`` is null where it doesn't fit a long.  An empty table gives no rows.
    """
    vectors, dims = whole_vectors(read(spark, root, "embeddings").select("vec_id", "embedding"))
    fitted = fit(vectors, dims) if dims else None
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    whitened = whiten(vectors, dims, fitted)
    explained = F.array(*[F.lit(x).cast("double") for x in fitted.explained])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(identity_error(whitened)).cast("double").alias("identity_error"))

"""Compressing vectors to short codes with k-means that skips what cannot change.

A vector is cut into equal parts, and each part is stored as the number of the nearest entry in a codebook for its position.  An entry and
the parts assigned to it form a ball.  Only entries whose half distance from its centre lies within the ball's radius can
take parts from it: they are its neighbours.  A part closer to its centre than half way to the nearest neighbour keeps its
entry without any further comparison.  The other parts lie in rings, the n-th ring beyond half way to the n-th
neighbour, and are compared with just that many neighbours.

Everything is computed in integers, so the skipped comparisons can't change a code.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import read, stored
from scoreboard.llm.vectors import added_up, as_integers, matrix, whole_vectors
from scoreboard.llm.words import with_computed
from scoreboard.operators.sizing import broadcast_if_small

SCALE = 256
#: Integers beyond this (components beyond 65,536) count as this, so that squared distances fit.
LIMIT = 1 << 24
CODED = T.StructType([T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])


def _parts(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """The parts of all vectors one below the other, as integers."""
    return as_integers(matrix(column, codebooks.shape[0] * codebooks.shape[2]), SCALE, LIMIT).reshape(-1, codebooks.shape[2])


def nearest_entries(parts: np.ndarray, assigned: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, given any earlier assignment; the first of equally near ones."""
    positions, entries, width = codebooks.shape
    centres = codebooks.reshape(-1, width)
    first = np.arange(len(parts)) % positions * entries
    own = first + assigned
    distance = ((parts - centres[own]) ** 2).sum(axis=1)

    radii = np.zeros(len(centres), np.int64)
    np.maximum.at(radii, own, distance)
    # Twice the distance to a centre is held against the distance between centres, both squared.
    squares = (codebooks ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * codebooks @ codebooks.transpose(0, 2, 1)
    between[:, range(entries), range(entries)] = np.iinfo(np.int64).max
    order = np.argsort(between, axis=2, kind="stable").reshape(-1, entries)
    between = np.sort(between, axis=2).reshape(-1, entries)
    neighbours = int((between <= 4 * radii[:, None]).sum(axis=1).max(initial=0))

    best, found = distance.copy(), assigned.copy()
    ring = np.arange(len(parts))
    for n in range(neighbours):
        ring = ring[between[own[ring], n] <= 4 * distance[ring]]
        other = order[own[ring], n]
        apart = ((parts[ring] - centres[first[ring] + other]) ** 2).sum(axis=1)
        nearer = (apart < best[ring]) | (apart == best[ring]) & (other < found[ring])
        best[ring[nearer]], found[ring[nearer]] = apart[nearer], other[nearer]
    return found, best


def assign(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes``, a byte for each part, and ``error``, the squared distance from what they stand for.

    Earlier ``codes`` are where the search starts; without them every part starts at the first entry.
    """
    known = "codes" in vectors.columns

    def compute():
        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            parts = _parts(batch.column("embedding"), codebooks)
            before = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).astype(np.int64) if known \
                else np.zeros(len(parts), np.int64)
            codes, error = nearest_entries(parts, before, codebooks)
            codes = codes.astype(np.uint8).reshape(-1, len(codebooks))
            return [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error.reshape(codes.shape).sum(axis=1))]

        return of_batch

    return with_computed(vectors, CODED, compute)


def moved_entries(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; entries without parts stay."""
    positions, entries, width = codebooks.shape

    def figures(batch: pa.RecordBatch) -> np.ndarray:
        parts = _parts(batch.column("embedding"), codebooks)
        codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8)
        total = np.zeros((positions * entries, width + 1), np.int64)
        np.add.at(total, np.arange(len(parts)) % positions * entries + codes, np.pad(parts, ((0, 0), (0, 1)), constant_values=1))
        return total.ravel()

    total = np.array(added_up(coded.select("embedding", "codes"), T.LongType(), figures), np.int64).reshape(positions, entries, width + 1)
    counts = total[:, :, width:]
    return np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), codebooks)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error``, and the codebooks (part, entry, component) that the codes refer to.

    The codebooks start from the vectors with the smallest ``vec_id`` and move ``rounds`` times.  ``entries`` is at most 256.  With fewer vectors,
    codebooks have fewer entries.  Vectors without a usable embedding are left out (see ``whole_vectors``); repeated rows
    all stay and all count.  An empty table gives an empty one.  Columns named ``codes`` or ``error`` are replaced.
    """
    vectors, dims = whole_vectors(vectors.drop("codes", "error"), parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return vectors.withColumns({"codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    start = as_integers(np.array([row.embedding for row in first], np.float64), SCALE, LIMIT)
    codebooks = start.reshape(len(first), parts, dims // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        vectors = stored(assign(vectors, codebooks))
        codebooks = moved_entries(vectors, codebooks)
    return assign(vectors, codebooks), codebooks


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings with its label."""
    coded, codebooks = compress(read(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Reading embedding vectors as matrices and adding up figures over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from scoreboard.llm.tables import share_code
from scoreboard.llm.words import in_small_parts


def whole_vectors(vectors: DataFrame, parts: int = 1) -> tuple[DataFrame, int]:
    """The rows whose ``embedding`` can be computed with, and its number of components (0 if there are none).

    Vectors that are null, empty or hold null or non-finite components are left out.  So are those whose length is
    not the commonest one that ``parts`` divides, the greater of two equally common ones.
    """
    finite = vectors.filter(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    size = F.size("embedding")
    commonest = finite.groupBy(size.alias("size")).count().filter((F.col("size") > 0) & (F.col("size") % parts == 0)) \
        .orderBy(F.desc("count"), F.desc("size")).first()
    dims = commonest["size"] if commonest else 0
    return finite.filter(size == max(dims, 1)), dims


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of vectors of ``dims`` components as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, dims)


def as_integers(values: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``values`` times ``scale``, rounded down; figures beyond ``limit`` count as ``limit``."""
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)


def added_up(df: DataFrame, kind: DataType, figures: Callable[[pa.RecordBatch], np.ndarray]) -> list:
    """The sums over ``df`` of the array that ``figures`` gives for each batch; empty for an empty table.

    Every task adds up its own batches, so what is shuffled and collected doesn't grow with the rows of a task.
    """
    column = ArrayType(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in in_small_parts(batches):
            if batch.num_rows:
                now = figures(batch)
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], to_arrow_type(column))], ["figures"])

    share_code(df.sparkSession)
    sums = df.mapInArrow(run, StructType([StructField("figures", column)])).select(F.posexplode("figures").alias("at", "figure")) \
        .groupBy("at").agg(F.sum("figure").alias("total")).collect()
    return [row["total"] for row in sorted(sums)]

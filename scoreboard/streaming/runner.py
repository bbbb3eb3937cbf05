"""Shared plumbing for the live jobs.

Every live job reads a table as a file stream with a declared schema and a
checkpoint, and hands each micro-batch to a function that writes its output
under a folder named by the batch id (``<table>/batch=<id>``), replacing
that folder.  A batch replayed after a failure therefore rewrites exactly the
output it wrote before, and a restart from the checkpoint neither loses nor
repeats output.  Readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.sources.store import path_exists
from scoreboard.sources.tables import is_directory

BATCH_COL = "batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A streaming DataFrame over a folder of Parquet files, or over a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` when run again."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows to ``<folder>/batch=<id>``, replacing what a replay of it wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, up_to: int | None = None) -> DataFrame | None:
    """All batch folders under ``folder`` (optionally only batches <= ``up_to``), with a ``batch`` column."""
    if not path_exists(spark, folder):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    if up_to is not None:
        df = df.filter(F.col(BATCH_COL) <= up_to)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key, the columns of its row from the latest batch (an aggregate, not a window)."""
    packed = F.struct(F.col(BATCH_COL).alias("_b"), *[F.col(c).alias(c) for c in columns])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in columns])

"""Writing score tables without a table format.

Parquet has no keys or transactions, so the jobs keep three rules:

* a table is appended to only after an anti-join against the keys it already
  holds, so a rerun on the same input stores nothing twice;
* the anti-join reads only the stored partitions the new rows touch (a
  semi-join on the partition columns lets Spark prune the rest);
* a snapshot is written to a new folder and never over a path being read.

Spark's file commit protocol publishes a write's files only when the job
commits, so a failed write leaves no partial rows behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard import schemas
from scoreboard.sources.tables import read_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_table(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def new_rows(rows: DataFrame, stored: DataFrame | None, keys: Sequence[str],
             prune_cols: Sequence[str] = ()) -> DataFrame:
    """The rows of ``rows`` whose ``keys`` are not yet in ``stored``.

    ``prune_cols`` (partition columns of ``stored``) are joined first so only
    the touched partitions of the stored table are read.
    """
    if stored is None:
        return rows
    keys, prune_cols = list(keys), list(prune_cols)
    existing = stored.select(*set(keys) | set(prune_cols))
    if prune_cols:
        touched = rows.select(*prune_cols).distinct()
        existing = existing.join(touched, prune_cols, "left_semi")
    return rows.join(existing.select(*keys).distinct(), keys, "left_anti")


def append_scores(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append score rows not yet stored (by id) to the store at ``path``.

    The store is partitioned by ``game_mode`` and ``attempt_date``.
    """
    stored = read_path(spark, path, "scores") if has_table(spark, path) else None
    fresh = new_rows(rows.select(*schemas.SCORE_COLUMNS), stored, ["id"], ["game_mode", "attempt_date"])
    partitioned_write(fresh, ["game_mode", "attempt_date"]).mode("append").parquet(path)


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append rejected submissions not yet quarantined (by id) to ``path``, partitioned by UTC month.

    A re-delivered submission carries the same ``received_at``, so the
    duplicate check only reads the months the new rejects fall in.  Rejects
    are few, so months keep the folder count low.
    """
    dated = rejects.withColumn("received_month", F.trunc(F.to_date("received_at"), "month"))
    stored = spark.read.parquet(path) if has_table(spark, path) else None
    fresh = new_rows(dated, stored, ["submission_id"], ["received_month"])
    partitioned_write(fresh, ["received_month"]).mode("append").parquet(path)


def partitioned_write(df: DataFrame, columns: Sequence[str]):
    """A writer partitioned by ``columns`` after a rebalance on them.

    The rebalance lets adaptive execution merge small output partitions and
    split a skewed one (a very large day) across several tasks, so folders get
    few files without one task writing a whole hot partition.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def read_scores_store(spark: SparkSession, path: str) -> DataFrame:
    return read_path(spark, path, "scores")

"""Reading the game's tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of files,
optionally partitioned, e.g. the score store by ``game_mode`` and
``attempt_date``).  Reads never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = (schemas.TABLES | schemas.DETAIL_TABLES)[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path (a written snapshot or store).

    Partition folders such as ``game_mode=free_play`` are recognised; the
    columns come back in the declared order.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if is_directory(spark, path):
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*[f.name for f in schema.fields])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system Spark reads from (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def scan_scores(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The score table at ``path``, all columns or only ``columns`` (pruned at the scan)."""
    df = read_path(spark, path, "scores")
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register every table under ``root`` as a temporary view, for queries written in ``spark.sql``."""
    registered = []
    for name in names or list(schemas.TABLES):
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered

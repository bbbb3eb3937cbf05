"""Reading corpus tables and cutting lineage in shared storage."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.session import ensure_checkpoint_dir
from scoreboard.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there from now on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keeping_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame], used: Sequence[str] = ("doc_id", "text"),
                    added: Sequence[str] = ()) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` and those ``added``, whatever other columns ``change`` makes.

    All but the columns ``used`` go by other names meanwhile, so none can clash with a name that ``change`` uses.
    """
    docs = docs.drop(*added)
    names = [c if c in used else f"kept column {i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names, *added).toDF(*docs.columns, *added)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content: rows equal in ``columns``, nulls included, share it."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package even where only the driver has it installed.  Once per application."""
    context = spark.sparkContext
    if _shared.get("application") == context.applicationId:
        return
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(str(Path(tempfile.mkdtemp(prefix="package-")) / package.name), "zip",
                                  package.parent, package.name)
    context.addPyFile(archive)
    _shared["application"] = context.applicationId


_shared: dict[str, str] = {}

"""Helpers shared by the runnable jobs in ``scoreboard.plans``.

A job takes a ``SparkSession`` and the folder that holds the tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Default parameters are
the ones the game's nightly jobs use: the board day is the last day of the
play data window, "now" is noon UTC of that day, and the server seed salt is
``demo_salt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.session import ensure_utc
from scoreboard.sources.tables import read_table

BOARD_DAY = "2025-11-30"
NOW = "2025-11-30T12:00:00Z"
SEED_SALT = "demo_salt"
VIEWER = "qa_autoplay"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)

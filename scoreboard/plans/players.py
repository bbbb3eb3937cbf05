"""Runnable jobs on who the players are and how good they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import players, ratings
from scoreboard.plans.common import load
from scoreboard.session import fresh_output_dir


def derive_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fallback player id per device from its attribute fingerprint."""
    return players.derive_player_ids(load(spark, root, "devices"))


def resolve_players(spark: SparkSession, root: str) -> DataFrame:
    """The identity each device submits under, and where it came from."""
    return players.resolve_players(load(spark, root, "devices"), load(spark, root, "device_storage"))


def rate_daily_players(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each player would score on an average day of the daily challenge; ``<out>/eases`` holds what each day adds."""
    out = out or fresh_output_dir(spark, "rate_daily_players")
    rated, eases = ratings.rate_players(load(spark, root, "scores"))
    eases.write.mode("overwrite").parquet(f"{out}/eases")
    return rated

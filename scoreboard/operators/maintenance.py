"""Table upkeep: retention and migration of pre-split score rows.

Both jobs are pure functions of their inputs; writing their results as new
snapshots (``scoreboard.plans.maintenance``) makes them safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard import schemas
from scoreboard.functions.expressions import DAILY_MODE, FREE_PLAY_MODE, date_literal, strip_ws, utc_date
from scoreboard.operators.tables import add_columns, conform, inserted

# Legacy mode labels and where their rows go; a null label is an all-time row.
LEGACY_ROUTES = {
    "daily": DAILY_MODE,
    "daily_challenge": DAILY_MODE,
    "taptile": FREE_PLAY_MODE,
    "free_play": FREE_PLAY_MODE,
}


def expired(day: str, keep: int) -> Column:
    """True for rows older than ``keep`` days before ``day``; a null date never expires."""
    cutoff = F.date_sub(date_literal(day), keep)
    return F.coalesce(F.col("attempt_date") < cutoff, F.lit(False))


def expire_daily(scores: DataFrame, attempts: DataFrame, day: str, keep: int = 30
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept scores, kept attempts, removal counts) under the daily retention rule.

    Only daily-challenge score rows expire; other modes are untouched.
    """
    board_expired = (F.col("game_mode") == DAILY_MODE) & expired(day, keep)
    kept_scores = scores.filter(~F.coalesce(board_expired, F.lit(False)))
    kept_attempts = attempts.filter(~expired(day, keep))
    board_counts = scores.agg(F.count_if(F.coalesce(board_expired, F.lit(False))).alias("removed_board"),
                              F.lit(0).cast("long").alias("removed_attempts"))
    attempt_counts = attempts.agg(F.lit(0).cast("long").alias("removed_board"),
                                  F.count_if(expired(day, keep)).alias("removed_attempts"))
    totals = board_counts.unionByName(attempt_counts).agg(
        F.sum("removed_board").alias("removed_board"), F.sum("removed_attempts").alias("removed_attempts"))
    counts = totals.select(F.col("removed_board").cast("long"), F.col("removed_attempts").cast("long"),
                           (F.col("removed_board") + F.col("removed_attempts")).cast("long").alias("removed_total"))
    return kept_scores, kept_attempts, counts


def retention_preview(scores: DataFrame, attempts: DataFrame, day: str, keep: int = 30) -> DataFrame:
    """Per expiring day: daily-board and attempts rows the retention rule would remove.

    Both tables are reduced to per-day counts first; the two small count
    tables are then combined with a union and one more aggregate.
    """
    board = scores.filter((F.col("game_mode") == DAILY_MODE) & expired(day, keep)) \
        .groupBy("attempt_date").agg(F.count(F.lit(1)).alias("board_rows"),
                                     F.lit(0).cast("long").alias("attempt_rows"))
    tried = attempts.filter(expired(day, keep)) \
        .groupBy("attempt_date").agg(F.lit(0).cast("long").alias("board_rows"),
                                     F.count(F.lit(1)).alias("attempt_rows"))
    return board.unionByName(tried).groupBy("attempt_date").agg(
        F.sum("board_rows").cast("long").alias("board_rows"), F.sum("attempt_rows").cast("long").alias("attempt_rows"))


def route_legacy(legacy: DataFrame) -> DataFrame:
    """One row per distinct legacy id with its target table (null when it cannot be routed).

    Rows of any older layout are accepted: absent metric columns become null,
    and without a mode column every row is an all-time row.
    """
    rows = conform(legacy, schemas.LEGACY_SCORES).dropDuplicates(["legacy_id"])
    mode = F.col("game_mode")
    target = F.when(mode.isNull(), F.lit(FREE_PLAY_MODE))
    for label, dest in LEGACY_ROUTES.items():
        target = target.when(mode == label, F.lit(dest))
    return rows.select(
        "legacy_id", target.alias("target"), "player_name", "score", "words_used", "game_duration_seconds",
        "max_chain_multiplier", utc_date("created_at").alias("attempt_date"), "created_at")


def widened(routed: DataFrame) -> DataFrame:
    """Routed rows under the current score schema, columns added later at their defaults."""
    return routed.filter(F.col("target").isNotNull()).select(
        F.col("legacy_id").alias("id"), "player_name", "score", "words_used",
        F.col("target").alias("game_mode"), "game_duration_seconds", "max_chain_multiplier",
        F.lit(None).cast("string").alias("top_word"), F.lit(0).alias("top_word_score"), "attempt_date",
        F.lit("0").alias("daily_seed"), "created_at", F.col("created_at").alias("updated_at"))


def legacy_outcomes(legacy: DataFrame, scores: DataFrame) -> DataFrame:
    """``route_legacy`` rows with ``outcome``: inserted, conflict or unrouted.

    The score table holds one daily row per player and day.  A legacy daily row conflicts when the table, or an earlier legacy
    row (by time, then id), holds its player and day already.  Free-play rows never conflict.
    """
    routed = route_legacy(legacy).withColumnRenamed("target", "game_mode")
    daily = F.col("game_mode") == DAILY_MODE
    passed = inserted(scores, routed.filter("game_mode is not null"), ["player_name", "attempt_date"], daily,
                      F.struct("created_at", "legacy_id")).select("legacy_id", F.lit(True).alias("_passed"))
    outcome = F.when(F.col("game_mode").isNull(), "unrouted").when(F.col("_passed"), "inserted").otherwise("conflict")
    return routed.join(passed, "legacy_id", "left").withColumn("outcome", outcome).drop("_passed")


def legacy_score_rows(rows: DataFrame) -> DataFrame:
    """Legacy rows with their new ``id`` under the current score schema; columns they lack get their defaults."""
    return add_columns(rows, {
        "daily_seed": F.lit("0"), "top_word": F.lit(None).cast("string"), "top_word_score": F.lit(0),
        "updated_at": F.col("created_at")}).select(*schemas.SCORE_COLUMNS)


def repair_outcomes(scores: DataFrame) -> DataFrame:
    """Every score row under its mended mode label, with ``outcome``: whether the board's rules let it stay.

    ``rejected`` rows break the rules of a single row, ``double_submit`` rows repeat the player, score and mode of a row less than a
    second before, and ``repeat_attempt`` rows are a player's later ones for one daily challenge; all others are ``kept``.

    A double submit only depends on the second before it.  Rows are therefore compared within one hour, and those of an
    hour's last second also appear in the next, so no task holds all rows of a busy account.
    """
    label = F.lower(strip_ws("game_mode"))
    mode = F.coalesce(*[F.when(label == old, F.lit(new)) for old, new in LEGACY_ROUTES.items()],
                      F.when(F.col("game_mode").isNull(), F.lit(FREE_PLAY_MODE)))
    broken = F.col("player_name").isNull() | F.col("score").isNull() | F.col("words_used").isNull() | F.col("game_mode").isNull() \
        | (F.length("player_name") > 50) | F.coalesce(F.length("top_word") > 20, F.lit(False))
    rows = scores.withColumn("game_mode", mode).withColumn("_broken", broken)

    second, hour = F.lit(1_000_000), F.lit(3_600_000_000)
    at = F.unix_micros("created_at")
    own, reached = F.floor(at / hour), F.floor((at + second) / hour)
    near = Window.partitionBy("player_name", "score", "game_mode", "_hour").orderBy("created_at", "id")
    doubled = F.coalesce(at - F.unix_micros(F.lag("created_at").over(near)) < second, F.lit(False))
    judged = rows.filter("not _broken").withColumn("_own", own).withColumn("_hour", F.explode(F.array_distinct(F.array(own, reached)))) \
        .withColumn("_doubled", doubled).filter("_own = _hour").drop("_own", "_hour")

    attempt = (F.col("game_mode") == DAILY_MODE) & F.col("attempt_date").isNotNull() & ~F.col("_doubled")
    first = judged.filter(attempt).groupBy(F.col("player_name").alias("_player"), F.col("attempt_date").alias("_date")) \
        .agg(F.min(F.struct("created_at", "id")).alias("_first"))
    repeated = attempt & (F.struct("created_at", "id") > F.col("_first"))
    outcome = F.when(F.col("_doubled"), "double_submit").when(repeated, "repeat_attempt").otherwise("kept")
    placed = judged.join(first, (F.col("player_name") == F.col("_player")) & (F.col("attempt_date") == F.col("_date")), "left")
    return placed.select(*scores.columns, outcome.alias("outcome")) \
        .unionByName(rows.filter("_broken").select(*scores.columns, F.lit("rejected").alias("outcome")))

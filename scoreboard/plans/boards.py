"""Runnable board jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import boards
from scoreboard.plans.common import BOARD_DAY, VIEWER, load
from scoreboard.session import fresh_output_dir
from scoreboard.sources.store import partitioned_write

# Reference SQL for the flagship board, used by the tests against DuckDB.
DAILY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, words_used ASC NULLS LAST, created_at, id) AS INTEGER) AS rank,
       id, player_name, score, words_used, top_word, top_word_score, max_chain_multiplier, created_at
FROM scores
WHERE game_mode = 'daily_challenge' AND attempt_date = DATE '2025-11-30' AND score IS NOT NULL
ORDER BY rank LIMIT 10
"""

DAILY_BOARD_SQL = """
SELECT row_number() OVER (ORDER BY score DESC, words_used ASC NULLS LAST, created_at, id) AS rank,
       id, player_name, score, words_used, top_word, top_word_score, max_chain_multiplier, created_at
FROM scores
WHERE game_mode = 'daily_challenge' AND attempt_date = DATE '2025-11-30' AND score IS NOT NULL
"""

EFFICIENCY_TOP_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY words_used ASC NULLS LAST, top_word_score DESC NULLS FIRST, created_at, id) AS INTEGER) AS rank,
         id, player_name, score, words_used, top_word, top_word_score, created_at
  FROM scores
  WHERE game_mode = 'daily_challenge' AND attempt_date = DATE '2025-11-30' AND score IS NOT NULL)
WHERE rank <= 20
"""

RANK_BY_MODE_SQL = """
SELECT id, game_mode, score,
       row_number() OVER (PARTITION BY game_mode ORDER BY score DESC, created_at, id) AS rank
FROM scores WHERE score IS NOT NULL
"""

RANK_ALL_TIME_SQL = """
SELECT game_mode AS board, id, player_name, score,
       row_number() OVER (PARTITION BY game_mode ORDER BY score DESC, created_at, id) AS rank
FROM scores WHERE score IS NOT NULL AND game_mode IN ('free_play', 'daily_challenge')
"""

PERSONAL_BEST_SQL = """
SELECT player_name, game_mode, id, score, words_used, top_word, top_word_score, max_chain_multiplier, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY player_name, game_mode ORDER BY score DESC, created_at, id) AS rn
      FROM scores WHERE player_name IS NOT NULL AND game_mode IS NOT NULL AND score IS NOT NULL)
WHERE rn = 1
"""

DAILY_PERSONAL_BEST_SQL = """
SELECT player_name, attempt_date, id, score, words_used, top_word, top_word_score, created_at, entries
FROM (SELECT *, row_number() OVER (PARTITION BY player_name, attempt_date ORDER BY score DESC, created_at, id) AS rn,
             count(*) OVER (PARTITION BY player_name, attempt_date) AS entries
      FROM scores WHERE game_mode = 'daily_challenge' AND player_name IS NOT NULL
        AND attempt_date IS NOT NULL AND score IS NOT NULL)
WHERE rn = 1
"""

TOP_SCORES_SQL = """
SELECT game_mode, CAST(position AS INTEGER) AS position, id, player_name, score, words_used, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_mode ORDER BY score DESC, created_at, id) AS position
      FROM scores WHERE score IS NOT NULL AND game_mode IN ('daily_challenge', 'free_play'))
WHERE position <= 10
"""

TOP_PLAYERS_SQL = """
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY score DESC, created_at, id) AS rn
                 FROM scores WHERE game_mode = 'free_play' AND player_name IS NOT NULL AND score IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, created_at, id) AS INTEGER) AS position,
       player_name, id, score, words_used, max_chain_multiplier, created_at
FROM best ORDER BY score DESC, created_at, id LIMIT 20
"""

TOP_PLAYERS_POOL_SQL = """
WITH pool AS (
  SELECT * FROM scores WHERE game_mode = 'free_play' AND player_name IS NOT NULL AND score IS NOT NULL
  ORDER BY score DESC, created_at, id LIMIT 50),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY score DESC, created_at, id) AS rn FROM pool)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, created_at, id) AS INTEGER) AS position,
       player_name, id, score, words_used, max_chain_multiplier, created_at
FROM firsts ORDER BY score DESC, created_at, id LIMIT 20
"""

RECENT_ENTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
       id, player_name, score, words_used, game_mode, game_duration_seconds, max_chain_multiplier, created_at, updated_at
FROM scores ORDER BY created_at DESC, id LIMIT 20
"""

PUBLISH_DAILY_BOARDS_SQL = """
WITH d AS (SELECT * FROM scores WHERE game_mode = 'daily_challenge' AND score IS NOT NULL AND attempt_date IS NOT NULL)
SELECT attempt_date, board, CAST(position AS INTEGER) AS position, id, player_name, score, words_used, top_word_score, created_at
FROM (
  SELECT *, 'daily' AS board,
         row_number() OVER (PARTITION BY attempt_date ORDER BY score DESC, words_used ASC NULLS LAST, created_at, id) AS position
  FROM d
  UNION ALL
  SELECT *, 'efficiency' AS board,
         row_number() OVER (PARTITION BY attempt_date ORDER BY words_used ASC NULLS LAST, top_word_score DESC NULLS FIRST, created_at, id) AS position
  FROM d)
WHERE position <= 10
"""


def daily_top(spark: SparkSession, root: str, day: str = BOARD_DAY, k: int = 10) -> DataFrame:
    """Top ten of one day's daily challenge (the flagship board)."""
    return boards.daily_top(load(spark, root, "scores"), day, k)


def daily_board(spark: SparkSession, root: str, day: str = BOARD_DAY) -> DataFrame:
    """Every daily row of one day in DAILY order with its position (a player may repeat)."""
    return boards.daily_board(load(spark, root, "scores"), day)


def efficiency_top(spark: SparkSession, root: str, day: str = BOARD_DAY, k: int = 20) -> DataFrame:
    """The on-screen daily board: fewest words first, then best top word; score is ignored."""
    return boards.efficiency_top(load(spark, root, "scores"), day, k)


def rank_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Row number of every scored row within its stored mode label, in SCORE order."""
    return boards.rank_by_mode(load(spark, root, "scores"))


def rank_all_time(spark: SparkSession, root: str) -> DataFrame:
    """One SCORE ranking per board (free play, and the whole daily table across all dates)."""
    return boards.rank_all_time(load(spark, root, "scores"))


def personal_best(spark: SparkSession, root: str) -> DataFrame:
    """Each player's whole best row per mode (names and modes compared exactly)."""
    return boards.personal_best(load(spark, root, "scores"))


def daily_personal_best(spark: SparkSession, root: str) -> DataFrame:
    """Each player's best daily row per day, with how many daily rows they had that day."""
    return boards.daily_personal_best(load(spark, root, "scores"))


def top_scores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` rows of each current mode in SCORE order; a player may appear several times."""
    return boards.top_scores(load(spark, root, "scores"), k)


def top_players(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """All-time player board: every player's best free-play row, the best ``k`` players."""
    return boards.top_players(load(spark, root, "scores"), k)


def top_players_pool(spark: SparkSession, root: str, pool: int = 50, k: int = 20) -> DataFrame:
    """The client's board: best row per player among only the ``pool`` highest rows."""
    return boards.top_players_pool(load(spark, root, "scores"), pool, k)


def recent_entries(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The newest ``k`` rows of any mode, newest first."""
    return boards.recent_entries(load(spark, root, "scores"), k)


def localize_times(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest ``k`` rows with their instant as UTC and as ``zone`` wall-clock time."""
    return boards.localize_times(load(spark, root, "scores"), k)


def annotate_board(spark: SparkSession, root: str, k: int = 20, viewer: str = VIEWER) -> DataFrame:
    """Display columns for a player board: medal, flags and formatted numbers."""
    board = boards.player_board(load(spark, root, "scores"), k)
    return boards.annotate_board(board, viewer)


def publish_daily_boards(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Write both daily boards of every day, one folder per day, and return what was written.

    Days are written with dynamic partition overwrite, so publishing a day
    again replaces only that day's boards.
    """
    out = out or fresh_output_dir(spark, "daily_boards")
    result = boards.daily_boards_per_day(load(spark, root, "scores"), k)
    write_daily_boards(result, out)
    return read_daily_boards(spark, out)


def write_daily_boards(result: DataFrame, out: str) -> None:
    """Write boards into one folder per day, replacing only the days present in ``result``."""
    (partitioned_write(result, ["attempt_date"]).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(out))


def read_daily_boards(spark: SparkSession, out: str) -> DataFrame:
    """Read published daily boards back with their declared types."""
    df = spark.read.schema(
        "board string, position int, id bigint, player_name string, score int, words_used int, "
        "top_word_score int, created_at timestamp, attempt_date date").parquet(out)
    return df.select("attempt_date", "board", "position", "id", "player_name", "score", "words_used",
                     "top_word_score", "created_at")

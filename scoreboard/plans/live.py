"""Runnable live jobs: each reads its table as a stream and runs it to the end.

``out`` holds the job's checkpoint and output; pass the same folder again to
resume.  ``max_files_per_trigger`` splits a folder of files into several
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard import schemas
from scoreboard.plans.common import SEED_SALT, load
from scoreboard.session import ensure_utc, fresh_output_dir
from scoreboard.sources.tables import table_path
from scoreboard.streaming import live
from scoreboard.streaming.runner import read_stream

STREAM_DAILY_ADMISSION_SQL = """
SELECT player_name, attempt_date, submission_id, score, words_used, received_at FROM (
  SELECT playerName AS player_name, CAST(received_at AS DATE) AS attempt_date, submission_id, score,
         wordsUsed AS words_used, received_at,
         row_number() OVER (PARTITION BY playerName, CAST(received_at AS DATE) ORDER BY received_at, submission_id) AS rn
  FROM (SELECT DISTINCT * FROM submissions)
  WHERE gameMode = 'daily_challenge' AND playerName IS NOT NULL AND score IS NOT NULL)
WHERE rn = 1
"""

STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT submission_id) AS submissions,
       count(DISTINCT playerName) AS players
FROM submissions GROUP BY 1
"""

STREAM_TOP_PLAYERS_SQL = """
WITH c AS (
  SELECT player_name, score AS s, created_at AS t FROM scores
  WHERE game_mode = 'free_play' AND player_name IS NOT NULL AND score IS NOT NULL
  UNION ALL
  SELECT playerName, score, received_at FROM submissions
  WHERE gameMode = 'free_play' AND playerName IS NOT NULL AND score IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY s DESC, t) AS rn FROM c) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY s DESC, t, player_name) AS INTEGER) AS position, player_name,
       s AS best_score, t AS achieved_at
FROM b ORDER BY s DESC, t, player_name LIMIT 20
"""


def _source(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    ensure_utc(spark)
    return read_stream(spark, table_path(root, name), schemas.TABLES[name], max_files)


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else fresh_output_dir(spark, job)


def stream_ingest_submissions(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Live submission ingest: normalize, validate, quarantine and append payloads as they arrive."""
    return live.stream_ingest_submissions(spark, _source(spark, root, "submissions", max_files_per_trigger),
                                          _out(spark, "stream_ingest_submissions", out))


def stream_daily_admission(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Live admission of the earliest daily score per player and UTC day, whatever the arrival order."""
    return live.stream_daily_admission(spark, _source(spark, root, "submissions", max_files_per_trigger),
                                       _out(spark, "stream_daily_admission", out))


def stream_hourly_activity(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Live distinct submissions and players per UTC hour; late rows count in their own hour."""
    return live.stream_hourly_activity(spark, _source(spark, root, "submissions", max_files_per_trigger),
                                       _out(spark, "stream_hourly_activity", out))


def stream_top_players(spark: SparkSession, root: str, out: str | None = None, k: int = 20,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Live free-play top-k player board, one snapshot per batch, starting from the stored board."""
    return live.stream_top_players(spark, _source(spark, root, "submissions", max_files_per_trigger),
                                   load(spark, root, "scores"), _out(spark, "stream_top_players", out), k)


def stream_chain_scores(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Live chain scoring per game with running totals, exact under late and repeated events."""
    return live.stream_chain_scores(spark, _source(spark, root, "plays", max_files_per_trigger),
                                    load(spark, root, "word_list"), _out(spark, "stream_chain_scores", out))


def stream_attempts(spark: SparkSession, root: str, out: str | None = None, salt: str = SEED_SALT,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Live outcomes of daily-challenge start and complete calls, keeping the attempts table current."""
    return live.stream_attempts(spark, _source(spark, root, "attempt_events", max_files_per_trigger),
                                load(spark, root, "attempts"), _out(spark, "stream_attempts", out), salt)

"""Runnable report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import reports
from scoreboard.plans.common import NOW, SEED_SALT, VIEWER, load
from scoreboard.schemas import TABLES

# Whitespace set used by the reference SQL below: space, tab, newline, carriage return, vertical tab, form feed.
_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_BAD_NAME_SQL = ("(player_name IS NOT NULL AND (regexp_matches(player_name, '[^A-Za-z0-9 ' || chr(9) || chr(10) || chr(13) "
                 "|| chr(11) || chr(12) || '_-]') OR length(player_name) = 0 OR length(player_name) > 50))")
_ISSUE_SQL = """CASE WHEN player_name IS NULL OR player_name = '' THEN 'NULL_OR_EMPTY_NAME'
            WHEN score <= 0 THEN 'INVALID_SCORE'
            WHEN game_mode IS NOT NULL AND game_mode NOT IN ('daily_challenge', 'free_play') THEN 'INVALID_MODE' END"""

PLAYER_STATS_SQL = """
SELECT player_name, count(*) AS entries, min(created_at) AS first_at, max(created_at) AS last_at,
       avg(score) AS avg_score, max(score) AS best_score
FROM scores GROUP BY player_name
"""

DUPLICATE_ATTEMPTS_SQL = """
SELECT player_name, attempt_date, count(*) AS entries FROM scores
WHERE game_mode = 'daily_challenge' GROUP BY player_name, attempt_date HAVING count(*) > 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS submissions, count(DISTINCT player_name) AS players
FROM scores WHERE created_at >= TIMESTAMPTZ '2025-11-23 12:00:00+00' GROUP BY 1
"""

NAME_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(player_name) AS INTEGER) AS name_length, count(*) AS entries, min(player_name) AS sample_name
FROM scores GROUP BY 1
"""

DAILY_PARTICIPANTS_SQL = """
SELECT attempt_date, count(*) AS participants, count(DISTINCT player_name) AS players
FROM scores WHERE game_mode = 'daily_challenge' GROUP BY attempt_date
"""

HIGH_SCORES_SQL = """
SELECT player_name, CAST(greatest(coalesce(max(score), 0), 0) AS INTEGER) AS best_score
FROM scores WHERE game_mode = 'free_play' AND player_name IS NOT NULL GROUP BY player_name
"""

SUMMARY_METRICS_SQL = """
SELECT 'Total Entries' AS metric, count(*) AS value FROM scores
UNION ALL SELECT 'Unique Players', count(DISTINCT player_name) FROM scores
UNION ALL SELECT 'Daily Challenge Entries', count(*) FROM scores WHERE game_mode = 'daily_challenge'
UNION ALL SELECT 'Free Play Entries', count(*) FROM scores WHERE game_mode = 'free_play'
UNION ALL SELECT 'Entries Today', count(*) FROM scores WHERE CAST(created_at AS DATE) = DATE '2025-11-30'
UNION ALL SELECT 'Entries This Week', count(*) FROM scores WHERE created_at >= TIMESTAMPTZ '2025-11-23 12:00:00+00'
"""

TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLES)

AUDIT_ENTRIES_SQL = f"""
SELECT id, player_name, score, game_mode, created_at, issue FROM (
  SELECT *, {_ISSUE_SQL} AS issue FROM scores) WHERE issue IS NOT NULL
"""

AUDIT_NAMES_SQL = f"""
SELECT id, player_name, score, game_mode, created_at, CAST(length(player_name) AS INTEGER) AS name_length,
       CAST(CASE WHEN length(player_name) = 0 THEN 0 ELSE unicode(player_name) END AS INTEGER) AS first_code_point
FROM scores WHERE {_BAD_NAME_SQL}
"""

QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT {_ISSUE_SQL} AS issue, {_BAD_NAME_SQL} AS bad FROM scores)
SELECT 'null_or_empty_name' AS "check", count(*) FILTER (WHERE issue = 'NULL_OR_EMPTY_NAME') AS failing FROM t
UNION ALL SELECT 'invalid_score', count(*) FILTER (WHERE issue = 'INVALID_SCORE') FROM t
UNION ALL SELECT 'invalid_mode', count(*) FILTER (WHERE issue = 'INVALID_MODE') FROM t
UNION ALL SELECT 'bad_name', count(*) FILTER (WHERE bad) FROM t
UNION ALL SELECT 'duplicate_daily_pairs', count(*) FROM (
  SELECT player_name, attempt_date FROM scores WHERE game_mode = 'daily_challenge'
  GROUP BY player_name, attempt_date HAVING count(*) > 1)
"""

FILTER_SCORES_SQL = """
SELECT * FROM scores WHERE game_mode = 'free_play' AND player_name = 'qa_autoplay' AND score > 500
  AND created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
"""

WITH_DAILY_SEED_SQL = """
SELECT id, attempt_date, substr(md5(strftime(attempt_date, '%Y-%m-%d') || 'demo_salt'), 1, 10) AS seed FROM scores
"""

WITH_EPOCH_SEED_SQL = """
SELECT id, attempt_date, CAST(epoch(CAST(attempt_date AS TIMESTAMP)) AS BIGINT) AS epoch_seed FROM scores
"""

DAILY_SUMMARY_SQL = """
WITH d AS (SELECT * FROM scores WHERE game_mode = 'daily_challenge' AND score IS NOT NULL AND attempt_date IS NOT NULL),
agg AS (SELECT attempt_date, count(*) AS participants, count(DISTINCT player_name) AS players FROM d GROUP BY 1),
rep AS (SELECT attempt_date, count(*) AS repeat_pairs FROM (
          SELECT attempt_date, player_name FROM d GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
w AS (SELECT attempt_date, id AS winner_id, score AS winner_score FROM (
        SELECT *, row_number() OVER (PARTITION BY attempt_date ORDER BY score DESC, words_used ASC NULLS LAST, created_at, id) rn FROM d)
      WHERE rn = 1),
e AS (SELECT attempt_date, id AS efficiency_winner_id FROM (
        SELECT *, row_number() OVER (PARTITION BY attempt_date ORDER BY words_used ASC NULLS LAST, top_word_score DESC NULLS FIRST, created_at, id) rn FROM d)
      WHERE rn = 1)
SELECT agg.attempt_date, participants, players, coalesce(repeat_pairs, 0) AS repeat_pairs, winner_id, winner_score,
       efficiency_winner_id
FROM agg JOIN w USING (attempt_date) JOIN e USING (attempt_date) LEFT JOIN rep USING (attempt_date)
"""

PLAYER_PROFILES_SQL = """
WITH p AS (
  SELECT player_name, count(*) AS entries,
         count(*) FILTER (WHERE game_mode = 'daily_challenge') AS daily_entries,
         count(*) FILTER (WHERE game_mode = 'free_play') AS free_play_entries,
         count(DISTINCT attempt_date) FILTER (WHERE game_mode = 'daily_challenge') AS days_played,
         max(score) FILTER (WHERE game_mode = 'daily_challenge') AS best_daily,
         max(score) FILTER (WHERE game_mode = 'free_play') AS best_free_play,
         min(created_at) AS first_at, max(created_at) AS last_at
  FROM scores WHERE player_name IS NOT NULL GROUP BY player_name)
SELECT player_name, entries, daily_entries, free_play_entries, days_played, best_daily, best_free_play,
       CASE WHEN best_free_play IS NOT NULL THEN 1 + (SELECT count(*) FROM scores s
            WHERE s.game_mode = 'free_play' AND s.score > p.best_free_play) END AS all_time_rank,
       first_at, last_at
FROM p
"""

NAME_COLLISIONS_SQL = f"""
WITH n AS (SELECT player_name, count(*) AS c FROM scores WHERE player_name IS NOT NULL GROUP BY 1)
SELECT lower(trim(player_name, {_WS_SQL})) AS name_key, count(*) AS variants, sum(c)::BIGINT AS entries,
       list_sort(list(player_name)) AS names
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

SEED_AUDIT_SQL = """
SELECT attempt_date,
       CASE WHEN daily_seed IS NULL THEN 'null' WHEN daily_seed = '' THEN 'empty' WHEN daily_seed = '0' THEN 'zero'
            WHEN daily_seed = substr(md5(strftime(attempt_date, '%Y-%m-%d') || 'demo_salt'), 1, 10) THEN 'server'
            WHEN daily_seed = CAST(CAST(epoch(CAST(attempt_date AS TIMESTAMP)) AS BIGINT) AS VARCHAR) THEN 'epoch'
            ELSE 'other' END AS scheme,
       count(*) AS rows
FROM scores WHERE game_mode = 'daily_challenge' GROUP BY 1, 2
"""

FILTER_PARAMS = {"mode": "free_play", "player": VIEWER, "above": 500, "since": "2025-11-01T00:00:00Z"}


def player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per exact name (null names together): entries, first and last time, average and best score."""
    return reports.player_stats(load(spark, root, "scores"))


def duplicate_attempts(spark: SparkSession, root: str) -> DataFrame:
    """(name, day) pairs with more than one daily row: breaches of one attempt per day."""
    return reports.duplicate_attempts(load(spark, root, "scores"))


def hourly_activity(spark: SparkSession, root: str, now: str = NOW, days: int = 7) -> DataFrame:
    """Rows and distinct players per UTC hour from ``now`` minus ``days`` on (no upper bound)."""
    return reports.hourly_activity(load(spark, root, "scores"), now, days)


def approx_hourly_players(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct players per UTC hour over the whole table."""
    return reports.approx_hourly_players(load(spark, root, "scores"))


def name_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per name length in code points, with the smallest name of that length."""
    return reports.name_length_histogram(load(spark, root, "scores"))


def daily_participants(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows per day (a repeat player counts twice) and distinct players."""
    return reports.daily_participants(load(spark, root, "scores"))


def high_scores(spark: SparkSession, root: str) -> DataFrame:
    """Best free-play score per exact name, never below zero."""
    return reports.high_scores(load(spark, root, "scores"))


def summary_metrics(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Six headline counts as (metric, value) rows, from one aggregate."""
    return reports.summary_metrics(load(spark, root, "scores"), now)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One (table_name, row_count) row per table, repeated rows included."""
    return reports.table_counts({name: load(spark, root, name) for name in TABLES})


def audit_entries(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing name, a non-positive score or an unknown mode, with the first problem."""
    return reports.audit_entries(load(spark, root, "scores"))


def audit_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose name has characters outside the allowed set or a length outside 1..50."""
    return reports.audit_names(load(spark, root, "scores"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts per audit rule in one pass: (check, failing), five rows."""
    return reports.quality_report(load(spark, root, "scores"))


def filter_scores(spark: SparkSession, root: str, **params) -> DataFrame:
    """Rows matching every given predicate; names match exactly and nulls never match."""
    return reports.filter_scores(load(spark, root, "scores"), **(params or FILTER_PARAMS))


def with_daily_seed(spark: SparkSession, root: str, salt: str = SEED_SALT) -> DataFrame:
    """Each row's server daily seed: ten hex digits of MD5 of its date and the salt."""
    return reports.with_daily_seed(load(spark, root, "scores"), salt)


def with_epoch_seed(spark: SparkSession, root: str) -> DataFrame:
    """Each row's epoch-seconds daily seed: seconds to midnight UTC of its date."""
    return reports.with_epoch_seed(load(spark, root, "scores"))


def seed_audit(spark: SparkSession, root: str, salt: str = SEED_SALT) -> DataFrame:
    """Daily rows per day by the scheme their client-sent seed follows."""
    return reports.seed_audit(load(spark, root, "scores"), salt)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per challenge day: rows, players, repeat (name, day) groups, and both winners."""
    return reports.daily_summary(load(spark, root, "scores"))


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per exact name: activity, bests per mode, days played and all-time rank."""
    return reports.player_profiles(load(spark, root, "scores"))


def name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Name keys (trimmed, lower-cased) shared by two or more distinct exact names."""
    return reports.name_collisions(load(spark, root, "scores"))

"""Runnable lookup jobs: the board request log answered in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.expressions import DAILY_MODE
from scoreboard.operators import lookups
from scoreboard.plans.common import SEED_SALT, load

_DAY_SQL = "coalesce(request_date, CAST(requested_at AS DATE))"
_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

HAS_DAILY_SCORE_SQL = f"""
WITH r AS (SELECT request_id, player_name, {_DAY_SQL} AS day FROM board_requests WHERE kind = 'has_played_today'),
names AS (SELECT DISTINCT device_id, storage_value AS name FROM device_storage WHERE storage_key = 'player_name'),
flags AS (SELECT DISTINCT device_id, storage_key FROM device_storage
          WHERE starts_with(storage_key, 'daily_done:') AND storage_value = 'true'),
f AS (SELECT DISTINCT n.name, flags.storage_key FROM flags JOIN names n USING (device_id)),
t AS (SELECT r.*, EXISTS (SELECT 1 FROM f WHERE f.name = r.player_name
                          AND f.storage_key = 'daily_done:' || strftime(r.day, '%Y-%m-%d')) AS flagged,
             EXISTS (SELECT 1 FROM scores s WHERE s.game_mode = 'daily_challenge' AND s.player_name = r.player_name
                     AND s.attempt_date = r.day) AS on_board
      FROM r)
SELECT request_id, player_name, day, (flagged OR on_board) AS has_played,
       CASE WHEN flagged THEN 'local_flag' ELSE 'board' END AS source
FROM t
"""

HAS_STARTED_ATTEMPT_SQL = f"""
WITH r AS (SELECT request_id, player_name, {_DAY_SQL} AS day FROM board_requests WHERE kind = 'has_attempted'),
s AS (SELECT *, substr(md5(strftime(day, '%Y-%m-%d') || 'demo_salt'), 1, 10) AS seed FROM r)
SELECT request_id, player_name, day, seed,
       EXISTS (SELECT 1 FROM attempts a WHERE a.player_name = s.player_name AND a.attempt_date = s.day
               AND a.daily_seed = s.seed) AS has_attempted
FROM s
"""

NAME_TAKEN_SQL = f"""
WITH r AS (SELECT request_id, trim(player_name, {_WS_SQL}) AS candidate,
                  CASE WHEN game_mode = 'daily_challenge' THEN 'daily_challenge' ELSE 'free_play' END AS board_mode
           FROM board_requests WHERE kind = 'name_check')
SELECT request_id, candidate, board_mode,
       EXISTS (SELECT 1 FROM scores s WHERE s.game_mode = r.board_mode AND s.player_name IS NOT NULL
               AND lower(s.player_name) = lower(r.candidate)) AS taken
FROM r
"""

RANK_FOR_SCORE_SQL = """
SELECT request_id, score,
       CASE WHEN score IS NOT NULL THEN 1 + (SELECT count(*) FROM scores s
            WHERE s.game_mode = 'free_play' AND s.score > r.score) END AS rank
FROM board_requests r
WHERE kind = 'rank_for_score' AND game_mode IS DISTINCT FROM 'daily_challenge'
"""

EFFICIENCY_RANK_SQL = """
WITH r AS (SELECT request_id, CAST(requested_at AS DATE) AS day, score FROM board_requests
           WHERE kind = 'rank_for_score' AND game_mode = 'daily_challenge'),
d AS (SELECT * FROM scores WHERE game_mode = 'daily_challenge' AND score IS NOT NULL),
m AS (SELECT * FROM (
        SELECT r.request_id, d.id, d.words_used AS w, d.top_word_score AS x,
               row_number() OVER (PARTITION BY r.request_id ORDER BY d.words_used ASC NULLS LAST,
                                  d.top_word_score DESC NULLS FIRST, d.created_at, d.id) AS rn
        FROM r JOIN d ON d.attempt_date = r.day AND d.score = r.score) WHERE rn = 1)
SELECT r.request_id, r.day, r.score, m.id AS matched_id,
       CASE WHEN m.id IS NOT NULL THEN 1 + (SELECT count(*) FROM d WHERE d.attempt_date = r.day
                 AND (d.words_used < m.w OR (d.words_used = m.w AND d.top_word_score > m.x)))
            ELSE 1 + (SELECT count(*) FROM d WHERE d.attempt_date = r.day) END AS rank
FROM r LEFT JOIN m USING (request_id)
"""

PLAYER_STANDING_SQL = f"""
WITH r AS (SELECT request_id, player_name, {_DAY_SQL} AS day FROM board_requests WHERE kind = 'todays_standing'),
d AS (SELECT * FROM scores WHERE game_mode = 'daily_challenge' AND score IS NOT NULL),
b AS (SELECT * FROM (
        SELECT r.request_id, d.id, d.score, d.words_used, d.top_word, d.top_word_score, d.max_chain_multiplier,
               row_number() OVER (PARTITION BY r.request_id ORDER BY d.score DESC, d.created_at, d.id) AS rn
        FROM r JOIN d ON d.attempt_date = r.day AND d.player_name = r.player_name) WHERE rn = 1)
SELECT r.request_id, r.player_name, r.day, b.id IS NOT NULL AS found, b.score, b.words_used, b.top_word,
       b.top_word_score, b.max_chain_multiplier,
       CASE WHEN b.id IS NOT NULL THEN 1 + (SELECT count(*) FROM d WHERE d.attempt_date = r.day AND d.score > b.score) END AS rank,
       CASE WHEN b.id IS NOT NULL THEN (SELECT count(*) FROM d WHERE d.attempt_date = r.day) END AS participants
FROM r LEFT JOIN b USING (request_id)
"""

RANK_AT_SUBMISSION_SQL = """
WITH d AS (SELECT id, attempt_date, score, created_at FROM scores
           WHERE game_mode = 'daily_challenge' AND score IS NOT NULL AND attempt_date IS NOT NULL)
SELECT a.id, a.attempt_date, a.score,
       1 + (SELECT count(*) FROM d b WHERE b.attempt_date = a.attempt_date AND b.score > a.score
            AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.id < a.id))) AS rank,
       row_number() OVER (PARTITION BY a.attempt_date ORDER BY a.created_at, a.id) AS participants
FROM d a
"""

MERGE_HIGH_SCORES_SQL = """
WITH b AS (SELECT player_name, max(score) AS board_best FROM scores
           WHERE game_mode = 'free_play' AND player_name IS NOT NULL AND score IS NOT NULL GROUP BY 1),
c AS (SELECT substr(storage_key, 12) AS player_name,
             max(TRY_CAST(regexp_extract(storage_value, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER)) AS cached_best
      FROM device_storage
      WHERE starts_with(storage_key, 'high_score:') AND regexp_matches(storage_value, '^\\s*[+-]?[0-9]')
      GROUP BY 1)
SELECT coalesce(b.player_name, c.player_name) AS player_name, b.board_best, c.cached_best,
       CAST(greatest(coalesce(b.board_best, 0), coalesce(c.cached_best, 0), 0) AS INTEGER) AS best
FROM b FULL OUTER JOIN c ON b.player_name = c.player_name
"""

FLAG_HIGH_SCORES_SQL = """
WITH s AS (SELECT DISTINCT submission_id, playerName, score FROM submissions
           WHERE gameMode = 'free_play' AND playerName IS NOT NULL AND score IS NOT NULL),
b AS (SELECT player_name, max(score) AS best FROM scores
      WHERE game_mode = 'free_play' AND player_name IS NOT NULL GROUP BY 1)
SELECT submission_id, playerName AS player_name, score,
       CAST(greatest(coalesce(best, 0), 0) AS INTEGER) AS known_best,
       score > greatest(coalesce(best, 0), 0) AS is_high_score
FROM s LEFT JOIN b ON b.player_name = s.playerName
"""


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return lookups.requests_of(load(spark, root, "board_requests"), kind)


def has_daily_score(spark: SparkSession, root: str) -> DataFrame:
    """Whether each asked player has a daily score on the asked day; a saved browser flag answers first."""
    return lookups.has_daily_score(_requests(spark, root, "has_played_today"), load(spark, root, "scores"),
                                   load(spark, root, "device_storage"))


def has_started_attempt(spark: SparkSession, root: str, salt: str = SEED_SALT) -> DataFrame:
    """Whether each asked player opened the attempt for the asked day's seed, finished or not."""
    return lookups.has_started_attempt(_requests(spark, root, "has_attempted"), load(spark, root, "attempts"), salt)


def name_taken(spark: SparkSession, root: str) -> DataFrame:
    """Whether the trimmed candidate name is used (ignoring case) on the board of the asked mode."""
    return lookups.name_taken(_requests(spark, root, "name_check"), load(spark, root, "scores"))


def rank_for_score(spark: SparkSession, root: str) -> DataFrame:
    """All-time rank a score would get: 1 + free-play rows with a strictly higher score."""
    asked = _requests(spark, root, "rank_for_score").filter(~F.coalesce(F.col("game_mode") == DAILY_MODE, F.lit(False)))
    return lookups.rank_for_score(asked, load(spark, root, "scores"))


def efficiency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Daily rank in the on-screen order for a score: locate a row with it, count rows that beat it."""
    asked = _requests(spark, root, "rank_for_score").filter(F.col("game_mode") == DAILY_MODE)
    return lookups.efficiency_rank(asked, load(spark, root, "scores"))


def player_standing(spark: SparkSession, root: str) -> DataFrame:
    """Each asked player's best row of the asked day, competition rank by score, and participants."""
    return lookups.player_standing(_requests(spark, root, "todays_standing"), load(spark, root, "scores"))


def rank_at_submission(spark: SparkSession, root: str) -> DataFrame:
    """For each daily row: the rank and participant count its submitter saw when it was stored."""
    return lookups.rank_at_submission(load(spark, root, "scores"))


def merge_high_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each name's high score as the client shows it: greatest of board best, cached best and 0."""
    return lookups.merge_high_scores(load(spark, root, "scores"), load(spark, root, "device_storage"))


def flag_high_scores(spark: SparkSession, root: str) -> DataFrame:
    """Flag each new free-play submission that beats the player's best on the board (0 when none)."""
    return lookups.flag_high_scores(load(spark, root, "submissions"), load(spark, root, "scores"))


def answer_board_requests(spark: SparkSession, root: str, salt: str = SEED_SALT) -> DataFrame:
    """Answer every request of the log by its kind, in one job; unknown kinds get null answers."""
    return lookups.answer_board_requests(load(spark, root, "board_requests"), load(spark, root, "scores"),
                                         load(spark, root, "attempts"), salt)

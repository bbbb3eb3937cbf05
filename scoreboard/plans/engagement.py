"""Runnable jobs on streaks, retention, board leads, late submissions, unfinished attempts and disagreeing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import engagement
from scoreboard.plans.common import BOARD_DAY, load

DAILY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT player_name, attempt_date FROM scores
           WHERE game_mode = 'daily_challenge' AND player_name IS NOT NULL AND attempt_date IS NOT NULL),
s AS (SELECT *, attempt_date - CAST(row_number() OVER (PARTITION BY player_name ORDER BY attempt_date) AS INTEGER) AS run FROM d),
r AS (SELECT player_name, count(*) AS n, min(attempt_date) AS a, max(attempt_date) AS z FROM s GROUP BY player_name, run),
c AS (SELECT s.player_name, count(*) AS n FROM s JOIN r ON r.player_name = s.player_name AND s.attempt_date BETWEEN r.a AND r.z
      WHERE s.attempt_date <= DATE '2025-11-30' AND r.a <= DATE '2025-11-30' AND r.z >= DATE '2025-11-29' GROUP BY 1)
SELECT r.player_name, CAST(max(r.n) AS INTEGER) AS longest_streak, CAST(arg_min(r.a, (-r.n, r.a)) AS DATE) AS longest_from,
       CAST(coalesce(any_value(c.n), 0) AS INTEGER) AS current_streak
FROM r LEFT JOIN c USING (player_name) GROUP BY r.player_name
"""

PLAYER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT player_name, CAST(date_trunc('week', created_at) AS DATE) AS week FROM scores WHERE player_name IS NOT NULL),
c AS (SELECT player_name, min(week) AS cohort_week FROM w GROUP BY 1),
p AS (SELECT cohort_week, count(*) AS players FROM c GROUP BY 1),
g AS (SELECT cohort_week, players, CAST(unnest(range(0, (SELECT (max(week) - cohort_week) // 7 + 1 FROM w))) AS INTEGER) AS weeks_since FROM p)
SELECT g.cohort_week, g.weeks_since, g.players, count(w.week) AS active, count(w.week) / g.players AS share
FROM g JOIN c USING (cohort_week) LEFT JOIN w ON w.player_name = c.player_name AND w.week = g.cohort_week + 7 * g.weeks_since
GROUP BY 1, 2, 3
"""

RECONCILE_DAILY_ATTEMPTS_SQL = """
WITH a AS (SELECT player_name, attempt_date, count(*) AS attempts, count(*) FILTER (completed) AS completed FROM attempts GROUP BY 1, 2),
d AS (SELECT * FROM scores WHERE game_mode = 'daily_challenge' AND player_name IS NOT NULL AND attempt_date IS NOT NULL),
b AS (SELECT player_name, attempt_date, count(*) AS board_rows FROM d GROUP BY 1, 2),
j AS (SELECT player_name, attempt_date, coalesce(attempts, 0) AS attempts, coalesce(completed, 0) AS completed,
             coalesce(board_rows, 0) AS board_rows FROM a FULL JOIN b USING (player_name, attempt_date))
SELECT * FROM (SELECT *, CASE
    WHEN board_rows > 0 AND attempts = 0 THEN 'no_attempt' WHEN board_rows > 0 AND completed = 0 THEN 'not_completed'
    WHEN completed > 0 AND board_rows = 0 THEN 'not_on_board'
    WHEN board_rows > 0 AND NOT EXISTS (SELECT 1 FROM attempts x JOIN d USING (player_name, attempt_date, score)
        WHERE x.completed AND x.player_name = j.player_name AND x.attempt_date = j.attempt_date) THEN 'score_differs' END AS issue FROM j)
WHERE issue IS NOT NULL
"""

SUBMISSION_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT submission_id, received_at FROM submissions),
g AS (SELECT submission_id, any_value(ended_at) AS ended_at FROM submission_games GROUP BY 1),
l AS (SELECT CAST(received_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(ended_at)) / 1e6 AS seconds
      FROM s LEFT JOIN g USING (submission_id))
SELECT day, count(*) AS submissions, count(seconds) AS measured, quantile_disc(seconds, 0.5) AS p50, quantile_disc(seconds, 0.9) AS p90,
       quantile_disc(seconds, 0.95) AS p95, quantile_disc(seconds, 0.99) AS p99, max(seconds) AS max_seconds
FROM l GROUP BY day
"""


DAILY_COMPLETION_SQL = """
WITH t AS (SELECT *, CASE WHEN completed THEN (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 END AS seconds FROM attempts)
SELECT attempt_date, count(*) AS attempts, count(*) FILTER (completed IS NOT TRUE) AS unfinished,
       count(*) FILTER (completed IS NOT TRUE) / count(*) AS unfinished_share,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM t GROUP BY attempt_date
"""

SHARED_DEVICE_ATTEMPTS_SQL = """
WITH s AS (SELECT DISTINCT submission_id, deviceId AS device_id, CAST(received_at AS DATE) AS attempt_date, playerName AS name, score
           FROM submissions WHERE gameMode = 'daily_challenge' AND deviceId IS NOT NULL AND playerName IS NOT NULL AND score IS NOT NULL)
SELECT device_id, attempt_date, count(*) AS submissions, list_sort(list(DISTINCT name)) AS names, max(score) AS best_score
FROM s GROUP BY 1, 2 HAVING count(DISTINCT name) > 1
"""

LEAD_HISTORY_SQL = """
WITH r AS (SELECT *, CASE WHEN game_mode = 'daily_challenge' THEN attempt_date END AS board,
                  CASE WHEN game_mode = 'daily_challenge' THEN -coalesce(CAST(words_used AS BIGINT), 1099511627776) ELSE 0 END AS brevity
           FROM scores WHERE player_name IS NOT NULL AND score IS NOT NULL
           AND (game_mode = 'free_play' OR (game_mode = 'daily_challenge' AND attempt_date IS NOT NULL))),
m AS (SELECT *, max((score, brevity)) OVER (PARTITION BY game_mode, board ORDER BY created_at, id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM r)
SELECT id, game_mode, board AS attempt_date, CAST(row_number() OVER w AS INTEGER) AS lead_no, player_name, score,
       created_at AS led_from, lead(created_at) OVER w AS led_until
FROM m WHERE best IS NULL OR (score, brevity) > best WINDOW w AS (PARTITION BY game_mode, board ORDER BY created_at, id)
"""

PLAYER_SESSIONS_SQL = """
WITH g AS (SELECT player_name, created_at, id, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS rested
           FROM scores WHERE player_name IS NOT NULL WINDOW w AS (PARTITION BY player_name ORDER BY created_at, id)),
n AS (SELECT *, CAST(sum(CAST(rested AS INTEGER)) OVER (PARTITION BY player_name ORDER BY created_at, id) AS BIGINT) AS session_no FROM g)
SELECT player_name, session_no, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS games FROM n GROUP BY 1, 2
"""


def daily_streaks(spark: SparkSession, root: str, day: str = BOARD_DAY) -> DataFrame:
    """Each player's longest and current run of days in the daily challenge."""
    return engagement.daily_streaks(load(spark, root, "scores"), day)


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new players that came back in each later week."""
    return engagement.player_retention(load(spark, root, "scores"))


def reconcile_daily_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Players and days on which the attempts table and the daily board disagree."""
    return engagement.reconcile_attempts(load(spark, root, "attempts"), load(spark, root, "scores"))


def submission_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, percentiles of how late scores arrive after their game ended."""
    return engagement.submission_latency(load(spark, root, "submissions"), load(spark, root, "submission_games"))


def daily_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per challenge day, attempts opened but never finished, and how long finished ones took."""
    return engagement.daily_completion(load(spark, root, "attempts"))


def shared_device_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Devices that sent daily scores under several names on one day."""
    return engagement.shared_device_attempts(load(spark, root, "submissions"))


def lead_history(spark: SparkSession, root: str) -> DataFrame:
    """Who led each board, from when to when."""
    return engagement.lead_history(load(spark, root, "scores"))


def player_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How often and how long each player plays at a sitting."""
    return engagement.player_sessions(load(spark, root, "scores"))

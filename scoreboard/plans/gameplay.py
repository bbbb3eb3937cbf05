"""Runnable gameplay jobs: play and tap logs scored with the game's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import gameplay
from scoreboard.plans.common import load


REVIEW_WORD_LIST_SQL = """
WITH p AS (SELECT upper(word) AS word, game_id FROM (SELECT DISTINCT game_id, seq, word FROM plays WHERE kind = 'word' AND word IS NOT NULL)),
c AS (SELECT word, count(*) AS times_played, count(DISTINCT game_id) AS games FROM p GROUP BY 1),
l AS (SELECT DISTINCT word, true AS listed FROM word_list)
SELECT word, coalesce(listed, false) AS listed, coalesce(times_played, 0) AS times_played, coalesce(games, 0) AS games
FROM c FULL JOIN l USING (word)
"""

# Words as the tap log submits them, one row per hold.
_TAP_WORDS_SQL = """
WITH e AS (SELECT DISTINCT game_id, seq, kind, tile_id, letter FROM taps),
s AS (SELECT *, count(*) FILTER (kind = 'hold') OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             - CAST(kind = 'hold' AS INTEGER) AS slot FROM e),
f AS (SELECT game_id, slot, tile_id, min(seq) AS seq, arg_min(letter, seq) AS letter FROM s
      WHERE kind = 'tap' AND tile_id IS NOT NULL AND letter IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT game_id, h.seq AS hold_seq, upper(g.word) AS word FROM (SELECT * FROM s WHERE kind = 'hold') h
      JOIN (SELECT game_id, slot, string_agg(letter, '' ORDER BY seq) AS word FROM f GROUP BY 1, 2) g USING (game_id, slot) WHERE g.word <> '')
"""

LETTER_BALANCE_SQL = _TAP_WORDS_SQL + """
, u AS (SELECT unnest(string_split(word, '')) AS letter, word IN (SELECT word FROM word_list) AS known FROM w),
l AS (SELECT unnest(string_split(word, '')) AS letter FROM (SELECT DISTINCT word FROM word_list)),
p AS (SELECT chr(CAST(65 + i AS INTEGER)) AS letter, [9, 2, 0, 4, 12, 2, 3, 2, 9, 1, 1, 4, 2, 6, 8, 2, 1, 6, 4, 6, 4, 2, 2, 1, 2, 1][i + 1] AS pool_tiles
      FROM range(26) r(i))
SELECT letter, pool_tiles, (SELECT count(*) FROM u WHERE u.letter = p.letter) AS used,
       (SELECT count(*) FROM u WHERE u.letter = p.letter AND known) AS accepted, (SELECT count(*) FROM l WHERE l.letter = p.letter) AS listed
FROM p
"""


def running_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word or miss event with validity, multiplier, points and running totals."""
    return gameplay.running_scores(load(spark, root, "plays"), load(spark, root, "word_list"))


def summarize_games(spark: SparkSession, root: str) -> DataFrame:
    """The score submission each game's log would send."""
    return gameplay.summarize_games(load(spark, root, "plays"), load(spark, root, "word_list"))


def plays_to_board(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Score every game in the log and rank the games by final score (top ``k``)."""
    return gameplay.plays_to_board(load(spark, root, "plays"), load(spark, root, "word_list"), k)


def score_tap_words(spark: SparkSession, root: str) -> DataFrame:
    """Submitted words from the tap log, checked against the word list, with base points."""
    return gameplay.score_tap_words(load(spark, root, "taps"), load(spark, root, "word_list"))


def chain_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per game: valid words, chains formed, the longest chain, and why chains broke."""
    return gameplay.chain_statistics(load(spark, root, "plays"), load(spark, root, "word_list"))


def verify_submitted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each submitted score checked against the play log of its game."""
    return gameplay.verify_scores(load(spark, root, "submissions"), load(spark, root, "submission_games"), load(spark, root, "plays"),
                                  load(spark, root, "word_list"))


def review_word_list(spark: SparkSession, root: str) -> DataFrame:
    """How often each word is played, and whether it is listed."""
    return gameplay.review_word_list(load(spark, root, "plays"), load(spark, root, "word_list"))


def letter_balance(spark: SparkSession, root: str) -> DataFrame:
    """Tiles of each letter in the pool beside how often players use it and the word list needs it."""
    return gameplay.letter_balance(load(spark, root, "taps"), load(spark, root, "word_list"))


def missed_words(spark: SparkSession, root: str) -> DataFrame:
    """The best word players could have made from the tiles of each word they submitted."""
    return gameplay.missed_words(load(spark, root, "taps"), load(spark, root, "word_list"))

"""Fair ratings over days that yield unequal scores.

A score is modelled as a base, plus the skill of its player, plus the ease of its day.  Squared skills and eases are penalised, so
a player with few days is not rated by luck.  For given eases, the best skills follow from each player's own rows.  That
leaves one unknown per day, which conjugate gradients find in a few passes: each pass reads a row per player and adds up
one number per day.  Only these numbers, as many as the calendar has days, come to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.functions.expressions import DAILY_MODE
from scoreboard.operators.ranking import dense_codes, first_rows
from scoreboard.session import ensure_checkpoint_dir


def _constant(numbers: np.ndarray) -> Column:
    """An array constant, kept as one text however long it is."""
    return F.split(F.lit(",".join(map(repr, numbers.tolist()))), ",").cast("array<double>")


def _residuals(base: float, eases: np.ndarray, scored: bool = True) -> Column:
    """What ``base`` and ``eases`` leave of each of a player's scores; with ``scored`` false, of scores of 0."""
    ease = _constant(eases)
    return F.transform("results", lambda r: (r["score"] if scored else F.lit(0.0)) - F.lit(base) - F.get(ease, r["day"]))


def _skill(left: Column, penalty: float) -> Column:
    return F.aggregate(left, F.lit(0.0), lambda total, x: total + x) / (F.size(left) + F.lit(penalty))


def rate_players(scores: DataFrame, penalty: float = 5.0, precision: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """(ratings, eases) of the daily challenge: what each player scores on an average day, and what each day adds.

    Only a player's first row of a day counts.  Rows without a name, day or score are left out; an empty table gives two empty ones.
    """
    rows = scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("player_name").isNotNull() & F.col("attempt_date").isNotNull()
                         & F.col("score").isNotNull())
    ensure_checkpoint_dir(scores.sparkSession)
    days = dense_codes(rows, [F.col("attempt_date")], ["attempt_date"], name="day").checkpoint()
    # Days are bounded by the calendar, and so is the array of each player.
    players = first_rows(rows, ["player_name", "attempt_date"], F.struct("created_at", "id"), ["score"]) \
        .join(F.broadcast(days), "attempt_date").groupBy("player_name") \
        .agg(F.collect_list(F.struct("day", F.col("score").cast("double").alias("score"))).alias("results")).checkpoint()
    played = players.select(F.explode("results").alias("r")).groupBy("r.day").agg(F.count(F.lit(1)), F.sum("r.score")).collect()
    counts, sums = np.zeros(len(played)), np.zeros(len(played))
    for day, count, total in played:
        counts[day], sums[day] = count, total

    def slope(at: np.ndarray, scored: bool) -> np.ndarray:
        """How the error falls along the base and each ease, with the best skills for them."""
        left = players.select(_residuals(float(at[0]), at[1:], scored).alias("left"), "results") \
            .select("results", "left", _skill(F.col("left"), penalty).alias("skill"))
        by_day = left.select(F.explode(F.arrays_zip(F.col("results.day").alias("day"), "left")).alias("r"), "skill") \
            .groupBy("r.day").agg(F.sum(F.col("r.left") - F.col("skill"))).collect()
        falls = np.zeros(len(at))
        for day, fall in by_day:
            falls[day + 1] = fall
        falls[0] = falls.sum()
        falls[1:] -= penalty * at[1:]
        return falls

    found = np.zeros(len(played) + 1)
    if played:
        found[0] = sums.sum() / counts.sum()
        scale = np.concatenate([[counts.sum()], counts + penalty])
        rest = slope(found, True)
        step = rest / scale
        size = first = rest @ step
        while size > precision ** 2 * max(first, 1.0):
            curve = -slope(step, False)
            length = size / (step @ curve)
            found, rest = found + length * step, rest - length * curve
            size, before = rest @ (rest / scale), size
            step = rest / scale + size / before * step
    base, eases = float(found[0]), found[1:]
    ratings = players.select("player_name", F.size("results").cast("long").alias("days"),
                             (F.lit(base) + _skill(_residuals(base, eases), penalty)).alias("rating"))
    return ratings, days.select("attempt_date", F.get(_constant(eases), F.col("day")).alias("ease"))

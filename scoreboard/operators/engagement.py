"""How players keep to the game, and whether its records of them agree.

Every job first reduces rows to distinct days, weeks or scores of a player inside
each task, so an account with very many rows costs no more than its calendar.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.functions.expressions import DAILY_MODE, FREE_PLAY_MODE, date_literal, utc_date
from scoreboard.operators.ranking import in_blocks, rank_rows


def _daily_rows(scores: DataFrame) -> DataFrame:
    return scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("player_name").isNotNull() & F.col("attempt_date").isNotNull())


def daily_streaks(scores: DataFrame, day: str) -> DataFrame:
    """Each player's longest run of consecutive days in the daily challenge, and the one that still counts on ``day``.

    A run still counts if it reaches ``day`` or the day before.  Days after ``day`` count for the longest run only.
    """
    days = _daily_rows(scores).select("player_name", "attempt_date").distinct()
    # Consecutive days keep their distance from their number, which therefore names the run.
    number = F.row_number().over(Window.partitionBy("player_name").orderBy("attempt_date"))
    runs = days.withColumn("run", F.date_sub("attempt_date", number)).groupBy("player_name", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("attempt_date").alias("start"), F.max("attempt_date").alias("end"))
    today = date_literal(day)
    so_far = F.when((F.col("start") <= today) & (F.col("end") >= F.date_sub(today, 1)),
                    F.datediff(F.least("end", today), "start") + 1).otherwise(0)
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "start"))
    return runs.groupBy("player_name").agg(best.alias("best"), F.max(so_far).cast("int").alias("current_streak")).select(
        "player_name", (-F.col("best.shorter")).alias("longest_streak"), F.col("best.start").alias("longest_from"), "current_streak")


def player_retention(scores: DataFrame) -> DataFrame:
    """Of the players who first appeared in a week, how many had a row in each week since.

    Weeks start on Monday, UTC.  Every week up to the latest one has a row, with players or without.
    """
    week = F.trunc(utc_date("created_at"), "week")
    players = scores.filter("player_name is not null").groupBy("player_name").agg(F.collect_set(week).alias("weeks"))
    active = players.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")) \
        .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is at most a row for every two weeks.
    latest = F.max("week").over(Window.partitionBy())
    cohorts = active.withColumn("latest", latest).filter("week = cohort_week").select(
        "cohort_week", F.col("active").alias("players"),
        F.explode(F.expr("sequence(0, int(datediff(latest, cohort_week) div 7))")).alias("weeks_since"))
    returned = F.coalesce("active", F.lit(0))
    return cohorts.withColumn("week", F.date_add("cohort_week", F.col("weeks_since") * 7)) \
        .join(active, ["cohort_week", "week"], "left") \
        .select("cohort_week", "weeks_since", "players", returned.alias("active"), (returned / F.col("players")).alias("share"))


def reconcile_attempts(attempts: DataFrame, scores: DataFrame) -> DataFrame:
    """Players and days on which attempts and daily board disagree, with the first issue that applies.

    Both tables are reduced to counts per player, day and score, so a score on both sides shows as one row with both counts.
    """
    def side(rows: DataFrame, attempt: int, completed: Column, board: int) -> DataFrame:
        return rows.select("player_name", "attempt_date", "score", F.lit(attempt).alias("a"), completed.cast("int").alias("c"),
                           F.lit(board).alias("b"))

    done = F.coalesce("completed", F.lit(False))
    both = side(attempts, 1, done, 0).unionByName(side(_daily_rows(scores), 0, F.lit(False), 1))
    by_score = both.groupBy("player_name", "attempt_date", "score").agg(*[F.sum(c).alias(c) for c in "acb"])
    same = F.bool_or(F.col("score").isNotNull() & (F.col("c") > 0) & (F.col("b") > 0))
    pairs = by_score.groupBy("player_name", "attempt_date").agg(
        F.sum("a").alias("attempts"), F.sum("c").alias("completed"), F.sum("b").alias("board_rows"), same.alias("same"))
    on_board, finished = F.col("board_rows") > 0, F.col("completed") > 0
    issue = F.when(on_board & (F.col("attempts") == 0), "no_attempt").when(on_board & ~finished, "not_completed") \
        .when(finished & ~on_board, "not_on_board").when(on_board & ~F.col("same"), "score_differs")
    return pairs.withColumn("issue", issue).filter("issue is not null").drop("same")


def day_percentiles(rows: DataFrame, names: Mapping[str, int]) -> DataFrame:
    """Rows (day, ...) with exact percentiles of ``seconds`` over the rows (id, day, seconds), nulls left aside.

    ``names`` gives the percentage of each column.  A percentile is the value at its position when the day is sorted, so it always
    occurred.  The sort is spread over all tasks, however much of the table one day holds.  ``counted`` and ``measured`` are the day's
    rows and those with a value, ``longest`` is the greatest one.
    """
    # With nulls last, the measured ones take the first positions.
    placed = rank_rows(rows, ["day"], [F.col("seconds").asc_nulls_last(), F.col("id")], name="position")
    days = placed.groupBy("day").agg(F.count(F.lit(1)).alias("counted"), F.count("seconds").alias("measured"),
                                     F.max("seconds").alias("longest"))
    wanted = days.select(F.col("day").alias("of"), *[F.expr(f"(measured * {p} + 99) div 100").alias(c) for c, p in names.items()])
    at = placed.join(wanted, F.col("day") == F.col("of")).filter(F.col("position").isin(*[F.col(c) for c in names])) \
        .groupBy("day").agg(*[F.max(F.when(F.col("position") == F.col(c), F.col("seconds"))).alias(c) for c in names])
    return days.join(at, "day", "left")


def _seconds(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def submission_latency(submissions: DataFrame, games: DataFrame) -> DataFrame:
    """Per UTC day, percentiles of the seconds from a game's end to the arrival of its score.

    Latencies below zero, from clocks ahead, count as they are.
    """
    ended = games.dropDuplicates(["submission_id"]).select("submission_id", "ended_at")
    rows = submissions.select("submission_id", "received_at").dropDuplicates(["submission_id"]).join(ended, "submission_id", "left") \
        .select(F.col("submission_id").alias("id"), utc_date("received_at").alias("day"), _seconds("ended_at", "received_at").alias("seconds"))
    return day_percentiles(rows, {"p50": 50, "p90": 90, "p95": 95, "p99": 99}).select(
        "day", F.col("counted").alias("submissions"), "measured", "p50", "p90", "p95", "p99", F.col("longest").alias("max_seconds"))


def daily_completion(attempts: DataFrame) -> DataFrame:
    """Per challenge day, the attempts never finished, and how long the finished ones took."""
    took = F.when(F.col("completed"), _seconds("created_at", "updated_at"))
    rows = attempts.select("id", F.col("attempt_date").alias("day"), took.alias("seconds"))
    unfinished = F.col("counted") - F.col("measured")
    return day_percentiles(rows, {"median_seconds": 50, "p90_seconds": 90}).select(
        F.col("day").alias("attempt_date"), F.col("counted").alias("attempts"), unfinished.alias("unfinished"),
        (unfinished / F.col("counted")).alias("unfinished_share"), "median_seconds", "p90_seconds")


def shared_device_attempts(submissions: DataFrame) -> DataFrame:
    """Devices that sent daily scores under several exact names on one UTC day."""
    sent = submissions.filter((F.col("gameMode") == DAILY_MODE) & F.col("deviceId").isNotNull() & F.col("playerName").isNotNull()
                              & F.col("score").isNotNull()).dropDuplicates(["submission_id"])
    by_name = sent.groupBy(F.col("deviceId").alias("device_id"), utc_date("received_at").alias("attempt_date"), "playerName") \
        .agg(F.count(F.lit(1)).alias("sent"), F.max("score").alias("best"))
    return by_name.groupBy("device_id", "attempt_date").agg(
        F.sum("sent").alias("submissions"), F.array_sort(F.collect_list("playerName")).alias("names"), F.max("best").alias("best_score")) \
        .filter(F.size("names") > 1)


def lead_history(scores: DataFrame, block_rows: int = 200_000) -> DataFrame:
    """Every row that took the lead of its board, and until when: the free-play board and each day's challenge.

    A row leads if it beats all earlier ones.  Boards are cut into blocks of consecutive arrivals.  The best of all
    earlier blocks is known from a row per block, so each block finds its own leads, and no task holds a whole board.
    """
    daily = F.col("game_mode") == DAILY_MODE
    board = F.when(daily, F.col("attempt_date"))
    # Fewer words only count on daily boards; a null is more than any number.
    strength = F.struct("score", F.when(daily, -F.coalesce(F.col("words_used").cast("long"), F.lit(1 << 40))).otherwise(F.lit(0)).alias("brevity"))
    rows = scores.filter(F.col("player_name").isNotNull() & F.col("score").isNotNull()
                         & ((F.col("game_mode") == FREE_PLAY_MODE) | (daily & F.col("attempt_date").isNotNull()))) \
        .select("id", "game_mode", board.alias("attempt_date"), "player_name", "score", "created_at", strength.alias("strength"))
    boards = ["game_mode", "attempt_date"]
    blocks = in_blocks(rows, boards, "created_at", "id", block_rows)
    before = F.max("best").over(Window.partitionBy(*boards).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    bests = blocks.groupBy(*boards, "_b").agg(F.max("strength").alias("best")).select(
        F.col("game_mode").alias("mode"), F.col("attempt_date").alias("date"), F.col("_b").alias("block"), before.alias("before"))
    so_far = F.max("strength").over(Window.partitionBy(*boards, "_b").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1))
    leads = blocks.withColumn("so_far", so_far) \
        .join(bests, (F.col("game_mode") == F.col("mode")) & F.col("attempt_date").eqNullSafe(F.col("date")) & (F.col("_b") == F.col("block"))) \
        .filter((F.col("so_far").isNull() | (F.col("strength") > F.col("so_far"))) & (F.col("before").isNull() | (F.col("strength") > F.col("before"))))
    # Leads are few, since each beats the last.
    order = Window.partitionBy(*boards).orderBy("created_at", "id")
    return leads.select("id", *boards, F.row_number().over(order).alias("lead_no"), "player_name", "score",
                        F.col("created_at").alias("led_from"), F.lead("created_at").over(order).alias("led_until"))


def player_sessions(scores: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each player's sittings: rows that follow one another within ``gap_minutes``.

    Rows within one span of that length always belong together, so they are first added up per span inside each task.
    An account that never rests then has at most a row per span of the calendar.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    spans = scores.filter("player_name is not null").groupBy("player_name", F.floor(F.unix_micros("created_at") / gap).alias("span")).agg(
        F.min("created_at").alias("start"), F.max("created_at").alias("end"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("player_name").orderBy("span")
    rested = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) > gap
    numbered = spans.withColumn("rested", F.coalesce(rested, F.lit(True)).cast("long")).withColumn("session_no", F.sum("rested").over(order))
    return numbered.groupBy("player_name", "session_no").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("rows").alias("games"))

"""Board lookups answered for a whole log of requests at once.

The game asks one question per call ("has this player played today?", "what
rank would this score get?").  Here every question is a row of a probe table
and all are answered by joins:

* existence checks first keep only the looked-up rows whose key was asked
  (a semi-join, map-side when the asked keys are small), then join against
  their distinct keys, so a player with thousands of rows matches once;
* rank questions never join probes to rows.  The rows are reduced to a
  histogram of distinct values, a running sum over the histogram gives "how
  many rows are better than this value", and probes join to that.  Only
  distinct values reach an ordered window, and their number is bounded by
  the value domain, not by the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.functions import orders
from scoreboard.functions.expressions import (
    DAILY_MODE, FREE_PLAY_MODE, WS_CHARS, daily_seed, request_day, strip_ws, utc_date)
from scoreboard.operators.ranking import arrival_number, count_prior_better, dense_codes, first_rows, order_stats
from scoreboard.operators.reports import strictly_higher_counts


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind)


def _daily_rows(scores: DataFrame) -> DataFrame:
    return scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("score").isNotNull())


def device_flags(storage: DataFrame) -> DataFrame:
    """(player_name, flag_key) pairs: a device whose saved name is ``player_name`` set ``flag_key`` to true."""
    names = storage.filter(F.col("storage_key") == "player_name") \
        .select("device_id", F.col("storage_value").alias("_name")).distinct()
    flags = storage.filter(F.col("storage_key").startswith("daily_done:") & (F.col("storage_value") == "true")) \
        .select("device_id", F.col("storage_key").alias("_flag_key")).distinct()
    return flags.join(names, "device_id").select("_name", "_flag_key").distinct()


def has_daily_score(requests: DataFrame, scores: DataFrame, storage: DataFrame | None = None,
                    day: Column | None = None) -> DataFrame:
    """Whether each asked player has a daily score on the asked day; a saved browser flag answers first."""
    day = day if day is not None else request_day()
    asked = requests.select("request_id", "player_name", day.alias("day"))
    wanted = asked.select(F.col("player_name").alias("_bn"), F.col("day").alias("_bd")).distinct()
    played = scores.filter(F.col("game_mode") == DAILY_MODE) \
        .select(F.col("player_name").alias("_bn"), F.col("attempt_date").alias("_bd")) \
        .join(wanted, ["_bn", "_bd"], "left_semi").distinct() \
        .withColumn("_on_board", F.lit(True))
    out = asked.join(played, (asked["player_name"] == played["_bn"]) & (asked["day"] == played["_bd"]), "left")
    on_board = F.coalesce(F.col("_on_board"), F.lit(False))
    if storage is not None:
        flags = device_flags(storage).withColumn("_flagged", F.lit(True))
        key = F.concat(F.lit("daily_done:"), F.date_format("day", "yyyy-MM-dd"))
        out = out.join(flags, (out["player_name"] == flags["_name"]) & (key == flags["_flag_key"]), "left")
        flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    else:
        flagged = F.lit(False)
    return out.select(
        "request_id", "player_name", "day",
        (flagged | on_board).alias("has_played"),
        F.when(flagged, F.lit("local_flag")).otherwise(F.lit("board")).alias("source"))


def has_started_attempt(requests: DataFrame, attempts: DataFrame, salt: str, day: Column | None = None) -> DataFrame:
    """Whether each asked player opened the attempt for the asked day's seed, finished or not."""
    day = day if day is not None else request_day()
    asked = requests.select("request_id", "player_name", day.alias("day")) \
        .withColumn("seed", daily_seed("day", salt))
    wanted = asked.select(F.col("player_name").alias("_an"), F.col("day").alias("_ad"),
                          F.col("seed").alias("_as")).distinct()
    opened = attempts.select(F.col("player_name").alias("_an"), F.col("attempt_date").alias("_ad"),
                             F.col("daily_seed").alias("_as")) \
        .join(wanted, ["_an", "_ad", "_as"], "left_semi").distinct().withColumn("_hit", F.lit(True))
    cond = (asked["player_name"] == opened["_an"]) & (asked["day"] == opened["_ad"]) & (asked["seed"] == opened["_as"])
    out = asked.join(opened, cond, "left")
    return out.select("request_id", "player_name", "day", "seed",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("has_attempted"))


def name_taken(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Whether the trimmed candidate name is used (ignoring case) on the board of the asked mode."""
    candidate = strip_ws("player_name")
    board_mode = F.when(F.col("game_mode") == DAILY_MODE, F.lit(DAILY_MODE)).otherwise(F.lit(FREE_PLAY_MODE))
    asked = requests.select("request_id", candidate.alias("candidate"), board_mode.alias("board_mode"))
    wanted = asked.select(F.col("board_mode").alias("_m"), F.lower("candidate").alias("_k")).distinct()
    used = scores.filter(F.col("game_mode").isin(DAILY_MODE, FREE_PLAY_MODE) & F.col("player_name").isNotNull()) \
        .select(F.col("game_mode").alias("_m"), F.lower("player_name").alias("_k")) \
        .join(wanted, ["_m", "_k"], "left_semi").distinct() \
        .withColumn("_hit", F.lit(True))
    cond = (asked["board_mode"] == used["_m"]) & (F.lower(asked["candidate"]) == used["_k"])
    out = asked.join(used, cond, "left")
    return out.select("request_id", "candidate", "board_mode", F.coalesce(F.col("_hit"), F.lit(False)).alias("taken"))


def rank_for_score(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """All-time rank a score would get: 1 + free-play rows with a strictly higher score."""
    free = scores.filter(F.col("game_mode") == FREE_PLAY_MODE).select("score")
    asked = requests.select("request_id", "score")
    counted = strictly_higher_counts(free, asked, "score", "score", "_higher")
    rank = F.when(F.col("score").isNotNull(), F.col("_higher") + F.lit(1)).cast("long")
    return counted.select("request_id", "score", rank.alias("rank"))


def efficiency_rank(requests: DataFrame, scores: DataFrame, day: Column | None = None) -> DataFrame:
    """Daily rank in the on-screen order for a score: locate a row with it, count rows that beat it.

    The located row is the first in EFFICIENCY order among the day's rows with
    that score; rows beating it have fewer words, or equal words and a higher
    top-word score (comparisons with null are false).  Unknown scores rank
    n + 1.  Counts come from two per-day histograms, never from row pairs.
    """
    day = day if day is not None else utc_date("requested_at")
    asked = requests.select("request_id", day.alias("day"), "score")
    rows = _daily_rows(scores).filter(F.col("attempt_date").isNotNull())
    wanted_days = asked.select(F.col("day").alias("attempt_date")).distinct()
    rows = rows.join(wanted_days, "attempt_date", "left_semi")

    located = first_rows(rows, ["attempt_date", "score"], orders.efficiency_key(),
                         ["id", "words_used", "top_word_score"])
    per_day = rows.groupBy("attempt_date").agg(F.count(F.lit(1)).alias("_n"))

    by_words = rows.filter(F.col("words_used").isNotNull()).groupBy("attempt_date", "words_used") \
        .agg(F.count(F.lit(1)).alias("_c"))
    fewer = Window.partitionBy("attempt_date").orderBy("words_used").rowsBetween(Window.unboundedPreceding, -1)
    words_lookup = by_words.select("attempt_date", "words_used",
                                   F.coalesce(F.sum("_c").over(fewer), F.lit(0)).alias("_fewer"))

    by_word_score = rows.filter(F.col("words_used").isNotNull() & F.col("top_word_score").isNotNull()) \
        .groupBy("attempt_date", "words_used", "top_word_score").agg(F.count(F.lit(1)).alias("_c"))
    higher = Window.partitionBy("attempt_date", "words_used").orderBy(F.col("top_word_score").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ws_lookup = by_word_score.select("attempt_date", "words_used", "top_word_score",
                                     F.coalesce(F.sum("_c").over(higher), F.lit(0)).alias("_higher"))

    loc = (located.join(words_lookup, ["attempt_date", "words_used"], "left")
           .join(ws_lookup, ["attempt_date", "words_used", "top_word_score"], "left")
           .select(F.col("attempt_date").alias("_d"), F.col("score").alias("_s"), F.col("id").alias("matched_id"),
                   (F.coalesce(F.col("_fewer"), F.lit(0)) + F.coalesce(F.col("_higher"), F.lit(0))).alias("_better")))
    out = asked.join(loc, (asked["day"] == loc["_d"]) & (asked["score"] == loc["_s"]), "left") \
        .join(per_day, asked["day"] == per_day["attempt_date"], "left")
    rank = F.when(F.col("matched_id").isNotNull(), F.col("_better") + F.lit(1)) \
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)) + F.lit(1)).cast("long")
    return out.select("request_id", "day", "score", "matched_id", rank.alias("rank"))


def player_standing(requests: DataFrame, scores: DataFrame, day: Column | None = None) -> DataFrame:
    """Each asked player's best row of the asked day, competition rank by score, and participants."""
    day = day if day is not None else request_day()
    asked = requests.select("request_id", "player_name", day.alias("day"))
    rows = _daily_rows(scores).filter(F.col("attempt_date").isNotNull())
    rows = rows.join(asked.select(F.col("day").alias("attempt_date")).distinct(), "attempt_date", "left_semi")
    best = first_rows(rows.filter(F.col("player_name").isNotNull()), ["attempt_date", "player_name"],
                      orders.score_key(), ["score", "words_used", "top_word", "top_word_score", "max_chain_multiplier"])
    hist = rows.groupBy("attempt_date", "score").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.partitionBy("attempt_date").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day_total = Window.partitionBy("attempt_date")
    score_lookup = hist.select("attempt_date", "score",
                               F.coalesce(F.sum("_c").over(above), F.lit(0)).alias("_higher"),
                               F.sum("_c").over(per_day_total).alias("_n"))
    standing = best.join(score_lookup, ["attempt_date", "score"], "left") \
        .select(F.col("attempt_date").alias("_d"), F.col("player_name").alias("_p"), "score", "words_used",
                "top_word", "top_word_score", "max_chain_multiplier",
                (F.col("_higher") + F.lit(1)).cast("long").alias("rank"), F.col("_n").cast("long").alias("participants"))
    out = asked.join(standing, (asked["day"] == standing["_d"]) & (asked["player_name"] == standing["_p"]), "left")
    return out.select("request_id", "player_name", "day", F.col("_d").isNotNull().alias("found"), "score",
                      "words_used", "top_word", "top_word_score", "max_chain_multiplier", "rank", "participants")


def score_codes(rows: DataFrame, name: str = "_code") -> DataFrame:
    """``rows`` with a dense code per distinct score: a higher score gets a smaller code."""
    codes = dense_codes(rows.filter(F.col("score").isNotNull()), [F.col("score").desc()], ["score"], name)
    return rows.join(codes, "score", "left")


def rank_at_submission(scores: DataFrame) -> DataFrame:
    """For each daily row: the rank and participant count its submitter saw when it was stored.

    rank = 1 + earlier rows of the day (created_at, id) with a strictly higher
    score; participants = rows of the day up to and including this one.
    """
    rows = _daily_rows(scores).filter(F.col("attempt_date").isNotNull()) \
        .select("id", "attempt_date", "score", "created_at")
    coded = score_codes(rows)
    stats = order_stats(coded, "_code")
    better = count_prior_better(coded, "id", ["attempt_date"], "created_at", "id", "_code",
                                strict=True, name="_better", stats=stats)
    numbered = arrival_number(rows.select("id", "attempt_date", "created_at"), ["attempt_date"], "created_at", "id",
                              "participants", stats=stats).select("id", "participants")
    return better.join(numbered, "id").select(
        "id", "attempt_date", "score", (F.col("_better") + F.lit(1)).cast("long").alias("rank"), "participants")


# Leading integer of a cached value: optional whitespace, optional sign, digits.
_LEADING_INT = f"^[{WS_CHARS}]*([+-]?[0-9]+)"


def cached_bests(storage: DataFrame) -> DataFrame:
    """Per name, the highest integer cached under ``high_score:<name>`` (junk values are absent)."""
    rows = storage.filter(F.col("storage_key").startswith("high_score:"))
    digits = F.regexp_extract(F.col("storage_value"), _LEADING_INT, 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return rows.select(F.substring(F.col("storage_key"), len("high_score:") + 1, 1 << 30).alias("player_name"),
                       value.alias("_v")) \
        .filter(F.col("_v").isNotNull()).groupBy("player_name").agg(F.max("_v").alias("cached_best"))


def merge_high_scores(scores: DataFrame, storage: DataFrame) -> DataFrame:
    """Each name's high score as the client shows it: greatest of board best, cached best and 0."""
    board = scores.filter((F.col("game_mode") == FREE_PLAY_MODE) & F.col("player_name").isNotNull()
                          & F.col("score").isNotNull()) \
        .groupBy("player_name").agg(F.max("score").alias("board_best"))
    merged = board.join(cached_bests(storage), "player_name", "full_outer")
    best = F.coalesce(F.greatest(F.col("board_best"), F.col("cached_best"), F.lit(0)), F.lit(0))
    return merged.select("player_name", F.col("board_best").cast("int"), F.col("cached_best").cast("int"),
                         best.cast("int").alias("best"))


def flag_high_scores(submissions: DataFrame, scores: DataFrame) -> DataFrame:
    """Flag each new free-play submission that beats the player's best on the board (0 when none)."""
    new = submissions.dropDuplicates(["submission_id"]) \
        .filter((F.col("gameMode") == FREE_PLAY_MODE) & F.col("playerName").isNotNull() & F.col("score").isNotNull()) \
        .select("submission_id", F.col("playerName").alias("player_name"), "score")
    names = new.select(F.col("player_name").alias("_p")).distinct()
    bests = scores.filter((F.col("game_mode") == FREE_PLAY_MODE) & F.col("player_name").isNotNull()) \
        .select(F.col("player_name").alias("_p"), "score").join(names, "_p", "left_semi") \
        .groupBy("_p").agg(F.max("score").alias("_best"))
    out = new.join(bests, new["player_name"] == bests["_p"], "left")
    known = F.coalesce(F.greatest(F.col("_best"), F.lit(0)), F.lit(0)).cast("int")
    return out.select("submission_id", "player_name", "score", known.alias("known_best"),
                      (F.col("score") > known).alias("is_high_score"))


def answer_board_requests(requests: DataFrame, scores: DataFrame, attempts: DataFrame, salt: str) -> DataFrame:
    """Answer every request of the log by its kind, in one job; unknown kinds get null answers."""
    null_flag, null_long = F.lit(None).cast("boolean"), F.lit(None).cast("long")
    day = request_day()
    played = has_daily_score(requests_of(requests, "has_played_today"), scores, None, day) \
        .select("request_id", F.col("has_played").alias("answer_flag"), null_long.alias("answer_rank"),
                null_long.alias("participants"))
    started = has_started_attempt(requests_of(requests, "has_attempted"), attempts, salt, day) \
        .select("request_id", F.col("has_attempted").alias("answer_flag"), null_long.alias("answer_rank"),
                null_long.alias("participants"))
    names = name_taken(requests_of(requests, "name_check"), scores) \
        .select("request_id", F.col("taken").alias("answer_flag"), null_long.alias("answer_rank"),
                null_long.alias("participants"))
    rank_requests = requests_of(requests, "rank_for_score")
    is_daily = F.coalesce(F.col("game_mode") == DAILY_MODE, F.lit(False))
    all_time = rank_for_score(rank_requests.filter(~is_daily), scores) \
        .select("request_id", null_flag.alias("answer_flag"), F.col("rank").alias("answer_rank"),
                null_long.alias("participants"))
    daily = efficiency_rank(rank_requests.filter(is_daily), scores, day) \
        .select("request_id", null_flag.alias("answer_flag"), F.col("rank").alias("answer_rank"),
                null_long.alias("participants"))
    standing = player_standing(requests_of(requests, "todays_standing"), scores, day) \
        .select("request_id", null_flag.alias("answer_flag"), F.col("rank").alias("answer_rank"), "participants")
    answers = played.unionByName(started).unionByName(names).unionByName(all_time).unionByName(daily) \
        .unionByName(standing)
    out = requests.select("request_id", "kind").join(answers, "request_id", "left")
    return out.select("request_id", "kind", "answer_flag", "answer_rank", "participants")

"""Leaderboards: full rankings, top-k boards and personal bests.

Top-k boards are ``orderBy(...).limit(k)`` (Spark's TakeOrderedAndProject: each
task keeps only its k best rows) or, per group, ``row_number() <= k`` which
Spark turns into a partial group limit before the shuffle.  Full rankings go
through ``ranking.rank_rows`` so no single task holds a whole mode or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.functions import orders
from scoreboard.functions.expressions import DAILY_MODE, FREE_PLAY_MODE, MODES, date_literal
from scoreboard.operators.ranking import first_rows, rank_rows


def _day(day: str | Column) -> Column:
    return date_literal(day) if isinstance(day, str) else day


def daily_rows(scores: DataFrame, day: str | Column | None = None) -> DataFrame:
    """Daily-challenge rows with a score, of one day when ``day`` is given."""
    rows = scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("score").isNotNull())
    if day is not None:
        rows = rows.filter(F.col("attempt_date") == _day(day))
    return rows


def _number_top(rows: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k (at most k rows reach the window)."""
    top = rows.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def daily_top(scores: DataFrame, day: str | Column, k: int = 10) -> DataFrame:
    """Top ``k`` rows of one day's daily challenge in DAILY order."""
    top = _number_top(daily_rows(scores, day), orders.daily_order(), k, "rank")
    return top.select(F.col("rank").cast("int"), "id", "player_name", "score", "words_used", "top_word",
                      "top_word_score", "max_chain_multiplier", "created_at").orderBy("rank")


def daily_board(scores: DataFrame, day: str | Column) -> DataFrame:
    """Every daily row of one day in DAILY order with its position (a player may repeat)."""
    ranked = rank_rows(daily_rows(scores, day), [], orders.daily_order(), "rank")
    return ranked.select("rank", "id", "player_name", "score", "words_used", "top_word", "top_word_score",
                         "max_chain_multiplier", "created_at")


def efficiency_top(scores: DataFrame, day: str | Column, k: int = 20) -> DataFrame:
    """The on-screen daily board: fewest words first, then best top word; score is ignored."""
    top = _number_top(daily_rows(scores, day), orders.efficiency_order(), k, "rank")
    return top.select(F.col("rank").cast("int"), "id", "player_name", "score", "words_used", "top_word",
                      "top_word_score", "created_at").orderBy("rank")


def rank_by_mode(scores: DataFrame) -> DataFrame:
    """Row number of every scored row within its stored mode label, in SCORE order."""
    rows = scores.filter(F.col("score").isNotNull()).select("id", "game_mode", "score", "created_at")
    return rank_rows(rows, ["game_mode"], orders.score_order(), "rank").select("id", "game_mode", "score", "rank")


def rank_all_time(scores: DataFrame) -> DataFrame:
    """One SCORE ranking per board (free play, and the whole daily table across all dates)."""
    rows = (scores.filter(F.col("score").isNotNull() & F.col("game_mode").isin(*MODES))
            .select(F.col("game_mode").alias("board"), "id", "player_name", "score", "created_at"))
    return rank_rows(rows, ["board"], orders.score_order(), "rank").select("board", "id", "player_name", "score", "rank")


def personal_best(scores: DataFrame) -> DataFrame:
    """Each player's whole best row per mode (names and modes compared exactly)."""
    rows = scores.filter(F.col("player_name").isNotNull() & F.col("game_mode").isNotNull() & F.col("score").isNotNull())
    return first_rows(rows, ["player_name", "game_mode"], orders.score_key(),
                      ["id", "score", "words_used", "top_word", "top_word_score", "max_chain_multiplier", "created_at"])


def daily_personal_best(scores: DataFrame) -> DataFrame:
    """Each player's best daily row per day, with how many daily rows they had that day."""
    rows = daily_rows(scores).filter(F.col("player_name").isNotNull() & F.col("attempt_date").isNotNull())
    return first_rows(rows, ["player_name", "attempt_date"], orders.score_key(),
                      ["id", "score", "words_used", "top_word", "top_word_score", "created_at"],
                      [F.count(F.lit(1)).alias("entries")])


def top_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` rows of each current mode in SCORE order; a player may appear several times."""
    rows = scores.filter(F.col("score").isNotNull() & F.col("game_mode").isin(*MODES))
    w = Window.partitionBy("game_mode").orderBy(*orders.score_order())
    top = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return top.select("game_mode", F.col("position").cast("int"), "id", "player_name", "score", "words_used",
                      "created_at")


def free_play_rows(scores: DataFrame) -> DataFrame:
    return scores.filter((F.col("game_mode") == FREE_PLAY_MODE) & F.col("player_name").isNotNull()
                         & F.col("score").isNotNull())


_PLAYER_BOARD = ["position", "player_name", "id", "score", "words_used", "max_chain_multiplier", "created_at"]


def player_board(scores: DataFrame, k: int = 20) -> DataFrame:
    """Best free-play row of each exact name, all columns, ranked; the top ``k``."""
    best = first_rows(free_play_rows(scores), ["player_name"], orders.score_key(),
                      ["id", "score", "words_used", "max_chain_multiplier", "game_duration_seconds", "created_at"])
    return _number_top(best, orders.score_order(), k, "position").withColumn("position", F.col("position").cast("int"))


def top_players(scores: DataFrame, k: int = 20) -> DataFrame:
    """All-time player board: every player's best free-play row, the best ``k`` players."""
    return player_board(scores, k).select(*_PLAYER_BOARD).orderBy("position")


def top_players_pool(scores: DataFrame, pool: int = 50, k: int = 20) -> DataFrame:
    """The client's board: best row per player among only the ``pool`` highest rows."""
    candidates = free_play_rows(scores).orderBy(*orders.score_order()).limit(pool)
    per_player = Window.partitionBy("player_name").orderBy(*orders.score_order())
    firsts = candidates.withColumn("_rn", F.row_number().over(per_player)).filter(F.col("_rn") == 1)
    top = _number_top(firsts, orders.score_order(), k, "position")
    return top.select(F.col("position").cast("int"), *_PLAYER_BOARD[1:]).orderBy("position")


def recent_entries(scores: DataFrame, k: int = 20) -> DataFrame:
    """The newest ``k`` rows of any mode, newest first."""
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = _number_top(scores, order, k, "position")
    return top.select(F.col("position").cast("int"), "id", "player_name", "score", "words_used", "game_mode",
                      "game_duration_seconds", "max_chain_multiplier", "created_at", "updated_at").orderBy("position")


def localize_times(scores: DataFrame, k: int = 10, zone: str = "America/New_York") -> DataFrame:
    """The newest ``k`` rows with their instant as UTC and as ``zone`` wall-clock time."""
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = _number_top(scores.select("id", "player_name", "created_at"), order, k, "position")
    utc_wall = F.col("created_at").cast("timestamp_ntz")
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return top.select(F.col("position").cast("int"), "id", "player_name", "created_at",
                      utc_wall.alias("utc_time"), local_wall.alias("ny_time")).orderBy("position")


MEDALS = {1: "\U0001F947", 2: "\U0001F948", 3: "\U0001F949"}  # gold, silver and bronze medal emoji


def annotate_board(board: DataFrame, viewer: str | None) -> DataFrame:
    """Display columns for a player board: medal, flags and formatted numbers."""
    pos = F.col("position")
    medal = F.when(pos == 1, MEDALS[1]).when(pos == 2, MEDALS[2]).when(pos == 3, MEDALS[3]).otherwise("")
    viewer_flag = (F.col("player_name") == F.lit(viewer)) if viewer is not None else F.lit(False)
    return board.select(
        pos.cast("int").alias("position"), "player_name", medal.alias("medal"),
        (pos <= 3).alias("is_top_three"),
        F.coalesce(viewer_flag, F.lit(False)).alias("is_viewer"),
        F.format_number(F.col("score"), 0).alias("score_text"),
        F.format_string("%.1fx", F.coalesce(F.col("max_chain_multiplier"), F.lit(1)).cast("double")).alias("chain_text"),
        F.format_string("%.1fs", F.coalesce(F.col("game_duration_seconds"), F.lit(0)).cast("double")).alias("duration_text"),
        F.coalesce(F.col("words_used"), F.lit(0)).cast("int").alias("words"),
    ).orderBy("position")


def daily_boards_per_day(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of every day under both daily orders, labelled ``daily`` and ``efficiency``.

    ``row_number() <= k`` per day becomes a partial group limit, so each task
    ships at most k rows per day and board before the shuffle.
    """
    rows = daily_rows(scores).filter(F.col("attempt_date").isNotNull())
    boards = []
    for label, order in (("daily", orders.daily_order()), ("efficiency", orders.efficiency_order())):
        w = Window.partitionBy("attempt_date").orderBy(*order)
        boards.append(rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
                      .withColumn("board", F.lit(label)))
    both = boards[0].unionByName(boards[1])
    return both.select("attempt_date", "board", F.col("position").cast("int"), "id", "player_name", "score",
                       "words_used", "top_word_score", "created_at")

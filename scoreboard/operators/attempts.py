"""The daily challenge's one-attempt-per-day rules, replayed over whole logs.

The server handles one call at a time inside a transaction.  Here a whole
log is replayed at once:

* per-player state (has this player opened or finished today's attempt?) is
  a set of windows over one (player, day, seed) key in call order, so each
  call sees exactly the calls before it;
* the rank a call was told ("1 + rows of the day with a better score at that
  moment") splits into the stored board, a per-day histogram lookup, and
  the earlier calls of the same replay, a dominance count over arrival order
  (``ranking.count_prior_better``).  No call is ever paired with another.

Every function returns the outcome table plus the rows to write, so the
plans can derive the attempts table and the board from one result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard import schemas
from scoreboard.functions.expressions import DAILY_MODE, daily_seed, epoch_seed, utc_date
from scoreboard.operators.ranking import arrival_number, count_prior_better, dense_codes, first_rows, order_stats
from scoreboard.operators.tables import apply_updates


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    cond = None
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    for c in cols:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def board_counts_at_or_above(board: DataFrame, probes: DataFrame, group_cols: Sequence[str], code_col: str,
                             inclusive: bool, name: str, weight_col: str | None = None) -> DataFrame:
    """For each probe: board rows of its group whose code is below (or equal to) the probe's code.

    Board codes are reduced to a per-group histogram (``weight_col`` gives
    row counts when ``board`` is already a histogram); probe codes join it with
    weight 0, and a running sum over codes in each group answers every probe.
    Only distinct (group, code) pairs reach the window.
    """
    group_cols = list(group_cols)
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    hist = board.groupBy(*group_cols, code_col).agg(weight.cast("long").alias("_c"))
    asked = probes.select(*group_cols, code_col).distinct().withColumn("_c", F.lit(0).cast("long"))
    merged = hist.unionByName(asked).groupBy(*group_cols, code_col).agg(F.sum("_c").alias("_c"))
    frame = (Window.unboundedPreceding, Window.currentRow) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*group_cols).orderBy(code_col).rowsBetween(*frame)
    lookup = merged.select(*group_cols, code_col, F.coalesce(F.sum("_c").over(w), F.lit(0)).cast("long").alias(name))
    return probes.join(lookup, group_cols + [code_col], "left")


def board_histogram(scores: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Daily board rows (non-null score) counted per (attempt_date, *value_cols) in ``_c``.

    Small (days x distinct values) and the only read of the board that the
    rank computations need; jobs may write it once and pass it around.
    """
    return scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("score").isNotNull()) \
        .groupBy("attempt_date", *value_cols).agg(F.count(F.lit(1)).alias("_c"))


def _day_sizes(board_hist: DataFrame, day_col: str) -> DataFrame:
    """Board rows per day, from a histogram with a ``_c`` count column."""
    return board_hist.groupBy(F.col(day_col).alias("_day")).agg(F.sum("_c").alias("_board_n"))


# ---------------------------------------------------------------------------
# First score per player and day


def daily_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct daily-challenge submissions with a name and a score, with their UTC day."""
    subs = submissions.dropDuplicates(["submission_id"]).filter(
        (F.col("gameMode") == DAILY_MODE) & F.col("playerName").isNotNull() & F.col("score").isNotNull())
    return subs.select("submission_id", F.col("playerName").alias("player_name"), "score",
                       F.col("wordsUsed").alias("words_used"), "received_at",
                       utc_date("received_at").alias("attempt_date"), "topWord", "topWordScore", "maxChainMultiplier")


def daily_decisions(submissions: DataFrame, scores: DataFrame) -> DataFrame:
    """Each considered daily submission with ``_accepted``: first for its (exact name, day) and not on the board."""
    subs = daily_submissions(submissions)
    board = scores.filter((F.col("game_mode") == DAILY_MODE) & F.col("score").isNotNull())
    firsts = first_rows(subs, ["player_name", "attempt_date"],
                        F.struct(F.col("received_at"), F.col("submission_id")), ["submission_id"])
    held = board.select("player_name", "attempt_date").distinct()
    winners = firsts.join(held, ["player_name", "attempt_date"], "left_anti") \
        .select("submission_id", F.lit(True).alias("_accepted"))
    return subs.join(winners, "submission_id", "left") \
        .withColumn("_accepted", F.coalesce(F.col("_accepted"), F.lit(False)))


def place_decisions(judged: DataFrame, board_hist: DataFrame) -> DataFrame:
    """Outcome, epoch seed, position and participants for every judged submission.

    Position counts board rows of the day and earlier accepted submissions of
    the day whose daily key (score descending, words ascending with nulls
    last) is not after this one's; participants counts both, this one
    included.
    """
    # ``board_hist`` is ``board_histogram(scores, ["score", "words_used"])``: codes,
    # the at-or-above counts and the day sizes all come from it.
    accepted = judged.filter("_accepted")
    keys = board_hist.select("score", "words_used").unionByName(accepted.select("score", "words_used"))
    codes = dense_codes(keys, [F.col("score").desc(), F.col("words_used").asc_nulls_last()],
                        ["score", "words_used"], "_code")
    board_coded = _null_safe_join(board_hist, codes, ["score", "words_used"], "inner")
    acc_coded = _null_safe_join(accepted, codes, ["score", "words_used"], "left")

    stats = order_stats(acc_coded, "_code")
    ahead_on_board = board_counts_at_or_above(board_coded, acc_coded, ["attempt_date"], "_code",
                                              inclusive=True, name="_board_ahead", weight_col="_c")
    prior = count_prior_better(acc_coded, "submission_id", ["attempt_date"], "received_at", "submission_id",
                               "_code", strict=False, name="_prior_ahead", stats=stats) \
        .select("submission_id", "_prior_ahead")
    arrivals = arrival_number(acc_coded.select("submission_id", "attempt_date", "received_at"), ["attempt_date"],
                              "received_at", "submission_id", "_arrival", stats=stats) \
        .select("submission_id", "_arrival")
    numbered = ahead_on_board.join(prior, "submission_id").join(arrivals, "submission_id")
    sized = numbered.join(_day_sizes(board_hist, "attempt_date"), numbered["attempt_date"] == F.col("_day"), "left")
    board_n = F.coalesce(F.col("_board_n"), F.lit(0))
    placed = sized.select(
        "submission_id",
        (F.lit(1) + F.coalesce(F.col("_board_ahead"), F.lit(0)) + F.col("_prior_ahead")).cast("long").alias("position"),
        (board_n + F.col("_arrival")).cast("long").alias("participants"))
    return judged.join(placed, "submission_id", "left").select(
        "submission_id", "player_name", "attempt_date",
        F.when(F.col("_accepted"), F.lit("accepted")).otherwise(F.lit("already_submitted")).alias("outcome"),
        F.when(F.col("_accepted"), epoch_seed("attempt_date")).alias("daily_seed"),
        "position", "participants")


def admitted_rows(judged: DataFrame) -> DataFrame:
    """Accepted submissions as daily score rows (id = submission id, seed = the day's epoch seed)."""
    chain = F.col("maxChainMultiplier")
    rows = judged.filter("_accepted").select(
        F.col("submission_id").alias("id"), "player_name", "score", "words_used",
        F.lit(DAILY_MODE).alias("game_mode"), F.lit(None).cast("int").alias("game_duration_seconds"),
        F.when(chain.isNull() | (chain == 0), F.lit(1)).otherwise(chain.try_cast("int")).alias("max_chain_multiplier"),
        F.coalesce(F.col("topWord"), F.lit("")).alias("top_word"),
        F.coalesce(F.col("topWordScore"), F.lit(0)).alias("top_word_score"),
        "attempt_date", epoch_seed("attempt_date").cast("string").alias("daily_seed"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return rows.select(*schemas.SCORE_COLUMNS)


def submit_daily(submissions: DataFrame, scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, board rows to append) for first-score-wins daily submissions.

    A submission is accepted unless the board or an earlier submission (by
    received_at, then id) already holds its (exact name, day).  Accepted rows
    get the day's epoch seed, their position at that moment under the daily
    key (an equal key counts as ahead) and the participants at that moment.
    """
    judged = daily_decisions(submissions, scores)
    return place_decisions(judged, board_histogram(scores, ["score", "words_used"])), admitted_rows(judged)


# ---------------------------------------------------------------------------
# Start and complete calls


ATTEMPT_KEY = ["player_name", "attempt_date", "daily_seed"]


def attempt_calls(events: DataFrame, salt: str) -> DataFrame:
    """Distinct start and complete calls with their day and that day's seed."""
    return dated_calls(events.dropDuplicates(["id"])).withColumn("daily_seed", daily_seed("attempt_date", salt))


def dated_calls(events: DataFrame) -> DataFrame:
    """Start and complete calls with their day: the date they name, else the UTC date they came on."""
    day = F.coalesce(F.col("attempt_date"), utc_date("ts"))
    return events.filter(F.col("kind").isin("start", "complete")).select(
        F.col("id").alias("event_id"), "kind", "player_name", "ts", day.alias("attempt_date"),
        "score", "words_used", "top_word", "top_word_score", "max_chain_multiplier")


def opened_by(calls: DataFrame) -> DataFrame:
    """The attempts that start calls can have opened: a start stores its attempt under its own id."""
    return calls.filter((F.col("kind") == "start") & F.col("player_name").isNotNull()).select(F.col("event_id").alias("id"), *ATTEMPT_KEY)


def call_outcomes(calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcome and matched attempt of every call, replayed in (ts, id) order per attempt key.

    An attempt exists for a key when the table holds it (smallest id) or an
    earlier start opened it.  The first valid complete after that succeeds
    unless the stored attempt is already completed.

    A stored attempt that one of the starts opened (same id, player, day and seed) only exists after that
    start.  So when calls are replayed against the table they produced, they open the same attempts again and
    complete none twice: a rerun changes no table.
    """
    opened = opened_by(calls)
    own_key = ["id", *ATTEMPT_KEY]
    stored = first_rows(attempts.join(opened, own_key, "left_anti"), ATTEMPT_KEY, F.col("id"), ["id", "completed"]) \
        .select(*ATTEMPT_KEY, F.col("id").alias("_stored_id"), F.col("completed").alias("_stored_done"))
    own = attempts.join(opened, own_key, "left_semi").groupBy(F.col("id").alias("event_id")) \
        .agg(F.bool_or("completed").alias("_own_done"))
    keyed = calls.join(stored, ATTEMPT_KEY, "left").join(own, "event_id", "left")
    w = Window.partitionBy(*ATTEMPT_KEY).orderBy("ts", "event_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_start = F.col("kind") == "start"
    named = F.col("player_name").isNotNull()
    step1 = keyed.select(
        "*",
        F.coalesce(F.sum(F.when(is_start & named, 1).otherwise(0)).over(before), F.lit(0)).alias("_starts_before"),
        F.first(F.when(is_start & named, F.struct("event_id", "_own_done")), ignorenulls=True).over(before).alias("_opener"))
    exists = F.col("_stored_id").isNotNull() | (F.col("_starts_before") > 0)
    valid_complete = (F.col("kind") == "complete") & named & F.col("score").isNotNull()
    step2 = step1.withColumn("_eligible", valid_complete & exists)
    step3 = step2.withColumn("_eligible_before",
                             F.coalesce(F.sum(F.when(F.col("_eligible"), 1).otherwise(0)).over(before), F.lit(0)))
    matched = F.coalesce(F.col("_stored_id"), F.col("_opener.event_id"))
    matched_done = F.when(F.col("_stored_id").isNotNull(), F.col("_stored_done")).otherwise(F.col("_opener._own_done"))
    done_already = F.coalesce(matched_done, F.lit(False)) | (F.col("_eligible_before") > 0)
    outcome = (F.when(~named, F.lit("invalid"))
               .when(is_start & exists, F.lit("already_attempted"))
               .when(is_start, F.lit("started"))
               .when(F.col("score").isNull(), F.lit("invalid"))
               .when(~exists, F.lit("no_attempt"))
               .when(done_already, F.lit("already_completed"))
               .otherwise(F.lit("completed")))
    attempt_id = (F.when(~named, F.lit(None).cast("long"))
                  .when(is_start & exists, matched)
                  .when(is_start, F.col("event_id"))
                  .when(F.col("score").isNull() | ~exists, F.lit(None).cast("long"))
                  .otherwise(matched))
    return step3.select("event_id", "kind", "player_name", "ts", "attempt_date", "daily_seed",
                        outcome.alias("outcome"), attempt_id.alias("attempt_id"), "score", "words_used",
                        "top_word", "top_word_score", "max_chain_multiplier")


def completion_ranks(outcomes: DataFrame, board_hist: DataFrame) -> DataFrame:
    """Rank and participants for completed calls against the board plus earlier completions.

    ``board_hist`` is ``board_histogram(scores, ["score"])``.
    """
    completed = outcomes.filter(F.col("outcome") == "completed").select("event_id", "attempt_date", "ts", "score")
    codes = dense_codes(board_hist.select("score").unionByName(completed.select("score")),
                        [F.col("score").desc()], ["score"], "_code")
    board_coded = board_hist.join(codes, "score")
    comp_coded = completed.join(codes, "score")
    stats = order_stats(comp_coded, "_code")
    above = board_counts_at_or_above(board_coded, comp_coded, ["attempt_date"], "_code", inclusive=False,
                                     name="_board_higher", weight_col="_c")
    prior = count_prior_better(comp_coded, "event_id", ["attempt_date"], "ts", "event_id", "_code", strict=True,
                               name="_prior_higher", stats=stats).select("event_id", "_prior_higher")
    arrivals = arrival_number(comp_coded.select("event_id", "attempt_date", "ts"), ["attempt_date"], "ts",
                              "event_id", "_arrival", stats=stats).select("event_id", "_arrival")
    numbered = above.join(prior, "event_id").join(arrivals, "event_id")
    sized = numbered.join(_day_sizes(board_hist, "attempt_date"), numbered["attempt_date"] == F.col("_day"), "left")
    board_n = F.coalesce(F.col("_board_n"), F.lit(0))
    return sized.select(
        "event_id",
        (F.lit(1) + F.coalesce(F.col("_board_higher"), F.lit(0)) + F.col("_prior_higher")).cast("long").alias("rank"),
        (board_n + F.col("_arrival")).cast("long").alias("participants"))


def updated_attempts(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    """The attempts table after the calls: opened attempts added, completed ones carrying their results."""
    opened = outcomes.filter(F.col("outcome") == "started").select(
        F.col("event_id").alias("id"), "player_name", "attempt_date", "daily_seed",
        F.lit(None).cast("int").alias("score"), F.lit(None).cast("int").alias("words_used"),
        F.lit(None).cast("string").alias("top_word"), F.lit(None).cast("int").alias("top_word_score"),
        F.lit(None).cast("int").alias("max_chain_multiplier"), F.lit(False).alias("completed"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    stored = attempts.select(*[f.name for f in schemas.ATTEMPTS.fields])
    own_key = ["id", *ATTEMPT_KEY]
    everything = stored.unionByName(opened.join(stored.select(*own_key), own_key, "left_anti"))
    results = outcomes.filter(F.col("outcome") == "completed").select(
        F.col("attempt_id").alias("id"), *ATTEMPT_KEY, "score", "words_used", "top_word", "top_word_score",
        "max_chain_multiplier", F.lit(True).alias("completed"), F.col("ts").alias("updated_at"))
    return apply_updates(everything, results, own_key)


def completed_board_rows(outcomes: DataFrame) -> DataFrame:
    """One daily board row per completed call."""
    return outcomes.filter(F.col("outcome") == "completed").select(
        F.col("event_id").alias("id"), "player_name", "score", "words_used", F.lit(DAILY_MODE).alias("game_mode"),
        F.lit(None).cast("int").alias("game_duration_seconds"), "max_chain_multiplier", "top_word",
        "top_word_score", "attempt_date", "daily_seed", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))


def ranked_outcomes(outcomes: DataFrame, board_hist: DataFrame) -> DataFrame:
    """The outcome table's public columns with rank and participants for completed calls."""
    ranks = completion_ranks(outcomes, board_hist)
    return outcomes.join(ranks, "event_id", "left").select(
        "event_id", "kind", "player_name", "attempt_date", "daily_seed", "outcome", "attempt_id", "rank",
        "participants")


def run_attempts(events: DataFrame, attempts: DataFrame, scores: DataFrame, salt: str
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes with ranks, updated attempts table, board rows to append)."""
    outcomes = call_outcomes(attempt_calls(events, salt), attempts)
    ranked = ranked_outcomes(outcomes, board_histogram(scores, ["score"]))
    return ranked, updated_attempts(outcomes, attempts), completed_board_rows(outcomes)

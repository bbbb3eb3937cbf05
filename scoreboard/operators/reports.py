"""Data-quality, activity and summary reports over the score table.

All of these are hash aggregates: Spark combines rows inside each task before
the shuffle, so the automated account that owns a tenth of all rows costs one
partial row per task, not a hot reducer.  Where one report needs several
answers (``quality_report``, ``summary_metrics``) they come from one scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.functions import orders
from scoreboard.functions.expressions import (
    DAILY_MODE, FREE_PLAY_MODE, MODES, daily_seed, epoch_seed, hour_start, strip_ws, ts_literal, utc_date)

# A name character outside ASCII letters, digits, whitespace, hyphen and underscore.
BAD_NAME_CHAR = "[^A-Za-z0-9 \\t\\n\\r\\x0B\\f_-]"
MAX_NAME_LENGTH = 50


def _daily(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("game_mode") == DAILY_MODE)


def first_issue() -> Column:
    """The first audit rule a row breaks, or null."""
    name, score, mode = F.col("player_name"), F.col("score"), F.col("game_mode")
    return (F.when(name.isNull() | (name == ""), F.lit("NULL_OR_EMPTY_NAME"))
            .when(score <= 0, F.lit("INVALID_SCORE"))
            .when(mode.isNotNull() & ~mode.isin(*MODES), F.lit("INVALID_MODE")))


def bad_name() -> Column:
    """True for a non-null name with a character outside the allowed set or a bad length."""
    name = F.col("player_name")
    length = F.char_length(name)
    return name.isNotNull() & (name.rlike(BAD_NAME_CHAR) | (length == 0) | (length > MAX_NAME_LENGTH))


def audit_entries(scores: DataFrame) -> DataFrame:
    """Rows with a missing name, a non-positive score or an unknown mode, with the first problem."""
    flagged = scores.withColumn("issue", first_issue()).filter(F.col("issue").isNotNull())
    return flagged.select("id", "player_name", "score", "game_mode", "created_at", "issue")


def audit_names(scores: DataFrame) -> DataFrame:
    """Rows whose name has characters outside the allowed set or a length outside 1..50."""
    name = F.col("player_name")
    first_cp = F.when(F.char_length(name) == 0, F.lit(0)).otherwise(F.ascii(F.substring(name, 1, 1)))
    return scores.filter(bad_name()).select(
        "id", "player_name", "score", "game_mode", "created_at",
        F.char_length(name).cast("int").alias("name_length"), first_cp.cast("int").alias("first_code_point"))


def quality_report(scores: DataFrame) -> DataFrame:
    """Counts per audit rule in one pass: (check, failing), five rows.

    Rows are first combined per (name, day, is-daily) with their rule counts;
    the second aggregate sums the counts and counts the daily groups with
    more than one row.  One scan, two small shuffles.
    """
    issue = first_issue()
    is_daily = F.coalesce(F.col("game_mode") == DAILY_MODE, F.lit(False))
    grouped = scores.groupBy("player_name", "attempt_date", is_daily.alias("_daily")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(issue == "NULL_OR_EMPTY_NAME").alias("_a"),
        F.count_if(issue == "INVALID_SCORE").alias("_b"),
        F.count_if(issue == "INVALID_MODE").alias("_c"),
        F.count_if(bad_name()).alias("_d"),
    )
    totals = grouped.agg(
        F.sum("_a").alias("null_or_empty_name"), F.sum("_b").alias("invalid_score"),
        F.sum("_c").alias("invalid_mode"), F.sum("_d").alias("bad_name"),
        F.count_if(F.col("_daily") & (F.col("_n") > 1)).alias("duplicate_daily_pairs"))
    names = ["null_or_empty_name", "invalid_score", "invalid_mode", "bad_name", "duplicate_daily_pairs"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("failing"))
        for n in names])).alias("r")).select("r.check", "r.failing")


def player_stats(scores: DataFrame) -> DataFrame:
    """Per exact name (null names together): entries, first and last time, average and best score."""
    return scores.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("entries"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), F.avg("score").alias("avg_score"),
        F.max("score").alias("best_score"))


def duplicate_attempts(scores: DataFrame) -> DataFrame:
    """(name, day) pairs with more than one daily row: breaches of one attempt per day."""
    counts = _daily(scores).groupBy("player_name", "attempt_date").agg(F.count(F.lit(1)).alias("entries"))
    return counts.filter(F.col("entries") > 1)


def hourly_activity(scores: DataFrame, now: str, days: int = 7) -> DataFrame:
    """Rows and distinct players per UTC hour from ``now`` minus ``days`` on (no upper bound)."""
    since = ts_literal(now) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = scores.filter(F.col("created_at") >= since)
    return recent.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("player_name").alias("players"))


def approx_hourly_players(scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct players per UTC hour over the whole table.

    With ``rsd=0.01`` the sketch has 2^14 registers per hour: a 5% error is
    five standard deviations, and small hours are counted almost exactly by
    the sketch's linear-counting range.
    """
    return scores.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("player_name", rsd).cast("long").alias("players_approx"))


def name_length_histogram(scores: DataFrame) -> DataFrame:
    """Rows per name length in code points, with the smallest name of that length."""
    return scores.groupBy(F.char_length("player_name").cast("int").alias("name_length")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("player_name").alias("sample_name"))


def daily_participants(scores: DataFrame) -> DataFrame:
    """Daily rows per day (a repeat player counts twice) and distinct players."""
    return _daily(scores).groupBy("attempt_date").agg(
        F.count(F.lit(1)).alias("participants"), F.count_distinct("player_name").alias("players"))


def high_scores(scores: DataFrame) -> DataFrame:
    """Best free-play score per exact name, never below zero."""
    rows = scores.filter((F.col("game_mode") == FREE_PLAY_MODE) & F.col("player_name").isNotNull())
    return rows.groupBy("player_name").agg(
        F.coalesce(F.greatest(F.max("score"), F.lit(0)), F.lit(0)).cast("int").alias("best_score"))


def summary_metrics(scores: DataFrame, now: str) -> DataFrame:
    """Six headline counts as (metric, value) rows, from one aggregate."""
    now_ts = ts_literal(now)
    week_ago = now_ts - F.expr("INTERVAL 7 DAYS")
    totals = scores.agg(
        F.count(F.lit(1)).alias("Total Entries"),
        F.count_distinct("player_name").alias("Unique Players"),
        F.count_if(F.col("game_mode") == DAILY_MODE).alias("Daily Challenge Entries"),
        F.count_if(F.col("game_mode") == FREE_PLAY_MODE).alias("Free Play Entries"),
        F.count_if(utc_date("created_at") == F.to_date(now_ts)).alias("Entries Today"),
        F.count_if(F.col("created_at") >= week_ago).alias("Entries This Week"),
    )
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("long").alias("value")) for n in totals.columns
    ])).alias("r")).select("r.metric", "r.value")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_scores(scores: DataFrame, mode: str | None = None, player: str | None = None,
                  above: int | None = None, since: str | None = None, day: str | None = None) -> DataFrame:
    """Rows matching every given predicate; names match exactly and nulls never match."""
    cond = F.lit(True)
    if mode is not None:
        cond = cond & (F.col("game_mode") == mode)
    if player is not None:
        cond = cond & (F.col("player_name") == player)
    if above is not None:
        cond = cond & (F.col("score") > above)
    if since is not None:
        cond = cond & (F.col("created_at") >= ts_literal(since))
    if day is not None:
        cond = cond & (F.col("attempt_date") == F.to_date(F.lit(day)))
    return scores.filter(cond)


def with_daily_seed(scores: DataFrame, salt: str) -> DataFrame:
    """Each row's server daily seed: ten hex digits of MD5 of its date and the salt."""
    return scores.select("id", "attempt_date", daily_seed("attempt_date", salt).alias("seed"))


def with_epoch_seed(scores: DataFrame) -> DataFrame:
    """Each row's epoch-seconds daily seed: seconds to midnight UTC of its date."""
    return scores.select("id", "attempt_date", epoch_seed("attempt_date").alias("epoch_seed"))


def seed_audit(scores: DataFrame, salt: str) -> DataFrame:
    """Daily rows per day by the scheme their client-sent seed follows.

    ``server``: the MD5 seed of the day with ``salt``; ``epoch``: the day's
    epoch-seconds seed; ``zero``: the literal 0 the table defaults to;
    ``empty`` and ``null``; ``other`` for anything else (e.g. a seed made
    with an earlier salt).
    """
    seed = F.col("daily_seed")
    scheme = (F.when(seed.isNull(), F.lit("null"))
              .when(seed == "", F.lit("empty"))
              .when(seed == "0", F.lit("zero"))
              .when(seed == daily_seed("attempt_date", salt), F.lit("server"))
              .when(seed == epoch_seed("attempt_date").cast("string"), F.lit("epoch"))
              .otherwise(F.lit("other")))
    return _daily(scores).groupBy("attempt_date", scheme.alias("scheme")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def daily_summary(scores: DataFrame) -> DataFrame:
    """Per challenge day: rows, players, repeat (name, day) groups, and both winners.

    Rows are first reduced per (day, name) to counts and the name's best row
    under each order; the day-level aggregate then only sees one row per
    player, so a day dominated by one account is cheap.
    """
    rows = _daily(scores).filter(F.col("score").isNotNull() & F.col("attempt_date").isNotNull())
    per_player = rows.groupBy("attempt_date", "player_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(orders.daily_key().alias("k"), F.col("id"), F.col("score"))).alias("_dw"),
        F.min(F.struct(orders.efficiency_key().alias("k"), F.col("id"))).alias("_ew"))
    per_day = per_player.groupBy("attempt_date").agg(
        F.sum("_n").alias("participants"),
        F.count("player_name").alias("players"),
        F.count_if(F.col("_n") > 1).alias("repeat_pairs"),
        F.min("_dw").alias("_dw"), F.min("_ew").alias("_ew"))
    return per_day.select(
        "attempt_date", F.col("participants").cast("long"), F.col("players").cast("long"),
        F.col("repeat_pairs").cast("long"), F.col("_dw.id").alias("winner_id"),
        F.col("_dw.score").alias("winner_score"), F.col("_ew.id").alias("efficiency_winner_id"))


def strictly_higher_counts(values: DataFrame, probes: DataFrame, value_col: str = "score",
                           probe_col: str = "score", name: str = "higher") -> DataFrame:
    """For every probe row, how many ``values`` rows have a strictly greater value.

    The values are reduced to a histogram (one row per distinct value) and the
    probe values are merged in with weight 0; a running sum over the merged
    histogram in descending order gives the count above each value.  Only
    distinct values reach the ordered window, never the rows themselves.
    """
    hist = values.filter(F.col(value_col).isNotNull()).groupBy(F.col(value_col).alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    asked = probes.filter(F.col(probe_col).isNotNull()).select(F.col(probe_col).alias("_v")).distinct() \
        .withColumn("_c", F.lit(0).cast("long"))
    merged = hist.unionByName(asked).groupBy("_v").agg(F.sum("_c").alias("_c"))
    above = Window.orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    lookup = merged.select(F.col("_v"), F.coalesce(F.sum("_c").over(above), F.lit(0)).cast("long").alias(name))
    return probes.join(lookup, probes[probe_col] == lookup["_v"], "left").drop("_v")


def player_profiles(scores: DataFrame) -> DataFrame:
    """One profile per exact name: activity, bests per mode, days played and all-time rank."""
    rows = scores.filter(F.col("player_name").isNotNull())
    is_daily = F.col("game_mode") == DAILY_MODE
    is_free = F.col("game_mode") == FREE_PLAY_MODE
    prof = rows.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_daily).alias("daily_entries"),
        F.count_if(is_free).alias("free_play_entries"),
        F.count_distinct(F.when(is_daily, F.col("attempt_date"))).alias("days_played"),
        F.max(F.when(is_daily, F.col("score"))).alias("best_daily"),
        F.max(F.when(is_free, F.col("score"))).alias("best_free_play"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    free = scores.filter(is_free).select("score")
    ranked = strictly_higher_counts(free, prof, "score", "best_free_play", "_above")
    rank = F.when(F.col("best_free_play").isNotNull(), F.col("_above") + F.lit(1)).cast("long")
    return ranked.select("player_name", F.col("entries").cast("long"), F.col("daily_entries").cast("long"),
                         F.col("free_play_entries").cast("long"), F.col("days_played").cast("long"),
                         "best_daily", "best_free_play", rank.alias("all_time_rank"), "first_at", "last_at")


def name_collisions(scores: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) shared by two or more distinct exact names.

    Rows are first counted per exact name, so the collect at the end only
    gathers the distinct spellings of one key.
    """
    per_name = scores.filter(F.col("player_name").isNotNull()).groupBy("player_name") \
        .agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_name.withColumn("name_key", F.lower(strip_ws("player_name")))
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("entries"),
        F.array_sort(F.collect_list("player_name")).alias("names"))
    return grouped.filter(F.col("variants") >= 2).select(
        "name_key", F.col("variants").cast("long"), F.col("entries").cast("long"), "names")

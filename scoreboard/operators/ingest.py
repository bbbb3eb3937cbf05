"""Turning client payloads into score rows, and score rows back into client layouts.

Submissions arrive as camelCase payloads with JavaScript number semantics.
``normalize_submissions`` applies the client's defaults and rounding and
``rejection_reasons`` checks the table rules, returning every reason a row
breaks instead of failing the job; ``split_submissions`` yields the stored
rows and the quarantined ones.

Offline lists are JSON arrays a browser saved while disconnected.  They are
parsed with a declared entry schema (numbers may arrive as text), each entry
keeping its position in its list.  ``offline_lists`` writes rows back in that
layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard import schemas
from scoreboard.functions.expressions import DAILY_MODE, MODES, round_half_up, utc_date

MAX_NAME = 50
MAX_TOP_WORD = 20
MAX_SEED = 10


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Score-table columns from raw payloads (one row per distinct submission id).

    Defaults: top word '', word score 0, seed ''.  Daily rows keep the chain
    as sent, 1 when null or 0, and no duration.  Free-play rows round duration
    and chain half up, null giving 0.  The day is the UTC date of arrival.
    """
    subs = submissions.dropDuplicates(["submission_id"])
    mode = F.col("gameMode")
    chain = F.col("maxChainMultiplier")
    daily_chain = F.when(chain.isNull() | (chain == 0), F.lit(1.0)).otherwise(chain)
    free_chain = F.coalesce(round_half_up(chain), F.lit(0))
    free_duration = F.coalesce(round_half_up(F.col("gameDurationSeconds")), F.lit(0))
    is_daily = mode == DAILY_MODE
    sent_chain = F.when(is_daily, daily_chain).otherwise(free_chain)
    too_large = (sent_chain.isNotNull() & sent_chain.try_cast("int").isNull()) \
        | (~F.coalesce(is_daily, F.lit(False)) & free_duration.try_cast("int").isNull())
    return subs.select(
        F.col("submission_id").alias("id"),
        F.col("playerName").alias("player_name"),
        "score",
        F.col("wordsUsed").alias("words_used"),
        mode.alias("game_mode"),
        F.when(is_daily, F.lit(None).cast("int")).otherwise(free_duration.try_cast("int")).alias("game_duration_seconds"),
        F.when(is_daily, daily_chain.try_cast("int")).otherwise(free_chain.try_cast("int")).alias("max_chain_multiplier"),
        F.coalesce(F.col("topWord"), F.lit("")).alias("top_word"),
        F.coalesce(F.col("topWordScore"), F.lit(0)).alias("top_word_score"),
        utc_date("received_at").alias("attempt_date"),
        F.coalesce(F.col("dailySeed"), F.lit("")).alias("daily_seed"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        # Kept for validation only.
        (is_daily & daily_chain.isNotNull() & (daily_chain != F.floor(daily_chain))).alias("_fractional_chain"),
        too_large.alias("_out_of_range"),
    )


def rejection_reasons() -> Column:
    """Array of the rules a normalized row breaks (empty when it may be stored)."""
    checks = [
        (F.col("player_name").isNull(), "null_player_name"),
        (F.col("score").isNull(), "null_score"),
        (F.col("words_used").isNull(), "null_words_used"),
        (F.col("game_mode").isNull() | ~F.col("game_mode").isin(*MODES), "unknown_game_mode"),
        (F.char_length("player_name") > MAX_NAME, "player_name_too_long"),
        (F.char_length("top_word") > MAX_TOP_WORD, "top_word_too_long"),
        (F.char_length("daily_seed") > MAX_SEED, "daily_seed_too_long"),
        (F.col("_fractional_chain"), "fractional_daily_chain"),
        (F.col("_out_of_range"), "number_out_of_range"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in checks]))


def split_submissions(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored rows, rejects with reasons) from raw submissions."""
    normalized = normalize_submissions(submissions).withColumn("reasons", rejection_reasons())
    stored = normalized.filter(F.size("reasons") == 0).select(*schemas.SCORE_COLUMNS)
    rejects = normalized.filter(F.size("reasons") > 0).select(
        F.col("id").alias("submission_id"), F.col("created_at").alias("received_at"), "player_name", "score",
        "words_used", "game_mode", "reasons")
    return stored, rejects


# ---------------------------------------------------------------------------
# Offline score lists

_INTEGER_TEXT = "^[+-]?[0-9]+$"
OFFLINE_KEY = "offline_scores"


def _int_field(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def _offline_objects(value: Column) -> Column:
    """The elements of a JSON array as texts; null unless the whole value is a readable array."""
    whole = value.rlike(r"(?s)^\s*\[.*\]\s*$")
    return F.when(whole, F.from_json(value, T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"}))


def offline_entries(lists: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    """Typed entries of JSON score arrays in ``value_col`` (one row per object, with its position).

    Elements that are no objects are passed over; null, blank or unreadable values and non-arrays give no entries.
    """
    # As texts, a string that holds an object looks like one; only its type tells.  Lists with a repeated key have no types.
    kinds = F.transform(F.from_json(value_col, T.ArrayType(T.VariantType())), F.schema_of_variant)
    elements = lists.select(*keep, kinds.alias("_kinds"), F.posexplode(_offline_objects(F.col(value_col))).alias("pos", "_element"))
    quoted = F.coalesce(F.get("_kinds", F.col("pos")) == "STRING", F.lit(False))
    exploded = elements.filter(F.col("_element").startswith("{") & ~quoted) \
        .withColumn("e", F.from_json("_element", schemas.OFFLINE_ENTRY))
    e = F.col("e")
    return exploded.select(
        *keep, F.col("pos").cast("int"), e["id"].alias("entry_id"), e["player_name"].alias("player_name"),
        _int_field(e["score"]).alias("score"), _int_field(e["words_used"]).alias("words_used"),
        e["top_word"].alias("top_word"), _int_field(e["top_word_score"]).alias("top_word_score"),
        e["game_mode"].alias("game_mode"), _int_field(e["game_duration_seconds"]).alias("game_duration_seconds"),
        _int_field(e["max_chain_multiplier"]).alias("max_chain_multiplier"),
        e["created_at"].try_cast("timestamp").alias("created_at"))


def read_offline_export(spark, path: str) -> DataFrame:
    """Entries of offline lists written one JSON array per line (as ``offline_lists`` produces).

    A missing list is an empty one: a line that is blank or not an array
    contributes nothing.
    """
    lines = spark.read.text(path)
    return offline_entries(lines, "value", [])


def offline_list_rows(storage: DataFrame) -> DataFrame:
    """Every captured offline list once: (device_id, captured_at, raw, latest).

    ``latest`` marks the list that a device captured last; a device may have been captured several times.
    """
    rows = storage.filter(F.col("storage_key") == OFFLINE_KEY) \
        .select("device_id", "captured_at", F.col("storage_value").alias("raw")).distinct()
    last = rows.groupBy(F.col("device_id").alias("_device")).agg(
        F.max(F.struct("captured_at", "raw")).alias("_last"))
    return rows.join(last, F.col("device_id").eqNullSafe(F.col("_device"))).select(
        "device_id", "captured_at", "raw", F.struct("captured_at", "raw").eqNullSafe(F.col("_last")).alias("latest"))


def parse_offline_lists(storage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, unreadable) from browser storage rows holding offline score lists.

    Entries carry device_id, captured_at, their 0-based position in the list and whether the list is the
    device's ``latest``.  Null or blank values hold no list; values that are not a readable JSON array are
    returned as unreadable with device_id and captured_at.
    """
    lists = offline_list_rows(storage)
    blank = F.col("raw").isNull() | F.col("raw").rlike(r"^\s*$")
    unreadable = lists.filter(~blank & _offline_objects(F.col("raw")).isNull()).drop("latest")
    entries = offline_entries(lists, "raw", ["device_id", "captured_at", "latest"]).select(
        "device_id", "pos", "entry_id", "player_name", "score", "words_used", "top_word", "top_word_score",
        "game_mode", "game_duration_seconds", "max_chain_multiplier", "created_at", "captured_at", "latest")
    return entries, unreadable


def entry_key() -> Column:
    """What makes an offline entry one: its device and id, or its place in a captured list if it has no id."""
    own = F.when(F.col("entry_id").isNotNull(), F.struct(F.col("entry_id").alias("id"), F.lit(None).cast("timestamp").alias("at"),
                                                         F.lit(None).cast("int").alias("pos"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("id"), F.col("captured_at").alias("at"), F.col("pos").alias("pos")))
    return F.sha2(F.to_json(F.struct("device_id", own.alias("own"))), 256)


def split_offline_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(score rows, rejects) of offline entries with ``entry_key``: rejects keep their columns and name the rules they break."""
    created = F.coalesce("created_at", "captured_at")
    rows = entries.withColumn("_entry", F.struct("*")).withColumns({
        "id": F.xxhash64("entry_key"), "created_at": created, "updated_at": created,
        "daily_seed": F.lit(""), "_fractional_chain": F.lit(False), "_out_of_range": F.lit(False)})
    judged = rows.withColumn("attempt_date", utc_date("created_at")).withColumn("reasons", rejection_reasons())
    return (judged.filter(F.size("reasons") == 0).select(*schemas.SCORE_COLUMNS),
            judged.filter(F.size("reasons") > 0).select("_entry.*", "reasons"))


def offline_lists(scores: DataFrame) -> DataFrame:
    """One compact JSON array per (exact name, UTC day of created_at), entries in time order.

    Each row is serialised once to a JSON object with the client's field
    order and defaults; only the short strings are gathered per group and
    sorted by (created_at, id).
    """
    rows = scores.filter(F.col("player_name").isNotNull())
    entry = F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("player_name"),
        F.col("score"),
        F.col("words_used"),
        F.coalesce(F.col("top_word"), F.lit("")).alias("top_word"),
        F.coalesce(F.col("top_word_score"), F.lit(0)).alias("top_word_score"),
        F.col("game_mode"),
        F.coalesce(F.col("game_duration_seconds"), F.lit(0)).alias("game_duration_seconds"),
        F.coalesce(F.col("max_chain_multiplier"), F.lit(0)).alias("max_chain_multiplier"),
        F.date_format(F.col("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created_at"),
    )
    serialised = rows.select("player_name", utc_date("created_at").alias("day"),
                             F.struct("created_at", "id", F.to_json(entry, {"ignoreNullFields": "false"})
                                      .alias("j")).alias("_e"))
    grouped = serialised.groupBy("player_name", "day").agg(F.collect_list("_e").alias("_es"))
    payload = F.concat(F.lit("["), F.array_join(F.transform(F.array_sort("_es"), lambda x: x["j"]), ","), F.lit("]"))
    return grouped.select("player_name", "day", F.size("_es").cast("long").alias("n_entries"), payload.alias("payload"))

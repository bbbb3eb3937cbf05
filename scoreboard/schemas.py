"""Declared schemas of the game's tables.

Reads always pass one of these, so no job depends on schema inference and a
malformed file fails loudly instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCORES = _struct(
    ("id", _L), ("player_name", _S), ("score", _I), ("words_used", _I), ("game_mode", _S),
    ("game_duration_seconds", _I), ("max_chain_multiplier", _I), ("top_word", _S),
    ("top_word_score", _I), ("attempt_date", _D), ("daily_seed", _S), ("created_at", _TS),
    ("updated_at", _TS),
)

ATTEMPTS = _struct(
    ("id", _L), ("player_name", _S), ("attempt_date", _D), ("daily_seed", _S), ("score", _I),
    ("words_used", _I), ("top_word", _S), ("top_word_score", _I), ("max_chain_multiplier", _I),
    ("completed", _B), ("created_at", _TS), ("updated_at", _TS),
)

ATTEMPT_EVENTS = _struct(
    ("id", _L), ("player_name", _S), ("ts", _TS), ("kind", _S), ("attempt_date", _D),
    ("score", _I), ("words_used", _I), ("top_word", _S), ("top_word_score", _I),
    ("max_chain_multiplier", _I),
)

SUBMISSIONS = _struct(
    ("submission_id", _L), ("received_at", _TS), ("deviceId", _L), ("playerName", _S),
    ("score", _I), ("wordsUsed", _I), ("gameMode", _S), ("topWord", _S), ("topWordScore", _I),
    ("maxChainMultiplier", T.DoubleType()), ("gameDurationSeconds", T.DoubleType()),
    ("dailySeed", _S),
)

SUBMISSION_GAMES = _struct(("submission_id", _L), ("game_id", _L), ("ended_at", _TS))

PLAYS = _struct(("game_id", _L), ("seq", _L), ("t_ms", _L), ("kind", _S), ("word", _S))

TAPS = _struct(("game_id", _L), ("seq", _L), ("kind", _S), ("tile_id", _I), ("letter", _S))

WORD_LIST = _struct(("word", _S))

LEGACY_SCORES = _struct(
    ("legacy_id", _S), ("schema_version", _I), ("player_name", _S), ("score", _I),
    ("game_mode", _S), ("words_used", _I), ("game_duration_seconds", _I),
    ("max_chain_multiplier", _I), ("created_at", _TS),
)

DEVICES = _struct(
    ("device_id", _L), ("first_seen_at", _TS), ("user_agent", _S), ("language", _S),
    ("screen", _S), ("tz_offset_min", _I), ("canvas_data", _S), ("hardware_concurrency", _I),
    ("device_memory_gb", T.DoubleType()),
)

DEVICE_STORAGE = _struct(
    ("device_id", _L), ("storage_key", _S), ("storage_value", _S), ("captured_at", _TS),
)

BOARD_REQUESTS = _struct(
    ("request_id", _L), ("requested_at", _TS), ("kind", _S), ("player_name", _S),
    ("game_mode", _S), ("score", _I), ("request_date", _D),
)

# One entry of a browser's offline score list, as the client serialises it.
# Numbers may arrive as JSON strings, so every field is read as text first.
OFFLINE_ENTRY = _struct(
    ("id", _S), ("player_name", _S), ("score", _S), ("words_used", _S), ("top_word", _S),
    ("top_word_score", _S), ("game_mode", _S), ("game_duration_seconds", _S),
    ("max_chain_multiplier", _S), ("created_at", _S),
)

TABLES: dict[str, T.StructType] = {
    "scores": SCORES,
    "attempts": ATTEMPTS,
    "attempt_events": ATTEMPT_EVENTS,
    "submissions": SUBMISSIONS,
    "plays": PLAYS,
    "taps": TAPS,
    "word_list": WORD_LIST,
    "legacy_scores": LEGACY_SCORES,
    "devices": DEVICES,
    "device_storage": DEVICE_STORAGE,
    "board_requests": BOARD_REQUESTS,
}

#: Tables that only add details to rows of the others.
DETAIL_TABLES: dict[str, T.StructType] = {"submission_games": SUBMISSION_GAMES}

SCORE_COLUMNS = [f.name for f in SCORES.fields]

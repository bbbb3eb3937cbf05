"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mode labels in current use.
DAILY_MODE = "daily_challenge"
FREE_PLAY_MODE = "free_play"
MODES = (DAILY_MODE, FREE_PLAY_MODE)

# Letter values of the game's scoring rule (Scrabble-style), A to Z.
LETTER_VALUES = {
    "A": 1, "B": 3, "C": 3, "D": 2, "E": 1, "F": 4, "G": 2, "H": 4, "I": 1,
    "J": 8, "K": 5, "L": 1, "M": 3, "N": 1, "O": 1, "P": 3, "Q": 10, "R": 1,
    "S": 1, "T": 1, "U": 1, "V": 4, "W": 4, "X": 8, "Y": 4, "Z": 10,
}

# How many tiles of each letter the game's pool holds, A to Z.
TILE_POOL = {
    "A": 9, "B": 2, "C": 0, "D": 4, "E": 12, "F": 2, "G": 3, "H": 2, "I": 9,
    "J": 1, "K": 1, "L": 4, "M": 2, "N": 6, "O": 8, "P": 2, "Q": 1, "R": 6,
    "S": 4, "T": 6, "U": 4, "V": 2, "W": 2, "X": 1, "Y": 2, "Z": 1,
}

# Characters the client's trim() removes: ASCII whitespace and the Unicode
# space separators and line terminators.
WS_CHARS = "\\s\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
_TRIM_PATTERN = f"^[{WS_CHARS}]+|[{WS_CHARS}]+$"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_map(values: Mapping[str, int]) -> Column:
    """Literal map from upper-case letter to its number in ``values``."""
    items = []
    for letter, value in values.items():
        items += [F.lit(letter), F.lit(value)]
    return F.create_map(*items)


def word_points(word: str | Column) -> Column:
    """Sum of letter values over the upper-cased word; other characters score 0.

    Null words give null.
    """
    w = F.upper(col_or(word))
    values = letter_map(LETTER_VALUES)
    chars = F.split(w, "")
    total = F.aggregate(chars, F.lit(0), lambda acc, ch: acc + F.coalesce(F.try_element_at(values, ch), F.lit(0)))
    return F.when(w.isNull(), F.lit(None).cast("int")).when(w == "", F.lit(0)).otherwise(total)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (Unicode spaces included)."""
    return F.regexp_replace(col_or(c), _TRIM_PATTERN, "")


def round_half_up(c: str | Column) -> Column:
    """Round to the nearest integer with halves going up: 2.5 -> 3, -2.5 -> -2."""
    return F.floor(col_or(c) + F.lit(0.5))


def daily_seed(day: str | Column, salt: str) -> Column:
    """First ten hex digits of MD5 of ``yyyy-MM-dd`` followed by ``salt``."""
    d = col_or(day)
    return F.substring(F.md5(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(salt))), 1, 10)


def epoch_seed(day: str | Column) -> Column:
    """Seconds from the epoch to midnight UTC of ``day``."""
    return F.unix_date(col_or(day)).cast("long") * F.lit(86400)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(col_or(ts))


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col_or(ts))


def request_day(date_col: str = "request_date", ts_col: str = "requested_at") -> Column:
    """The asked day: the explicit date, else the UTC date of the timestamp."""
    return F.coalesce(F.col(date_col), utc_date(ts_col))


def ts_literal(value: str) -> Column:
    """An ISO-8601 instant such as ``2025-11-30T12:00:00Z`` as a timestamp literal."""
    return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))


def date_literal(value: str) -> Column:
    return F.to_date(F.lit(value))

"""The client's fallback player id: a 32-bit string hash in base 36.

The browser joins device attributes with ``|``, folds ``h = 31*h + unit`` over
the UTF-16 code units with 32-bit wrap-around, and names the player
``player_`` + ``abs(h)`` in lower-case base 36.  The fold is written with
Spark's higher-order ``aggregate`` over the code units taken from the
UTF-16BE encoding, in 64-bit arithmetic reduced modulo 2^32 at every step so
that ANSI overflow checks never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32
_HALF = 1 << 31


def utf16_units(s: Column) -> Column:
    """Array of the string's UTF-16 code units as longs."""
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    groups = F.regexp_extract_all(hexed, F.lit("([0-9A-F]{4})"), 1)
    return F.transform(groups, lambda g: F.conv(g, 16, 10).cast("long"))


def string_hash32(s: Column) -> Column:
    """Signed 32-bit value of ``h = 31*h + unit`` folded over the string."""
    unsigned = F.aggregate(utf16_units(s), F.lit(0).cast("long"),
                           lambda h, u: F.pmod(h * F.lit(31) + u, F.lit(_MOD)))
    return F.when(unsigned >= F.lit(_HALF), unsigned - F.lit(_MOD)).otherwise(unsigned)


def player_id_from_text(s: Column) -> Column:
    """``player_`` followed by ``abs(hash)`` in lower-case base 36."""
    magnitude = F.abs(string_hash32(s))
    return F.concat(F.lit("player_"), F.lower(F.conv(magnitude.cast("string"), 10, 36)))


def shortest_number_text(x: Column) -> Column:
    """Decimal text of a double without a trailing ``.0`` for whole values (8, 0.5)."""
    whole = x == F.floor(x)
    return F.when(x.isNull(), F.lit(None)).when(whole, F.floor(x).cast("long").cast("string")).otherwise(x.cast("string"))

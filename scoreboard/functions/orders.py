"""The board orderings and order-preserving sort keys.

SCORE order: score descending, then created_at, then id.
DAILY order: score descending, words_used ascending with nulls last, then
created_at, then id.
EFFICIENCY order: words_used ascending with nulls last, top_word_score
descending with nulls first, then created_at, then id; score plays no part.

``*_key`` builds a single struct whose ascending comparison equals the
ordering, so "first row per group" can be a ``min`` aggregate (partially
aggregated before the shuffle) instead of a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_order() -> list[Column]:
    return [F.col("score").desc(), F.col("created_at").asc(), F.col("id").asc()]


def daily_order() -> list[Column]:
    return [F.col("score").desc(), F.col("words_used").asc_nulls_last(),
            F.col("created_at").asc(), F.col("id").asc()]


def efficiency_order() -> list[Column]:
    return [F.col("words_used").asc_nulls_last(), F.col("top_word_score").desc_nulls_first(),
            F.col("created_at").asc(), F.col("id").asc()]


def desc_num(c: str) -> Column:
    """Ascending key for a numeric column sorted descending (nulls last)."""
    col = F.col(c)
    return F.struct(col.isNull().alias("n"), (-col.cast("long")).alias("v"))


def asc_nulls_last(c: str) -> Column:
    col = F.col(c)
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def desc_nulls_first(c: str) -> Column:
    col = F.col(c)
    return F.struct(col.isNotNull().alias("n"), (-col.cast("long")).alias("v"))


def score_key() -> Column:
    return F.struct(desc_num("score").alias("s"), F.col("created_at").alias("t"), F.col("id").alias("i"))


def daily_key() -> Column:
    return F.struct(desc_num("score").alias("s"), asc_nulls_last("words_used").alias("w"),
                    F.col("created_at").alias("t"), F.col("id").alias("i"))


def efficiency_key() -> Column:
    return F.struct(asc_nulls_last("words_used").alias("w"), desc_nulls_first("top_word_score").alias("x"),
                    F.col("created_at").alias("t"), F.col("id").alias("i"))

"""Generic table operations the jobs are built from.

Parquet tables have no constraints, defaults or triggers, so what the game's
database did with them is expressed here as DataFrame operations:

* ``insert_ignore``: insert rows unless their key already exists (a unique
  key, possibly unique only for some rows);
* ``add_columns``: add columns with defaults, leaving existing ones alone;
* ``conform``: bring rows of an older schema to the current one;
* ``apply_updates``: update rows by key and stamp ``updated_at``, as the
  update trigger did.

All are joins and unions over whole tables: nothing is looked up row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each absent column with its default; columns already present are untouched."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` under ``schema``: absent columns become typed nulls, present ones are cast."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str], where: Column | None = None,
                  order_key: Column | None = None) -> DataFrame:
    """``target`` plus the rows of ``rows`` whose key is not taken, as ON CONFLICT DO NOTHING.

    Only rows matching ``where`` are subject to the key (a key unique only for
    daily rows, say); other rows always pass, and so do rows with a null in the key, which equals no other key.  Among incoming rows with the
    same key the one with the smallest ``order_key`` wins (e.g. the first to
    arrive); without one, an arbitrary one.  ``inserted(...)`` gives only the
    rows that went in.
    """
    return target.unionByName(inserted(target, rows, keys, where, order_key))


def inserted(target: DataFrame, rows: DataFrame, keys: Sequence[str], where: Column | None = None,
             order_key: Column | None = None) -> DataFrame:
    """The rows ``insert_ignore`` would add.

    The first row per key is a ``min`` aggregate over (order key, row), so a
    key with very many incoming rows is reduced inside each task before the
    shuffle.
    """
    keys = list(keys)
    scoped = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    for c in keys:
        scoped = scoped & F.col(c).isNotNull()
    incoming = rows.withColumn("_scoped", scoped)
    free = incoming.filter(~F.col("_scoped")).drop("_scoped")
    keyed = incoming.filter(F.col("_scoped")).drop("_scoped")
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct((order_key if order_key is not None else F.lit(0)).alias("_o"),
                      *[F.col(c).alias(c) for c in others])
    firsts = keyed.groupBy(*keys).agg(F.min(packed).alias("_f")) \
        .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in others]).select(*rows.columns)
    taken = target.filter(where if where is not None else F.lit(True)).select(*keys).distinct()
    return firsts.join(taken, keys, "left_anti").select(*rows.columns).unionByName(free)


def apply_updates(target: DataFrame, changes: DataFrame, keys: str | Sequence[str], now: Column | None = None,
                  stamp: str = "updated_at") -> DataFrame:
    """``target`` with the columns in ``changes`` replaced on rows that match in all ``keys``.

    Matched rows get ``stamp`` = ``now`` (or the change's own ``stamp``
    column when it has one); unmatched rows are unchanged.  Each key may
    appear once in ``changes``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    changed_cols = [c for c in changes.columns if c not in keys]
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in changed_cols]).withColumn("_hit", F.lit(True))
    joined = target.join(renamed, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in target.columns:
        if c in changed_cols:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp and now is not None:
            out.append(F.when(hit, now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)

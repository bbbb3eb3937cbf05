"""Skew-safe ranking primitives.

Boards need three kinds of positional answers, and each has a plan that keeps
working when one mode, day or player holds a third of all rows:

``rank_rows``
    A full row number inside each group under a total order.  A window
    partitioned by the group would put a whole mode or day on one task, so
    the rows are instead range-partitioned on (group, order).  The sampled
    range bounds split even a single huge group across tasks.  Each task
    numbers its rows with ``monotonically_increasing_id`` after the local
    sort, and a tiny table of per-(partition, group) counts supplies the
    offset of every partition.  That table has at most partitions + groups
    rows, since each partition holds a contiguous run of groups, so it is
    broadcast after a bounded count confirms its size.  The numbered rows are checkpointed to the shared checkpoint
    folder first: counts and rows must come from one and the same
    partitioning, and a second, separately planned range shuffle could pick
    other bounds.

``first_rows``
    The first row of each key under an ordering, as a ``min`` over an
    order-preserving struct.  It is an aggregate, so every task reduces its
    rows to one per key before the shuffle, and a hot key costs no more than
    a cold one.

``count_prior_better``
    For every row, how many rows of its group arrived earlier *and* rank
    better: a two-dimensional dominance count.  A self-join would emit every
    pair of a day.  Instead the integer codes are split into base-16
    digits: ``q`` beats ``r`` (``code_q < code_r``) exactly when, at the
    highest digit where they differ, ``q``'s digit is the smaller one.  That
    turns the count into running per-digit counts per (group, level, higher
    digits), about log16(codes) copies per input row.  Running counts are
    split into blocks of consecutive arrivals: a window per (prefix, block) plus
    per-block totals summed over earlier blocks.  Blocks are cut by arrival
    number, so none exceeds its limit, even where most rows of a day arrive
    within a second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.operators.sizing import broadcast_if_small
from scoreboard.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def order_stats(df: DataFrame, code_col: str | None = None) -> dict:
    """Row count and largest code of ``df`` in one aggregate.

    ``count_prior_better`` and ``arrival_number`` choose their blocks and
    digit levels from these; computing them once on the narrow input and
    passing them in avoids re-running a long lineage just to measure it.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if code_col:
        aggs.append(F.max(F.col(code_col)).alias("_max_code"))
    return df.agg(*aggs).first().asDict()


def in_blocks(df: DataFrame, group_cols: Sequence[str], time_col: str, tie_col: str, rows: int) -> DataFrame:
    """Add ``_b``, the number of each row's block: ``rows`` rows of its group that arrived one after the other."""
    numbered = rank_rows(df, group_cols, [F.col(time_col), F.col(tie_col)], name="_b")
    return numbered.withColumn("_b", F.floor((F.col("_b") - 1) / F.lit(rows)).cast("long"))


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n row number within each group under ``order``.

    ``order`` must be a total order (end it with a unique column) so that the
    numbering is deterministic and survives task retries.  Null group values
    form their own group.
    """
    group_cols = list(group_cols)
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    n = _partitions(df, partitions)
    ordered = (df.repartitionByRange(n, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)

    counts = ordered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    in_part = Window.partitionBy("_pid").orderBy(*[F.col(c).asc_nulls_first() for c in group_cols]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    across = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        F.coalesce(F.sum("_n").over(in_part), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"),
    )
    cond = [ordered["_pid"] == offsets["_pid"]] + [
        ordered[c].eqNullSafe(offsets[f"_g{i}"]) for i, c in enumerate(group_cols)]
    # At most partitions + groups rows (see module docstring); broadcast once a
    # bounded count confirms it, which holds unless groups are very many.
    joined = ordered.join(broadcast_if_small(offsets), on=cond, how="inner")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    return joined.select(*[ordered[c] for c in df.columns], rank.alias(name))


def first_rows(df: DataFrame, keys: Sequence[str], order_key: Column, payload: Sequence[str],
               extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the payload of the row with the smallest ``order_key``.

    ``extra_aggs`` are further aggregate columns computed over the same groups.
    """
    keys = list(keys)
    packed = F.struct(order_key.alias("_k"), *[F.col(c).alias(c) for c in payload])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_best"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in keys and c != "_best"]
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], *extra_names)


def dense_codes(df: DataFrame, order: Sequence[Column], key_cols: Sequence[str], name: str = "code") -> DataFrame:
    """Dense 0-based code of each distinct ``key_cols`` value under ``order``.

    Returns a small table (one row per distinct key); equal keys share a code
    and a smaller code means better.  The distinct keys are few (bounded by
    the score domain), so one ordered window over them is cheap.
    """
    distinct = df.select(*key_cols).distinct()
    w = Window.orderBy(*order)
    return distinct.withColumn(name, (F.row_number().over(w) - F.lit(1)).cast("int"))


def count_prior_better(df: DataFrame, id_col: str, group_cols: Sequence[str], time_col: str, tie_col: str,
                       code_col: str, strict: bool = True, counts_col: str | None = None,
                       bucket_rows: int = 200_000, digit_bits: int = 4, name: str = "prior_better",
                       stats: dict | None = None) -> DataFrame:
    """Add ``name``: rows of the same group strictly earlier in (time, tie) whose code is lower.

    With ``strict=False`` an equal code also counts.  Codes are non-negative
    integers, group columns non-null, ``id_col`` unique.  When ``counts_col``
    is given only rows where it is true are counted (every row still gets
    an answer).  ``stats`` (from ``order_stats`` on this input or a superset
    of its rows) saves the measuring job.

    Codes are split into base-2^``digit_bits`` digits.  A row ``q`` has a lower
    code than ``r`` exactly when, at the highest digit where they differ,
    ``q``'s digit is smaller while all higher digits agree.  So for each digit
    level the row joins the partition of rows sharing its higher digits, and
    running per-digit counts (one window pass computing 2^digit_bits running
    sums) give how many earlier rows there had a smaller digit.  Summing over
    levels gives the answer; each row is copied once per level.
    """
    group_cols = list(group_cols)
    radix = 1 << digit_bits
    probe_code = F.col(code_col) + (F.lit(0) if strict else F.lit(1))
    stats = stats or order_stats(df, code_col)
    max_code = None if stats["_max_code"] is None else stats["_max_code"] + (0 if strict else 1)
    if max_code is None:
        return df.withColumn(name, F.lit(None).cast("long"))
    nlevels = max(1, -(-int(max_code).bit_length() // digit_bits))
    single = stats["_n"] <= bucket_rows
    blocks = df.withColumn("_b", F.lit(0).cast("long")) if single else in_blocks(df, group_cols, time_col, tie_col, bucket_rows)
    counts = F.col(counts_col) if counts_col else F.lit(True)
    base = blocks.select(*[F.col(c) for c in group_cols], F.col(time_col).alias("_t"), F.col(tie_col).alias("_tie"),
                     F.col(id_col).alias("_id"), F.col(code_col).cast("long").alias("_u"),
                     probe_code.cast("long").alias("_v"), (counts & F.col(code_col).isNotNull()).alias("_counts"),
                     "_b")
    levels = F.explode(F.sequence(F.lit(0), F.lit(nlevels - 1))).alias("_lvl")
    # At each level: the prefix of higher digits (partition), the row's own digit
    # (what it adds to the count) and the probe digit (what it asks about).
    per_level = base.select(*group_cols, "_t", "_tie", "_id", "_b", "_counts", "_u", "_v", levels).select(
        *group_cols, "_t", "_tie", "_id", "_b", "_counts", "_lvl",
        F.expr(f"shiftright(_u, _lvl * {digit_bits} + {digit_bits})").alias("_pu"),
        F.expr(f"shiftright(_u, _lvl * {digit_bits}) & {radix - 1}").cast("int").alias("_du"),
        F.expr(f"shiftright(_v, _lvl * {digit_bits} + {digit_bits})").alias("_pv"),
        F.expr(f"shiftright(_v, _lvl * {digit_bits}) & {radix - 1}").cast("int").alias("_dv"))
    # Counter copies live in the partition of their own prefix; probe copies in the
    # partition of the probe prefix.  They coincide unless strict=False carries into
    # a higher digit, so both are emitted and tagged.
    counters = per_level.filter(F.col("_counts")).select(
        *group_cols, "_t", "_tie", "_b", "_lvl", F.col("_pu").alias("_p"), F.col("_du").alias("_d"),
        F.lit(1).alias("_w"), F.lit(None).cast("long").alias("_probe"))
    probes = per_level.filter(F.col("_pv").isNotNull()).select(
        *group_cols, "_t", "_tie", "_b", "_lvl", F.col("_pv").alias("_p"), F.col("_dv").alias("_d"),
        F.lit(0).alias("_w"), F.col("_id").alias("_probe"))
    events = counters.unionByName(probes)
    cell = group_cols + ["_lvl", "_p"]

    digit_hits = [F.when((F.col("_w") == 1) & (F.col("_d") == j), 1).otherwise(0) for j in range(radix)]
    # A probe sorts before a counter at the same instant, so a row never counts itself.
    in_bucket = Window.partitionBy(*cell, "_b").orderBy("_t", "_tie", "_w") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = events.select(*cell, "_b", "_probe", "_d",
                          *[F.sum(h).over(in_bucket).alias(f"_r{j}") for j, h in enumerate(digit_hits)]) \
        .filter(F.col("_probe").isNotNull())
    if single:
        joined = local.select("*", *[F.lit(0).cast("long").alias(f"_o{j}") for j in range(radix)])
    else:
        totals = events.groupBy(*cell, "_b").agg(*[F.sum(h).alias(f"_c{j}") for j, h in enumerate(digit_hits)])
        earlier_buckets = Window.partitionBy(*cell).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*cell, "_b", *[F.coalesce(F.sum(f"_c{j}").over(earlier_buckets), F.lit(0))
                                               .alias(f"_o{j}") for j in range(radix)])
        joined = local.join(offsets, on=cell + ["_b"], how="inner")
    below = F.aggregate(
        F.slice(F.array(*[F.col(f"_r{j}") + F.col(f"_o{j}") for j in range(radix)]), F.lit(1), F.greatest(F.col("_d"), F.lit(1))),
        F.lit(0).cast("long"), lambda acc, x: acc + x)
    below = F.when(F.col("_d") == 0, F.lit(0).cast("long")).otherwise(below)
    per_probe = joined.groupBy("_probe").agg(F.sum(below).alias("_pb"))
    out = df.join(per_probe, df[id_col] == per_probe["_probe"], "left")
    result = F.when(F.col(code_col).isNull(), F.lit(None).cast("long")) \
        .otherwise(F.coalesce(F.col("_pb"), F.lit(0)).cast("long"))
    return out.select(*[df[c] for c in df.columns], result.alias(name))


def arrival_number(df: DataFrame, group_cols: Sequence[str], time_col: str, tie_col: str,
                   name: str = "arrival", bucket_rows: int = 200_000, stats: dict | None = None) -> DataFrame:
    """Add ``name`` = 1..n position of each row within its group in (time, tie) order.

    Small tables are numbered by a window per group, larger ones by a sort that spreads a group over many tasks.
    """
    stats = stats or order_stats(df)
    if stats["_n"] > bucket_rows:
        return rank_rows(df, group_cols, [F.col(time_col), F.col(tie_col)], name=name)
    whole = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy(F.col(time_col), F.col(tie_col))
    return df.withColumn(name, F.row_number().over(whole).cast("long"))

"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document of a source is then
expected ``target / source size`` times in the mix.  Laying the expected copies
of a source's documents end to end, starting at one random offset, a document
is emitted once for each whole number its stretch crosses: its copies are the
expected number rounded down or up.  Documents are laid out by size, so that
the sampled ones spread evenly over all sizes and the words taken stay within
about one document of the target.

The running sums need each document's position within its source.  Sources may
hold any share of all rows, so positions come from a range-partitioned
numbering instead of a window over a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.llm.tables import read, row_key
from scoreboard.operators.ranking import rank_rows
from scoreboard.operators.sizing import broadcast_if_small

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source from rows (source, source_size).

    Sources in code-point order, null last, weigh ``weights``, repeating, and share all words by weight.
    No target exceeds ``max_copies`` times its source's size; the excess is shared again by weight among the
    others.  That ends at a single level L: a target is the smaller of weight * L and its cap.  L follows from
    running sums over the sources ordered by the level at which they reach their cap.  The table has one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - capped_before) / weight_left)
    # The first source that stays under its cap at its own level sets the level of all.
    fits = F.min(F.when(F.col("weight") * F.col("level") <= F.col("cap"),
                        F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least(F.col("cap"), F.col("weight") * F.coalesce(fits, F.lit(0.0)))) \
        .select("source", "source_size", "target")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
             seed: int = 0) -> DataFrame:
    """Rows (doc_id, row, source, size, source_size, target, copies): how often the mix takes each row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``row`` is a hash of the first two.  Null sources form one
    source; documents without words have size 0 and are taken like any other; equal rows are separate documents.
    An empty table gives none.  The same rows and ``seed`` give the same copies.
    """
    sized = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "source",
                        word_count(F.col("text")).alias("size"))
    numbered = rank_rows(sized, ["source"], [F.col("size"), F.col("doc_id").asc_nulls_first(), F.col("row")],
                         name="position")
    targets = source_targets(numbered.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    crossed = F.floor(F.col("position") * rate + offset) - F.floor((F.col("position") - 1) * rate + offset)
    return numbered.join(broadcast_if_small(named, 100_000), F.col("source").eqNullSafe(F.col("_source"))) \
        .select("doc_id", "row", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with every row repeated as often as the mix takes it, numbered by ``copy``.

    Rows taken 0 times are left out; rows equal in id and text are each taken their average number of times,
    rounded up.  A column of ``docs`` named ``copy`` is replaced.
    """
    copies = plan_mix(docs, weights, max_copies, seed).groupBy("row") \
        .agg(F.ceil(F.avg("copies")).cast("int").alias("_copies")).filter("_copies > 0") \
        .withColumnRenamed("row", "_row")
    kept = [c for c in docs.columns if c != "copy"]
    return docs.withColumn("_key", row_key("doc_id", "text")).join(copies, F.col("_key") == F.col("_row")) \
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words the production mix takes from each document of the corpus, beside its source's size and target."""
    plan = plan_mix(read(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

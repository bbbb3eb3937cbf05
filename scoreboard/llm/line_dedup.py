"""Removing lines that repeat across a corpus, exactly or but for one word.

Distance between lines is counted in edited words: inserted, deleted or replaced.
Two lines are at most one edit apart just when deleting at most one word from each
makes them equal.  So each line sends out keys of all its variants with one word
deleted; equal keys meet, the distance is verified on the words, and the line that
comes first in the corpus stays.

Only lines that share their first or last half with another line can be one edit
apart, so only those send out variants.  No step forms pairs within a group: every
line is held against the earliest line of each key, found by an aggregate.

A short line, such as a heading, says little by repeating.  It can go with the text it
belongs to, so that nothing is left of a copied document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.llm.tables import read, row_key, stored
from scoreboard.operators.ranking import rank_rows
from scoreboard.operators.sizing import broadcast_if_small

#: Shorter lines, such as headings and list marks, never go on their own.
MIN_WORDS = 5
#: Shorter lines must repeat exactly to be removed: one word is too much of them.
MIN_WORDS_EDITED = 10
#: A repeated short line (s) in a row of such lines between removed lines (x) or a removed line and an end of the text.
#: The first of a row looks ahead to its end; the others follow a match.
_LEFT_OVER = r"(?:(?<=x)(?=s++(?:x|\z))|\A(?=s++x)|(?!\A)\G)s"


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Rows (line, content, n, place) of all lines long enough; ``place`` orders them by document and position."""
    return docs.select("doc_id", row_key("doc_id", "text").alias("row"),
                       F.posexplode(F.split("text", "\n")).alias("at", "whole")) \
        .select("doc_id", "row", "at", F.trim("whole").alias("content")) \
        .withColumn("n", _word_count(F.col("content"))).filter(F.col("n") >= min_words) \
        .select(F.xxhash64("content").alias("line"), "content", "n", F.struct("doc_id", "row", "at").alias("place"))


def _halves() -> Column:
    """Keys of a line's first and last half, such that lines one edit apart share one of them."""
    sizes = ["n div 2", "(n - 1) div 2", "-(n - n div 2)", "-(n - 1 - (n - 1) div 2)"]
    return F.array_distinct(F.array(*[F.xxhash64(F.lit(k // 2), F.expr(f"substring_index(content, ' ', int({size}))"))
                                      for k, size in enumerate(sizes)]))


def _variants(lines: DataFrame) -> DataFrame:
    """Rows (number, key, role) for each line and each of its variants.

    Role 0: one word deleted, with its position, to meet lines with another word there.  Role 1: one word
    deleted, to meet lines that lack it, which are the same key's role 2.  A sequence's key combines hashes of
    its words and their positions by exclusive or, so running totals give all variants of a line at once.
    """
    words = lines.select("number", F.posexplode("words").alias("i", "word")) \
        .select("number", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    whole = Window.partitionBy("number")
    so_far = whole.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")) \
        .bitwiseXOR(F.bit_xor("moved").over(whole)).bitwiseXOR(F.bit_xor("moved").over(so_far))

    def entry(role: int, key: Column) -> Column:
        return F.struct(key.alias("key"), F.lit(role).alias("role"))

    entries = F.array(entry(0, F.xxhash64("rest", "i")), entry(1, F.col("rest")),
                      F.when(F.col("i") == 0, entry(2, F.col("all"))))
    return words.select("number", "i", rest.alias("rest"), F.bit_xor("here").over(whole).alias("all")) \
        .select("number", F.inline(F.array_compact(entries)))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether a common start and a common end leave at most one word of either line."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def first_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED) -> DataFrame:
    """Rows (line, place) of the lines that no earlier line repeats, of those with ``min_words`` words or more."""
    lines = _lines(docs, min_words)
    # An earlier line may lack a word of the shortest lines that can go.
    compared = F.col("n") >= min_words_edited - 1
    halves = F.when(compared, _halves())
    distinct = stored(lines.select("line", "place", halves.alias("halves"))
                      .groupBy("line").agg(F.min("place").alias("place"), F.first("halves").alias("halves")))
    half = distinct.select("line", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b").select("half")
    near = stored(half.join(shared, "half", "left_semi").select("line").distinct())

    words = lines.filter(compared).join(broadcast_if_small(near), "line", "left_semi") \
        .groupBy("line").agg(F.min("place").alias("place"), F.split(F.first("content"), " ").alias("words"))
    # Numbers in the order of the corpus stand for the lines, so that variants are small.
    words = rank_rows(words, [], [F.col("place")], name="number")
    variants = _variants(words)
    earliest = variants.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(F.when(F.col("role") == r, F.col("number"))).alias(f"e{r}") for r in range(3)]) \
        .filter("n > 1")
    partner = F.when(F.col("role") == 0, F.col("e0")).when(F.col("role") == 1, F.col("e2")).otherwise(F.col("e1"))
    met = variants.join(earliest, "key").select("number", partner.alias("earlier")).filter("earlier < number").distinct()
    edited = met.join(words.select("number", "line", F.col("words").alias("a")), "number") \
        .join(words.select(F.col("number").alias("earlier"), F.col("words").alias("b")), "earlier") \
        .filter((F.size("a") >= min_words_edited) & _one_edit_apart(F.col("a"), F.col("b"))).select("line").distinct()
    return distinct.join(edited, "line", "left_anti").select("line", "place")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED,
                          short_lines: bool = False) -> DataFrame:
    """``docs`` with every line cut from ``text`` that an earlier line of the corpus repeats, plus ``lines_cut``.

    Lines are compared without the spaces around them; single spaces part words.  Of equal lines the first stays, by document id
    and position; a line of ``min_words_edited`` words or more also goes when an earlier line is one word edit
    away, whether that one stays or not, and even if it is one word shorter than that.  Lines under ``min_words`` words stay; with ``short_lines``, those that
    equal an earlier line go too where the longer lines around them went, at a higher cost.  Null and empty texts stay as
    they are, and rows equal in id and text are treated alike.  A column named ``lines_cut`` is replaced.
    """
    first = first_lines(docs, 0 if short_lines else min_words, min_words_edited) \
        .groupBy(F.col("place.row").alias("_row")).agg(F.collect_set("place.at").alias("_first"))
    lines = F.split("text", "\n")
    # A letter for each line: f for the first of its kind, else s for a short line and x for a longer one.
    long = F.transform(lines, lambda line: _word_count(F.trim(line)) >= min_words)
    marks = F.concat(
        F.transform(long, lambda x, i: F.struct(i.alias("at"), F.when(x, "x").otherwise("s").alias("mark"))),
        F.transform(F.coalesce("_first", F.array().cast("array<int>")),
                    lambda i: F.struct(i.alias("at"), F.lit("f").alias("mark"))))
    marks = F.regexp_replace(F.array_join(F.transform(F.sort_array(marks), lambda m: m["mark"]), ""), "f[sx]", "f")
    if short_lines:
        marks = F.regexp_replace(marks, _LEFT_OVER, "x")
    columns = [c for c in docs.columns if c != "lines_cut"]
    return docs.withColumn("_key", row_key("doc_id", "text")) \
        .join(first, F.col("_key") == F.col("_row"), "left") \
        .withColumn("_marks", marks) \
        .withColumn("lines_cut", F.coalesce(F.length("_marks") - F.length(F.replace("_marks", F.lit("x"), F.lit(""))), F.lit(0))) \
        .withColumn("text", F.when(F.col("lines_cut") == 0, F.col("text")).otherwise(
            F.array_join(F.zip_with(lines, F.split("_marks", ""), lambda line, mark: F.when(mark != "x", line)), "\n"))) \
        .select(*columns, "lines_cut")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus without the lines that an earlier one holds."""
    return remove_repeated_lines(read(spark, root, "documents").select("doc_id", "text"), short_lines=True)

"""From raw documents to a training mix: five stages, each reading what the one before it kept.

Every stage takes the session, the documents and the folder of the corpus tables, and returns documents.  Columns it
doesn't need pass through unchanged, whatever their names, and an empty table gives an empty one.  ``run`` applies the stages in
order and stores each result as Parquet in a new folder of the session's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm import contamination, importance, line_dedup, shingle_join, source_mix
from scoreboard.llm.tables import keeping_columns, read
from scoreboard.session import fresh_output_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that resemble those labelled good.

    Null and empty texts are drawn like borderline ones; rows equal in id and text stay or go together.
    """
    return keeping_columns(docs, lambda rows: importance.resample(rows, read(spark, root, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without any text go.

    Null and empty texts stay as they are, and rows equal in id and text are treated alike.
    """
    def cut(rows: DataFrame) -> DataFrame:
        return line_dedup.remove_repeated_lines(rows, short_lines=True) \
            .filter((F.col("lines_cut") == 0) | F.col("text").rlike(r"(?U)\S"))

    return _recounted(keeping_columns(docs, cut))


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    Texts without words all stay, and so do rows repeated whole with the id that stays.
    """
    return shingle_join.drop_similar(docs, size=5, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated, without the benchmark passages that some still quote.

    Null and empty texts stay, and repeated rows are each judged.
    """
    return _recounted(contamination.remove_benchmark_text(docs, read(spark, root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words, numbered by ``copy``.

    Null sources form one source, and texts without words are taken like any other.
    """
    return keeping_columns(docs, source_mix.mix_sources, ("doc_id", "text", "source"), ("copy",))


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix made from the ``documents`` table under ``root``."""
    folder = fresh_output_dir(spark, "corpus")
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Choosing the documents of a raw corpus that resemble a trusted one, by importance resampling.

Two generative models count hashed words and word pairs: one over the trusted
documents, one over the whole raw corpus.  A document's importance weight is the
ratio of the two likelihoods of its text.  Drawing k documents without
replacement, with chances in proportion to their weights, equals adding one Gumbel
random number to each log weight and taking the k largest sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import read, row_key, share_code
from scoreboard.llm.words import WORDS_AND_SIGNS, Words, combine, in_small_parts, split_words, text_bytes, with_computed
from scoreboard.operators.ranking import rank_rows
from scoreboard.operators.sizing import broadcast_if_small

BUCKETS = 1 << 14
SMOOTHING = 10.0

COUNTS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("raw", T.LongType()),
                       T.StructField("trusted", T.LongType())])
WEIGHT = T.StructType([T.StructField("log_weight", T.DoubleType())])


def _features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours, and the text each belongs to."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    together = text[1:] == text[:-1]
    pairs = combine(words.hashes[:-1], words.hashes[1:])[together]
    return (np.concatenate([words.hashes, pairs]) % np.uint64(buckets)).astype(np.int64), \
        np.concatenate([text, text[1:][together]])


def count_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Rows (bucket, raw, trusted): how often each bucket occurs in all ``docs`` and in those with ``trusted`` true.

    Every task adds up its documents before the shuffle, so it sends a row per bucket at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in in_small_parts(batches):
            feature, text = _features(split_words(text_bytes(batch.column("text")), WORDS_AND_SIGNS), buckets)
            trusted = np.array([bool(x) for x in batch.column("trusted").to_pylist()], bool)
            raw += np.bincount(feature, minlength=buckets)
            good += np.bincount(feature[trusted[text]], minlength=buckets)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(raw[seen]), pa.array(good[seen])],
                                         COUNTS.names)

    share_code(docs.sparkSession)
    return docs.select("text", "trusted").mapInArrow(run, COUNTS) \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS, smoothing: float = SMOOTHING) -> np.ndarray:
    """Log likelihood ratio, trusted to raw, of each bucket; at most ``buckets`` rows reach the driver."""
    table = counts.toPandas()
    raw, trusted = np.full(buckets, smoothing), np.full(buckets, smoothing)
    raw[table["bucket"]] += table["raw"]
    trusted[table["bucket"]] += table["trusted"]
    return np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())


def with_log_weight(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` plus ``log_weight``, the log likelihood ratio of the whole text; 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def compute():
        ratios = shared.value

        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            feature, text = _features(split_words(text_bytes(batch.column("text")), WORDS_AND_SIGNS), len(ratios))
            return [pa.array(np.bincount(text, ratios[feature], batch.num_rows))]

        return of_batch

    return with_computed(docs, WEIGHT, compute)


def with_trust(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` plus ``trusted``: true or false by its label's ``quality`` of 1 or 0, null without a label."""
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")) \
        .agg((F.min("quality") == 1).alias("trusted"))
    return docs.drop("trusted").join(broadcast_if_small(marks), F.col("doc_id") == F.col("_labelled"), "left") \
        .drop("_labelled")


def gumbel(seed: int, *columns: str) -> Column:
    """A standard Gumbel random number that depends on ``seed`` and the row's ``columns`` alone."""
    bits = 1 << 52
    uniform = (F.pmod(F.xxhash64(F.lit(seed), row_key(*columns)), F.lit(bits)) + F.lit(0.5)) / F.lit(float(bits))
    return -F.log(-F.log(uniform))


def good_share(docs: DataFrame) -> tuple[int, float]:
    """Number of rows, and the share of good ones among the labelled: the upper end of its 95% range."""
    n, labelled, good = docs.agg(F.count(F.lit(1)), F.count("trusted"), F.count_if("trusted")).first()
    if not good:
        return n, 1.0
    share = good / labelled
    return n, min(1.0, share + 2 * math.sqrt(share * (1 - share) / labelled))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, plus their ``log_weight``.

    As many rows are drawn as the corpus is expected to hold good ones, judged by the labelled rows.  Weights
    are those of whole texts.  Rows with null or empty texts weigh 1 and are drawn by chance among the
    borderline ones; rows equal in id and text are drawn together.  Without good labels, or when all are
    good, every row stays.  The same rows, labels and ``seed`` give the same draw.
    """
    marked = with_trust(docs, labels)
    weighted = with_log_weight(docs, log_ratios(count_features(marked)))
    rows, share = good_share(marked)
    kept = math.ceil(rows * share)
    if kept >= rows:
        return weighted
    ticket = F.col("log_weight") + gumbel(seed, "doc_id", "text")
    tickets = rank_rows(weighted.select(ticket.alias("ticket")), [], [F.col("ticket").desc()])
    last = tickets.filter(F.col("rank") == kept).first()["ticket"]
    return weighted.filter(ticket >= F.lit(last))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the corpus that the production quality filter keeps, with their importance weights."""
    drawn = resample(read(spark, root, "documents"), read(spark, root, "labels"))
    return drawn.select("doc_id", "source", "lang", "log_weight")

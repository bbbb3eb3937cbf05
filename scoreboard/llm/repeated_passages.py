"""Removing passages that an earlier text of the corpus holds, by parsing every text relative to the others.

A window is a run of ``size`` words.  Texts are parsed into factors, runs of windows that the index of earlier text
holds; every word of such a factor is a repeat.  The index has to serve a corpus of any size, so it is a table, and its
reference blocks are cut where the text itself says: a block holds the neighbouring windows that share their least run of
``ANCHOR`` words, its anchor.  Equal passages have equal blocks wherever they stand, except at their ends.

So whole blocks are looked up first, and most of a factor needs no more.  Single windows are looked up only where a factor
may begin or end inside a block: in blocks whose anchor also stands in a different block.

Nothing gathers the occurrences of a block: the index only keeps the first one, so a passage repeated in a third of all texts
costs no more than any other.  Each text then learns which of its blocks and windows come first, and the rest are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import keeping_columns, read, share_code, stored
from scoreboard.llm.words import UNCHANGED, in_small_parts, run_hashes, split_words, text_bytes, with_computed
from scoreboard.operators.sizing import broadcast_if_small

#: Words whose least hash marks a block.  Longer ones meet by chance less often, shorter ones give larger blocks.
ANCHOR = 8
CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                        T.StructField("n_removed", T.LongType())])


class Blocks(NamedTuple):
    """Blocks of a list of texts: hashes of all words, and for each block its text, first window, windows and anchor."""

    words: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def _blocks(texts: list[bytes | None], size: int) -> Blocks:
    hashes, offsets, *_ = split_words(texts, UNCHANGED)
    windows = len(hashes) - size + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return Blocks(hashes, offsets, none, none, none, hashes[:0])
    anchor = min(ANCHOR, size)
    runs = run_hashes(hashes, np.arange(len(hashes) - anchor + 1), anchor)
    # The first of equal runs, so that no two windows of a block are equal.
    least = np.lib.stride_tricks.sliding_window_view(runs, size - anchor + 1).argmin(axis=1) + np.arange(windows)
    text = np.searchsorted(offsets, np.arange(windows), side="right") - 1
    whole = np.flatnonzero(np.arange(windows) + size <= offsets[text + 1])
    least, text = least[whole], text[whole]
    first = np.flatnonzero(np.diff(least, prepend=-1) | np.diff(text, prepend=-1))
    return Blocks(hashes, offsets, text[first], whole[first], np.diff(first, append=len(whole)), runs[least[first]])


def _rows(docs: DataFrame, added: str, rows_of: Callable[[pa.RecordBatch], tuple[np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """Rows (doc_id, row, ...) that ``rows_of`` gives for each batch: the number of the text of each row, and its columns."""
    schema = T.StructType([docs.schema["doc_id"], docs.schema["row"], *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            text, columns = rows_of(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(text)) for c in ("doc_id", "row")),
                                              *(pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns)], schema.names)

    share_code(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def _all_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, row, at, anchor, block) of all blocks; ``block`` is a hash of all its words."""
    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        found = _blocks(text_bytes(batch.column("text")), size)
        return found.text, [(found.starts - found.offsets[found.text]).astype(np.int32), found.anchors,
                            run_hashes(found.words, found.starts, found.windows + size - 1)]

    return _rows(docs.select("doc_id", "row", "text"), "at int, anchor long, block long", rows_of)


def _within(starts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Positions in all words of the positions listed for each text."""
    sizes = np.diff(starts.offsets.to_numpy())
    return starts.flatten().to_numpy() + np.repeat(offsets[:-1], sizes)


def _windows(blocks: Blocks, of: np.ndarray) -> np.ndarray:
    """First words of all windows in the blocks ``of``."""
    sizes = blocks.windows[of]
    return np.repeat(blocks.starts[of] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _mixed_windows(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, row, at, anchor, window) of all windows in the blocks that ``mixed`` lists for each text."""
    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        found = _blocks(text_bytes(batch.column("text")), size)
        asked = np.isin(found.starts, _within(batch.column("mixed"), found.offsets))
        starts = _windows(found, asked)
        text = np.repeat(found.text[asked], found.windows[asked])
        return text, [(starts - found.offsets[text]).astype(np.int32), np.repeat(found.anchors[asked], found.windows[asked]),
                      run_hashes(found.words, starts, size)]

    return _rows(docs, "at int, anchor long, window long", rows_of)


def _without_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` cleaned of all windows but those in the blocks listed in ``blocks`` and those listed in ``windows``."""
    def compute():
        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = text_bytes(batch.column("text"))
            found = _blocks(texts, size)
            repeated = np.zeros(len(found.words) + 1, bool)
            repeated[_windows(found, ~np.isin(found.starts, _within(batch.column("blocks"), found.offsets)))] = True
            repeated[_within(batch.column("windows"), found.offsets)] = False
            starts = np.flatnonzero(repeated)
            change = np.bincount(starts, minlength=len(repeated)) - np.bincount(starts + size, minlength=len(repeated))
            kept = np.cumsum(change)[:-1] == 0
            counts = np.diff(found.offsets)
            removed = counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[found.offsets])
            keep = np.split(kept, found.offsets[1:-1])
            cleaned = [b" ".join(compress((text or b"").split(), of.tolist())) for text, of in zip(texts, keep)]
            return [pa.array(cleaned, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)]

        return of_batch

    return with_computed(docs, CLEANED, compute)


def _place() -> Column:
    return F.struct("doc_id", "row", "at").alias("place")


def _per_text(places: DataFrame, **lists: Column) -> DataFrame:
    """The values of each text's places in lists."""
    return places.groupBy(F.col("place.doc_id").alias("id"), F.col("place.row").alias("of")) \
        .agg(*[F.collect_list(values).alias(name) for name, values in lists.items()])


def _joined(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("of")), how).drop("id", "of")


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` without the words that lie in a run of ``size`` words which also starts earlier in the corpus.

    Earlier means in a text with a smaller ``doc_id``, or before in the same text.  Runs are judged on the texts as
    given.  ``text`` becomes the kept words joined by one space; ``n_words`` and ``n_removed`` count all words and the
    removed ones.

    Null texts count as empty.  Texts under ``size`` words keep all.  Texts without an id come first; of different
    texts with one id, one always comes before the other.  Rows equal in id and text count as one text.  An empty table gives an
    empty one.  Input columns named ``n_words`` or ``n_removed`` are replaced; all others stay.
    """
    return keeping_columns(docs, lambda rows: _cleaned(rows, size), added=("n_words", "n_removed"))


def _cleaned(docs: DataFrame, size: int) -> DataFrame:
    texts = docs.withColumn("row", F.hash("text"))
    place, several = F.col("place"), F.col("one") != F.col("other")

    blocks = _all_blocks(texts, size)
    anchors = blocks.groupBy("anchor").agg(F.min("block").alias("one"), F.max("block").alias("other"), F.min(_place()).alias("place"))
    first = stored(_per_text(anchors, blocks=F.when(~several, place["at"]), anchors=F.when(several, F.col("anchor"))))
    shared = first.select(F.explode("anchors").alias("anchor"))
    mixed = blocks.join(broadcast_if_small(shared), "anchor", "left_semi").groupBy("anchor", "block").agg(F.min(_place()).alias("place"))
    windows = _mixed_windows(_joined(texts, _per_text(mixed, mixed=place["at"]), "inner"), size) \
        .groupBy("anchor", "window").agg(F.min(_place()).alias("place"))

    known = _joined(_joined(texts, first.drop("anchors"), "left"), _per_text(windows, windows=place["at"]), "left")
    none = F.array().cast("array<int>")
    return _without_repeats(known.withColumns({c: F.coalesce(c, none) for c in ("blocks", "windows")}), size)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of words, how many of them repeat earlier passages, and a digest of the rest."""
    return remove_repeated_passages(read(spark, root, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Linking documents whose word shingles overlap, by adaptive prefixes.

All shingles have one global order, rare ones first.  Documents that reach the
wanted similarity then share their rarest common shingles near the start of their
ordered sets, so only these prefixes are joined.  A longer prefix must share
correspondingly more shingles before the pair is verified.  Each document picks
the length at which its expected candidates cost least, judged by how frequent its
shingles are.

Groups of copies must not turn into all their pairs.  Documents with equal sets
count as one.  Among the rest, a first pass verifies each document only against a
hub of its shingles, which ties large groups together.  Documents that resemble the
same hub, but not all enough to link, share most of their shingles with each other.
They are told apart by how they differ from the hub: two of them can only link if they have
most of these differences in common.  The last pass looks at the other pairs that no
earlier link connects, so it finds every connection that is left without listing the
pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.components import connected_components
from scoreboard.llm.tables import keeping_columns, read, row_key, share_code, stored
from scoreboard.llm.words import SPACED, combine, in_small_parts, mix, split_words, text_bytes, with_computed
from scoreboard.operators.sizing import broadcast_if_small

#: Cells that shingles are counted in.  Sharing a cell only blurs the order, which any order would serve.
CELLS = 1 << 20
PARTS = 16
#: Most shingles that two prefixes may have to share.
MAX_SHARED = 4
#: Cost of verifying a candidate, in entries read from the lists of shingles.
VERIFY_COST = 20
#: Share of a set's prefix that a hub must have to be worth verifying.
HUB_SHARE = 0.1

COUNTS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("counts", T.BinaryType())])
PREFIX = T.StructType([T.StructField("set", T.LongType()), T.StructField("n_shingles", T.LongType()),
                       T.StructField("shared", T.IntegerType()), T.StructField("common", T.DoubleType()),
                       T.StructField("prefix", T.ArrayType(T.LongType()))])
SHINGLES = T.StructType([T.StructField("shingles", T.BinaryType())])


def _shingles(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text of fewer words is one shingle."""
    words = split_words(texts, SPACED)
    n = len(words.hashes) - size + 1
    runs = combine(*(words.hashes[i:i + n] for i in range(size))) if n > 0 else words.hashes[:0]
    out = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(mix(combine(*words.hashes[a:b].reshape(-1, 1)) + np.uint64(b - a)) if b > a else words.hashes[:0])
    return out


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall in each cell, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in in_small_parts(batches):
            sets = _shingles(text_bytes(batch.column("text")), size)
            total += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in np.split(total, PARTS)])],
                                         COUNTS.names)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // PARTS, np.int64)
        for batch in batches:
            for x in batch.column("counts").to_pylist():
                total += np.frombuffer(x, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], COUNTS.names)

    parts = docs.select("text").mapInArrow(count, COUNTS).groupBy("part").applyInArrow(add, COUNTS).collect()
    out = np.zeros((PARTS, CELLS // PARTS), np.int64)
    for part in parts:
        out[part["part"]] = np.frombuffer(part["counts"], np.int64)
    return out.ravel()


def _prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, float, np.ndarray]:
    """How many shingles a pair must share in the prefixes, how frequent the set's shingles are, and the prefix."""
    n = len(shingles)
    common = -(-percent * n // 100)
    met = counts[(shingles % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((shingles, met))
    longest = min(MAX_SHARED, common)
    lists = np.cumsum(met[order[:n - common + longest]])
    shared = np.arange(1, longest + 1)
    ends = n - common + shared
    best = int(np.argmin(ends + lists[ends - 1] * (1 + VERIFY_COST / shared ** 2)))
    return best + 1, float(met.mean()), shingles[order[:ends[best]]]


def _with_prefix(docs: DataFrame, size: int, percent: int) -> DataFrame:
    counts = count_shingles(docs, size)
    # What chance puts in a cell says nothing about a shingle.
    shared = docs.sparkSession.sparkContext.broadcast(np.maximum(counts - int(np.median(counts)), 0).astype(np.int32))

    def compute():
        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = _shingles(text_bytes(batch.column("text")), size)
            prefixes = [_prefix(s, shared.value, percent) if len(s) else (0, 0.0, s) for s in sets]
            keys = [int(mix(np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))).view(np.int64)) if len(s) else None for s in sets]
            return [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([p[0] for p in prefixes], pa.int32()), pa.array([p[1] for p in prefixes]),
                    pa.array([p[2].view(np.int64) for p in prefixes], pa.list_(pa.int64()))]

        return of_batch

    return with_computed(docs, PREFIX, compute)


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets, whether they reach the similarity, and ``apart``, the shingles of only one of them.

    ``apart`` is null where it holds more than half as many shingles as the sets on average.
    """
    needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(sets.select("set", "row"), "set")

    def compute():
        return lambda batch: [pa.array([s.tobytes() for s in _shingles(text_bytes(batch.column("text")), size)])]

    texts = docs.select("row", "text").join(broadcast_if_small(needed), "row")
    full = with_computed(texts, SHINGLES, compute).select("set", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, apart = [], []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                differ = np.setxor1d(x, y, assume_unique=True)
                both = (len(x) + len(y) - len(differ)) // 2
                similar.append(100 * both >= percent * (both + len(differ)))
                apart.append(differ.view(np.int64) if 4 * len(differ) <= len(x) + len(y) else None)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_()),
                                              pa.array(apart, pa.list_(pa.int64()))], ["a", "b", "similar", "apart"])

    return pairs.select("a", "b").join(full.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(full.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b") \
        .mapInArrow(compare, "a long, b long, similar boolean, apart array<long>")


def _unlike(n: Column, percent: int) -> Column:
    """How many shingles of a set of ``n`` a linked set can lack if it is no smaller."""
    return F.floor(n - F.lit(2 * percent) * n / F.lit(100 + percent)).cast("long")


def _near_size(a: str, b: str, percent: int) -> Column:
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def _to_hubs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set with the hub it shares most shingles with.

    The hub of a shingle and size range is the set whose own shingles are the most frequent.  Among near copies
    that is the one with the fewest changes, which is the closest to all others.  Hubs that share less than
    ``HUB_SHARE`` of the set's prefix are passed over, as the second pass finds what this one leaves.
    """
    banded = entries.withColumn("band", F.floor(F.log("n") / -F.log(F.lit(percent / 100))))
    hubs = banded.groupBy("shingle", "band").agg(F.max_by("set", F.struct("common", "set")).alias("hub"), F.count(F.lit(1)).alias("members")) \
        .filter("members > 1").drop("members")
    return banded.join(hubs, ["shingle", "band"]).filter("set != hub") \
        .groupBy("set", "hub").agg(F.count(F.lit(1)).alias("count"), F.first("length").alias("length")) \
        .filter(F.col("count") >= HUB_SHARE * F.col("length")).groupBy("set").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")) \
        .select(F.col("set").alias("a"), F.col("hub").alias("b"))


def _beside(near: DataFrame, percent: int) -> DataFrame:
    """The linked pairs among sets that resemble the same hub, but belong to different components.

    ``near`` has rows (set, hub, n, component, main, apart), with the hub's own component as ``main``.  Two sets differ in
    the shingles that tell just one of them from the hub.  So those that link have enough of ``apart`` in common, and
    one of these stands early when the rare ones come first.
    """
    near = near.withColumn("gap", F.size("apart"))
    each = near.select("set", "hub", F.explode("apart").alias("shingle"))
    several = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    order = each.join(several, ["hub", "shingle"]).groupBy("set").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("order"))
    early = near.drop("apart").join(order, "set").select("*", F.posexplode("order").alias("place", "entry")) \
        .select("set", "hub", "n", "component", "main", "gap", F.col("entry.shingle").alias("shingle"),
                (F.col("place") + F.col("gap") - F.size("order")).alias("at"))
    x, y = early.filter("component != main").alias("x"), early.alias("y")
    common = F.ceil((F.col("x.gap") + F.col("y.gap") - F.lit(100 - percent) * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent)) / 2)
    pairs = x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.set") < F.col("y.set")))
                   & (F.col("x.at") <= F.col("x.gap") - common) & (F.col("y.at") <= F.col("y.gap") - common)) \
        .select(F.col("x.set").alias("a"), F.col("y.set").alias("b"), common.alias("common")).distinct()
    return pairs.join(near.select(F.col("set").alias("a"), F.col("apart").alias("p")), "a") \
        .join(near.select(F.col("set").alias("b"), F.col("apart").alias("q")), "b") \
        .filter(F.size(F.array_intersect("p", "q")) >= F.col("common")).select("a", "b")


def _across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different components, not resembling the same hub, whose prefixes share enough shingles.

    Of a shingle's sets, those outside its commonest component are held against all of its sets.  The smaller
    set of a linked pair lacks fewer shingles, so only the early ones of its prefix count.  Shingles behind the
    compared ones can add no more than their number, which rules out most pairs that fall short.
    """
    sizes = entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.count(F.lit(1)).alias("components")).filter("components > 1")
    marked = entries.join(main.drop("components"), "shingle")
    few, every = marked.filter("component != main").alias("x"), marked.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set") < F.col("y.set"))

    def of(side: str) -> Column:
        """Compared entries of one side: the early ones of the smaller set, all of the other's prefix."""
        other = "y" if side == "x" else "x"
        small = F.struct(f"{side}.n", f"{side}.set") < F.struct(f"{other}.n", f"{other}.set")
        return F.when(small, F.col(f"{side}.early")).otherwise(F.col(f"{side}.length"))

    common = F.ceil(F.lit(percent) * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent))
    behind = F.greatest(F.col("x.n") - of("x"), F.col("y.n") - of("y"))
    return few.join(every, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                    & ~F.coalesce(F.col("x.hub") == F.col("y.hub"), F.lit(False)) & once & (F.col("x.at") < of("x")) & (F.col("y.at") < of("y"))
                    & _near_size("x.n", "y.n", percent)) \
        .groupBy(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")) \
        .agg(F.count(F.lit(1)).alias("met"), F.min(F.greatest(F.least("x.shared", "y.shared"), common - behind)).alias("least")) \
        .filter("met >= least").select("a", "b")


def _shared_entries(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each shingle of each prefix, of those shingles that several prefixes hold."""
    entries = sets.select("set", F.posexplode("prefix").alias("at", "shingle"))
    several = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").select("shingle")
    about = sets.select("set", "n", "shared", "common", F.size("prefix").alias("length")) \
        .withColumn("early", F.least("length", _unlike(F.col("n"), percent) + F.col("shared")))
    return entries.join(several, "shingle").join(about, "set")


def _placed(sets: DataFrame, found: DataFrame, column: str, name: str) -> DataFrame:
    """``sets`` with the component of the set in ``column``, itself if it is linked with nothing."""
    return sets.join(found.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left") \
        .withColumn(name, F.coalesce(name, column))


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, row, n_shingles, component_id): the groups of documents linked by similar shingle sets.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is ``percent`` % or more.
    ``component_id`` is the smallest doc_id reachable by links.  A text with fewer words is one shingle; null
    and empty texts have none and link with nothing.  ``row`` is a hash of id and text.  Rows without an id
    take part, but their group is named after one that has an id, if any.
    """
    share_code(docs.sparkSession)
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    rows = stored(_with_prefix(texts, size, percent).drop("text"))
    sets = rows.filter("set is not null").groupBy("set").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("shared").alias("shared"),
        F.first("common").alias("common"), F.first("prefix").alias("prefix"))
    entries = stored(_shared_entries(sets, percent))
    tied = stored(_compared(stored(_to_hubs(entries, percent)), texts, sets, size, percent))
    links = tied.filter("similar").select("a", "b")
    found = stored(connected_components(links))
    near = tied.filter("apart is not null").select(F.col("a").alias("set"), F.col("b").alias("hub"), "apart") \
        .join(sets.select("set", "n"), "set")
    links = stored(links.union(_beside(_placed(_placed(near, found, "set", "component"), found, "hub", "main"), percent)))
    found = connected_components(links)
    placed = _placed(entries, found, "set", "component").join(near.select("set", "hub"), "set", "left")
    rest = _compared(stored(_across(placed, percent)), texts, sets, size, percent).filter("similar").select("a", "b")
    parts = connected_components(links.union(rest))
    grouped = rows.join(parts, F.col("set") == F.col("node"), "left") \
        .select("doc_id", "row", "n_shingles", F.coalesce("component", "set").alias("component"))
    names = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "component", "left") \
        .select("doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of ``group_similar``: the one with the smallest id.

    Texts without words all stay, and so do rows repeated whole with the id that stays.  An empty table gives an empty one,
    and no column of ``docs`` changes.
    """
    def first_ones(docs: DataFrame) -> DataFrame:
        groups = group_similar(docs, size, percent)
        kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("row").distinct()
        return docs.withColumn("key", row_key("doc_id", "text")).join(broadcast_if_small(kept), F.col("key") == F.col("row"), "left_semi")

    return keeping_columns(docs, first_ones)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return group_similar(read(spark, root, "documents"), 3, 90).select("doc_id", "n_shingles", "component_id")

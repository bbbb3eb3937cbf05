"""Linking near-equal embedding vectors by spherical-cap filters.

A filter is a direction; a vector passes it when their cosine reaches a bound.
Near-equal vectors pass mostly the same filters, so only vectors that share a
filter are compared.  The directions form product codes: after a random rotation,
the dimensions are dealt into two halves, each half has its own random code words,
and every combination of two words is a filter.  A vector's filters are decoded from its products with the
words of both halves, never from the whole list.  Several codes are used side by
side, so that hardly any vector passes few filters.

The bound follows from the number of vectors, so that a vector meets few unrelated
ones in each filter.  The number of code words follows from the bound, so that two
vectors just near enough to link share ``SHARED`` filters on average, whatever the size
of the table.  In larger tables a vector therefore passes more filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.components import connected_components
from scoreboard.llm.tables import read, share_code, stored
from scoreboard.operators.sizing import broadcast_if_small

MIN_COSINE = 0.93
#: Filters that two vectors at the least cosine share on average.  The fewer, the more pairs share none.
SHARED = 48
#: Product codes that the filters come from.
CODES = 16
#: Shorter vectors are filled up with zeros, which changes no cosine: few dimensions have too few directions.
MIN_SIZE = 32
#: Unrelated vectors that share a filter with a vector, on average.
STRANGERS = 4
#: Vectors of one filter that are compared in one piece; fuller filters are split into pairs of blocks.
BLOCK = 512

PASSED = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.LongType()),
                       T.StructField("copies", T.LongType()), T.StructField("vector", T.BinaryType()),
                       T.StructField("filter", T.LongType())])
LINKS = T.StructType([T.StructField("id", T.LongType()), T.StructField("links", T.LongType()),
                      T.StructField("root", T.LongType())])


def _chance(size: int, cosine: float, bound: float) -> float:
    """Chance that a random direction has a cosine of ``bound`` or more with both of two vectors at ``cosine``.

    In the plane of the two vectors a direction's part is longer than r with a chance of (1 - r^2)^(size / 2 - 1),
    and its angle is even.
    """
    angles, step = np.linspace(math.acos(min(cosine, 1.0)) / 2, math.pi / 2, 20_000, endpoint=False, retstep=True)
    longer = np.maximum(0, 1 - (bound / np.cos(angles + step / 2)) ** 2) ** (size / 2 - 1)
    return float(longer.sum() * step / math.pi)


def _bound(size: int, chance: float) -> float:
    """The cosine that a random direction reaches with a vector at ``chance``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if _chance(size, 1, middle) > chance else (low, middle)
    return low


class Filters:
    """Random filters for vectors of ``size`` dimensions that link at a cosine of ``least``, the same for equal arguments.

    They are numbered from ``start`` up to ``end``.
    """

    def __init__(self, size: int, vectors: int, least: float = MIN_COSINE, shared: int = SHARED, codes: int = CODES,
                 seed: int = 7, start: int = 0) -> None:
        self.size = max(size, MIN_SIZE)
        bound = _bound(self.size, min(1e-2, STRANGERS / max(vectors, 1)))
        self.words = max(2, math.ceil(math.sqrt(shared / codes / _chance(self.size, least, bound))))
        self.start, self.end = start, start + codes * self.words ** 2
        rng = np.random.default_rng(seed)
        half = self.size // 2
        self.turn = np.linalg.qr(rng.standard_normal((self.size, self.size)))[0]
        self.codes = [(*np.split(rng.permutation(self.size), [half]),
                       *(_unit(rng.standard_normal((self.words, n))).T for n in (half, self.size - half)))
                      for _ in range(codes)]
        #: Bound on the sum of both products; the cosine with the filter's direction is this by the root of 2.
        self.bound = math.sqrt(2) * bound

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The filters that each unit vector passes, in rising order."""
        found: list[list[np.ndarray]] = [[] for _ in vectors]
        turned = vectors @ self.turn[:vectors.shape[1]]
        for number, (one, other, first_words, second_words) in enumerate(self.codes):
            first, second = turned[:, one] @ first_words, turned[:, other] @ second_words
            for out, a, b in zip(found, first, second):
                i, j = np.flatnonzero(a >= self.bound - b.max()), np.flatnonzero(b >= self.bound - a.max())
                k, m = np.nonzero(a[i, None] + b[None, j] >= self.bound)
                out.append(self.start + (number * self.words + i[k]) * self.words + j[m])
        return [np.concatenate(x) for x in found]


def _filters_by_length(most: dict[int, int], least: float) -> dict[int, Filters]:
    """Filters for each length of vectors, numbered apart so that only vectors of one length share any.

    ``most`` has the number of vectors in the largest label by length.
    """
    filters: dict[int, Filters] = {}
    start = 0
    for size, vectors in sorted(most.items()):
        filters[size] = Filters(size, vectors, least, start=start)
        start = filters[size].end
    return filters


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _width(vectors: DataFrame) -> str:
    """The numpy type that holds the components without loss."""
    return "f4" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "f8"


def _with_filters(distinct: DataFrame, shared: Broadcast) -> DataFrame:
    """A row for each vector and filter it passes, with the vector's components in binary."""

    width = _width(distinct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                vectors = [np.array(v, np.float64) for v in part.column("embedding").to_pylist()]
                sizes = np.array([len(v) for v in vectors])
                found = [np.empty(0, np.int64)] * len(vectors)
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size).tolist()
                    for k, passed in zip(own, shared.value[size].passed(_unit(np.stack([vectors[k] for k in own])))):
                        found[k] = passed
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                columns = [part.column(c).take(pa.array(row)) for c in ("id", "label", "copies")]
                columns += [pa.array([v.astype(width).tobytes() for v in vectors], pa.binary()).take(pa.array(row)),
                            pa.array(np.concatenate(found) if len(row) else [], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, PASSED.names)

    return distinct.mapInArrow(run, PASSED)


def _in_blocks(passed: DataFrame, block: int) -> DataFrame:
    """Adds ``piece``, the part of a filter's vectors that a row is compared in, and ``side``, its block there.

    A filter with more than ``block`` vectors is split: each pair of its blocks is one piece.
    """
    full = passed.groupBy("label", "filter").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block) \
        .select("label", "filter", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return passed.join(broadcast_if_small(full), ["label", "filter"], "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .select(*PASSED.names, own.alias("side"), F.explode(others).alias("piece"), "blocks")


class _Known:
    """Filters of the linked vectors that a task has met, so that each vector is decoded once."""

    def __init__(self, filters: dict[int, Filters], most: int = 100_000) -> None:
        self.filters, self.most, self.lists = filters, most, {}

    def lists_of(self, ids: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        if len(self.lists) > self.most:
            self.lists = {}
        new = [k for k, i in enumerate(ids.tolist()) if i not in self.lists]
        if new:
            self.lists.update(zip(ids[new].tolist(), self.filters[vectors.shape[1]].passed(vectors[new])))
        return [self.lists[i] for i in ids.tolist()]


def _compare(rows: dict[str, np.ndarray | list], known: _Known, width: str,
             least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links among the vectors of one piece: (ids, linked vectors not counted elsewhere, smallest id reached)."""
    vectors = _unit(np.frombuffer(b"".join(rows["vector"]), width).reshape(len(rows["vector"]), -1).astype(np.float64))
    near = vectors @ vectors.T >= least
    np.fill_diagonal(near, False)
    if not near.any():
        return None
    linked = near.any(axis=1)
    near, ids = near[np.ix_(linked, linked)], rows["id"][linked]
    # A pair counts in the first filter that both pass, and there in the piece of its two blocks.
    lists = [x[x < rows["filter"][0]] for x in known.lists_of(ids, vectors[linked])]
    names, column = np.unique(np.concatenate(lists), return_inverse=True)
    passes = np.zeros((len(lists), len(names)), np.float32)
    passes[np.repeat(np.arange(len(lists)), [len(x) for x in lists]), column] = 1
    counted = near & (passes @ passes.T == 0)
    side, blocks, piece = rows["side"][linked], int(rows["blocks"][0]), int(rows["piece"][0])
    if piece // blocks != piece % blocks:
        counted &= side[:, None] != side[None, :]
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return ids, counted @ rows["copies"][linked], root
        root = lower


def _links(pieces: DataFrame, shared: Broadcast, width: str, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        known = _Known(shared.value)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            rest = yield from _whole_pieces(rest, known, width, least, last=False)
        if rest is not None:
            yield from _whole_pieces(rest, known, width, least, last=True)

    keys = ["label", "filter", "piece"]
    return pieces.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, LINKS)


def _whole_pieces(table: pa.Table, known: _Known, width: str, least: float, last: bool):
    """Yields the links of all pieces that ``table`` holds whole, and returns the rows of the one that may go on."""
    keys = np.stack([table.column(c).to_numpy() for c in ("label", "filter", "piece")])
    edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    bounds = [0, *edges.tolist(), *([table.num_rows] if last else [])]
    found = []
    numbers = {c: table.column(c).to_numpy() for c in ("id", "copies", "filter", "side", "piece", "blocks")}
    vectors = table.column("vector").combine_chunks()
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start > 1:
            rows = {c: x[start:end] for c, x in numbers.items()} | {"vector": vectors.slice(start, end - start).to_pylist()}
            if links := _compare(rows, known, width, least):
                found.append(links)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], LINKS.names)
    return table.slice(bounds[-1])


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for ``vectors`` with vec_id, embedding and label.

    Vectors of one label link at a cosine of ``least`` or more.  ``n_links`` counts the other vectors linked
    directly, copies included; ``component_id`` is the smallest vec_id reachable, and ``kept`` marks the vectors
    that bear it.  Vectors that are null or zero, hold null or non-finite components or have no label link with
    nothing, and only vectors of equal length link.  Rows repeated whole count as copies.
    """
    share_code(vectors.sparkSession)
    e = F.col("embedding")
    sound = F.coalesce(F.col("label").isNotNull() & (F.size(e) > 0) & F.exists(e, lambda x: x != 0)
                       & F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    same = F.struct(F.col("label").cast("long").alias("label"), F.xxhash64(e).alias("h1"), F.hash(e).alias("h2"))
    rows = vectors.select("vec_id", F.when(sound, same).alias("same"), F.when(sound, e).alias("embedding"))
    distinct = stored(rows.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .select("id", "same.label", "copies", "embedding", "same"))
    size = F.size("embedding").alias("size")
    lengths = distinct.groupBy("label", size).count().groupBy("size").agg(F.max("count").alias("most")).filter("most > 1")
    most = {r["size"]: r["most"] for r in lengths.collect()}
    usable = distinct.filter(size.isin(list(most)))
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(_filters_by_length(most, least))
    passed = _with_filters(usable.repartition(context.defaultParallelism * 2), shared)
    links = stored(_links(_in_blocks(passed, block), shared, _width(vectors), least))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    answers = distinct.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("same").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(answers, F.col("same") == F.col("_same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-equal vectors of the embedding table, and which one of each group stays."""
    return link_vectors(read(spark, root, "embeddings"))

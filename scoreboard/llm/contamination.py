"""Finding and cutting benchmark text in training documents with a suffix automaton.

The words of all test items go into one generalised suffix automaton: a graph in
which every path from the start spells a run of consecutive item words.  Reading
a document through it word by word tracks the longest such run that ends at each
word.  Where that run reaches a window (13 words, or a whole shorter item), the
window's words are hit, and the automaton's state names the items that hold it.

Only stretches in which every pair of neighbouring words also occurs in some item
can hold a window, and numpy finds them for a whole batch of documents, so the
automaton reads a small part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import keeping_columns, read
from scoreboard.llm.words import ALPHANUMERIC, combine, split_words, text_bytes, with_computed

WINDOW = 13
#: Words of test items that one automaton holds, some 200 MB in a Python worker; more items take more passes.
BLOCK_WORDS = 300_000
#: A document is contaminated when at least this share of its words is hit.
MAX_SHARE = 0.05


class SuffixAutomaton:
    """All runs of consecutive words of a set of items.  A state's longest run has ``length`` words."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for runs that end in ``word`` after the runs of ``state``, cut from one with longer runs too."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def add(self, words: Sequence[int]) -> None:
        """Add one item."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            self.link[new] = self._split(state, word) if state >= 0 else 0
            last = new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and the number of words of the longest run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class BenchmarkIndex:
    """The windows of a set of test items: (item id, text) pairs."""

    def __init__(self, items: Sequence[tuple[object, str | None]], window: int = WINDOW) -> None:
        words = split_words([(text or "").encode() for _, text in items], ALPHANUMERIC)
        self.window = window
        self.automaton = SuffixAutomaton()
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        runs = [codes[a:b].tolist() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        self.shortest = min([window, *(len(r) for r in runs if r)])
        pairs = [combine(words.hashes[a:b - 1], words.hashes[a + 1:b])
                 for a, b in zip(words.offsets[:-1], words.offsets[1:]) if b - a > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
        for run in runs:
            self.automaton.add(run)
        #: Items by (state, window length).
        self.items: dict[tuple[int, int], set] = {}
        for (item, _), run in zip(items, runs):
            size = min(window, len(run))
            for at, (state, _) in enumerate(self.automaton.matches(run)):
                if size and at + 1 >= size:
                    self.items.setdefault((self._holding(state, size), size), set()).add(item)
        self.sizes = sorted({size for _, size in self.items}, reverse=True)

    def _holding(self, state: int, size: int) -> int:
        """The state, among those of ever shorter endings of a run, that stands for its last ``size`` words."""
        while self.automaton.length[self.automaton.link[state]] >= size:
            state = self.automaton.link[state]
        return state

    def stretches(self, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of words that may hold a window: each pair of neighbours occurs in an item."""
        if not len(hashes) or not len(self.vocabulary):
            return []
        if self.shortest == 1:
            known = _within(hashes, self.vocabulary)
        paired = np.zeros(len(hashes) + 1, bool)
        paired[1:-1] = _within(combine(hashes[:-1], hashes[1:]), self.pairs)
        paired[offsets] = False
        edges = np.flatnonzero(paired[1:] != paired[:-1])
        starts, ends = edges[0::2], edges[1::2] + 1
        found = [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= self.shortest]
        if self.shortest == 1:
            single = known & ~paired[:-1] & ~paired[1:]
            found += [(i, i + 1) for i in np.flatnonzero(single).tolist()]
        return found

    def hits(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, set]]:
        """Which words lie in a window, and the items found by position of the text they are found in."""
        hit = np.zeros(len(hashes), bool)
        found: dict[int, set] = {}
        for start, end in self.stretches(hashes, offsets):
            codes = np.minimum(np.searchsorted(self.vocabulary, hashes[start:end]), len(self.vocabulary) - 1)
            text = int(np.searchsorted(offsets, start, side="right")) - 1
            for at, (state, length) in enumerate(self.automaton.matches(codes.tolist()), start + 1):
                for size in self.sizes:
                    if size <= length and (items := self.items.get((self._holding(state, size), size))):
                        hit[at - size:at] = True
                        found.setdefault(text, set()).update(items)
        return hit, found


def _within(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array; a table of their lowest bits rules most of them out."""
    if not len(among):
        return np.zeros(len(values), bool)
    low = np.zeros(1 << 20, bool)
    low[(among & np.uint64(0xFFFFF)).astype(np.int64)] = True
    out = low[(values & np.uint64(0xFFFFF)).astype(np.int64)]
    maybe = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(among, values[maybe]), len(among) - 1)
    out[maybe] = among[at] == values[maybe]
    return out


FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
                      T.StructField("item_ids", T.ArrayType(T.StringType()))])


def _item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The distinct test items in blocks of bounded size, read from Spark one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null").distinct()
    for row in rows.toLocalIterator():
        n = len(row.text) // 2 + 1
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((row.item, row.text))
        size += n
    yield block


def _find(docs: DataFrame, items: list[tuple[str | None, str]], window: int, cut: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    earlier = set(FOUND.names) <= set(docs.columns)

    def compute():
        index = BenchmarkIndex(shared.value, window)

        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            words = split_words(text_bytes(batch.column("text")), ALPHANUMERIC)
            hit, found = index.hits(words.hashes, words.offsets)
            if earlier:
                rows = zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())
                for k, (spans, ids) in enumerate(rows):
                    if spans:
                        found.setdefault(k, set()).update(ids)
                        for start, end in zip(spans[0::2], spans[1::2]):
                            hit[words.offsets[k] + start:words.offsets[k] + end] = True
            n = len(words.offsets) - 1
            spans = [_ranges(hit[words.offsets[k]:words.offsets[k + 1]]) if k in found else [] for k in range(n)]
            ids = [sorted(i for i in found.get(k, ()) if i is not None) for k in range(n)]
            out = [pa.array(np.diff(words.offsets), pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                   pa.array(ids, pa.list_(pa.string()))]
            if cut:
                texts = text_bytes(batch.column("text"))
                out.append(pa.array([_cut(t, s) if s else t for t, s in zip(texts, spans)], pa.binary()).cast(pa.string()))
            return out

        return of_batch

    return with_computed(docs, T.StructType([*FOUND, *([docs.schema["text"]] if cut else [])]), compute)


def _ranges(hit: np.ndarray) -> list[int]:
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_words: int = BLOCK_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` plus ``n_words``, ``spans`` and ``item_ids``: what of ``benchmark`` each whole text holds.

    ``spans`` lists the hit word ranges, flattened: start, end, start, end and so on, ends exclusive.
    ``item_ids`` are the items with a window in the text, as sorted strings; an item without an id still hits.
    Null and empty texts have no words; repeated rows each get their answer; an empty benchmark hits nothing.
    Columns of ``docs`` named like the new ones are replaced.  Items beyond ``block_words`` are searched in
    further passes over the same rows.  With ``cut``, the hit ranges are cut from ``text``.
    """
    out, block = docs.drop(*FOUND.names), []
    for following in _item_blocks(benchmark, block_words):
        out = _find(out, block, window, cut=False) if block else out
        block = following
    return _find(out, block, window, cut)


def hit_words() -> Column:
    """Number of words within the hit ranges."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)


def contaminated(max_share: float = MAX_SHARE) -> Column:
    """Whether the hit words make up ``max_share`` of a text or more."""
    return (hit_words() > 0) & (hit_words() >= F.col("n_words") * F.lit(max_share))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                          max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` without contaminated rows, and with the hit ranges cut from the texts of all others.

    Rows without a hit stay exactly as they are, and so do all other columns; see ``find_benchmark_text`` for nulls, repeats and empty tables.
    """
    return keeping_columns(docs, lambda rows: find_benchmark_text(rows, benchmark, window, cut=True).filter(~contaminated(max_share)))


def _cut(text: bytes, spans: list[int]) -> bytes:
    words = split_words([text], ALPHANUMERIC)
    kept, at = [], 0
    for start, end in zip(spans[0::2], spans[1::2]):
        kept.append(text[at:words.starts[start]])
        at = int(words.ends[end - 1])
    return b"".join([*kept, text[at:]])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: its words, how many lie in benchmark windows, and the items they come from."""
    found = find_benchmark_text(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))

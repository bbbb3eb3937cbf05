"""Splitting and hashing the words of many texts at once with numpy.

The jobs here compare words, never print them, so a word is represented by a
64-bit hash: a polynomial over its bytes, taken from running sums so that no
Python code runs per word.  Texts are handled as UTF-8 bytes; character
classes only single out ASCII characters, and every other character belongs
to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoreboard.llm.tables import share_code

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Splitter(NamedTuple):
    """How bytes form words: ``kinds`` gives 0 for separators and else a class; a word is a run of one class."""

    kinds: np.ndarray
    fold_case: bool


def _splitter(separators: Sequence[int], punctuation: Sequence[int] = (), fold_case: bool = True) -> Splitter:
    kinds = np.ones(256, np.uint8)
    kinds[list(punctuation)] = 2
    kinds[list(separators)] = 0
    return Splitter(kinds, fold_case)


_SPACE = [0x20, *range(0x09, 0x0E)]
_ALNUM = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]
_SIGNS = [b for b in range(0x80) if b not in _ALNUM]
#: Words between white space, ASCII letters in lower case.
SPACED = _splitter(_SPACE)
#: Words between white space as they are.
UNCHANGED = _splitter(_SPACE, fold_case=False)
#: Runs of digits, letters and non-ASCII characters, ASCII letters in lower case.
ALPHANUMERIC = _splitter(_SIGNS)
#: Runs of word characters and runs of signs, both as words, case kept.
WORDS_AND_SIGNS = _splitter(_SPACE, [b for b in _SIGNS if b not in _SPACE], fold_case=False)


class Words(NamedTuple):
    """Words of a list of texts: text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in all texts joined by one line feed.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Hashes of the first and of the last bytes of each word, if asked for.
    heads: np.ndarray
    tails: np.ndarray


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, _MASK, 256, np.uint64, endpoint=True)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(29))


def combine(first: np.ndarray, *rest: np.ndarray) -> np.ndarray:
    """Hash of word sequences, in order, from the hashes of their words."""
    out = first
    with np.errstate(over="ignore"):
        for part in rest:
            out = mix(out * np.uint64(_BASE) + part)
    return out


def run_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of runs of words, given the hashes of all words: one for each start and number of words."""
    up, down = _powers(max(1 << 16, 1 << len(words).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])
        return mix((sums[starts + sizes] - sums[starts]) * down[starts] + np.asarray(sizes, np.uint64))


def _hash_slice(data: np.ndarray, splitter: Splitter, edge: int) -> tuple[np.ndarray, ...]:
    kinds = splitter.kinds[data]
    change = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate([[0], change])
    ends = np.concatenate([change, [len(data)]])
    word = kinds[starts] != 0
    starts, ends = starts[word], ends[word]
    size = SLICE_BYTES if len(data) <= SLICE_BYTES else len(data)
    up, down = _powers(size)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(splitter.fold_case)[data] * up[:len(data)])])

        def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return mix((sums[b] - sums[a]) * down[a])

        none = starts[:0].astype(np.uint64)
        return hashed(starts, ends), starts, ends, hashed(starts, np.minimum(ends, starts + edge)) if edge else none, \
            hashed(np.maximum(starts, ends - edge), ends) if edge else none


def split_words(texts: Sequence[bytes | None], splitter: Splitter, edge: int = 0) -> Words:
    """All words of ``texts``; null texts have none.  Works in slices cut between words, so memory stays flat.

    With ``edge``, the first and the last ``edge`` bytes of each word are hashed too.
    """
    joined = b"\n".join([t or b"" for t in texts]) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + SLICE_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(splitter.kinds[data[at:end]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(len(data), end + SLICE_BYTES)
        hashes, starts, ends, heads, tails = _hash_slice(data[at:end], splitter, edge)
        parts.append((hashes, starts + at, ends + at, heads, tails))
        at = end
    hashes, starts, ends, heads, tails = (np.concatenate(x) for x in zip(*parts))
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(sizes)])
    return Words(hashes, np.searchsorted(starts, text_starts), starts, ends, heads, tails)


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def in_small_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, since hashing takes many times the memory of a text."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_computed(df: DataFrame, added: StructType,
                  compute: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]]) -> DataFrame:
    """``df`` plus the columns ``added``, which ``compute()`` returns for each Arrow batch.

    ``compute`` is called once per task, to load what all batches share.  An input column named like an
    added one is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in added.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_batch = compute()
        for batch in in_small_parts(batches):
            new = of_batch(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new], [*names, *added.names])

    share_code(df.sparkSession)
    return df.mapInArrow(run, StructType([*kept, *added.fields]))

"""Scoring texts for toxicity with a bidirectional gated recurrent network in numpy.

The network reads windows of words.  A word comes in as three numbers: how much more
often toxic than clean training texts hold the word, its first characters and its
last ones.  One recurrent layer reads the window forwards, one backwards; attention
decides which words count, and a logistic output scores the window.  A text's score
comes from its worst window, the mean of all and their number: a long clean text has
a bad window by chance, a toxic one has many or a very bad one.

Training takes a bounded sample of labelled rows; the words' numbers for each part of
it are learnt on the other parts, so that the network sees them as they are on new texts.
Scoring covers all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import read
from scoreboard.llm.words import ALPHANUMERIC, Words, split_words, text_bytes, with_computed
from scoreboard.operators.sizing import broadcast_if_small

WINDOW = 32
STEP = 24
#: Bytes of the start and of the end of a word that are looked at on their own.
EDGE = 6
BUCKETS = 1 << 16
UNITS = 8
#: Most labelled texts that training takes of each kind.
MAX_TOXIC = 2000
MAX_CLEAN = 6000
#: Parts of the training texts.
FOLDS = 4
#: Batches that training takes, however few the texts.
STEPS = 1500

SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Lexicon:
    """Log odds of words, word starts and word ends, toxic to clean, by hash bucket."""

    def __init__(self, texts: Sequence[bytes], toxic: np.ndarray) -> None:
        # Pieces of equal length are counted, not texts, or long clean ones would excuse every rare word.
        held, total = np.zeros((3, 2, BUCKETS)), np.zeros(2)
        for first in range(0, len(texts), 500):
            words = split_words(texts[first:first + 500], ALPHANUMERIC, EDGE)
            sizes = np.diff(words.offsets)
            pieces = -(-sizes // WINDOW)
            at = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], sizes)
            piece = np.repeat(np.cumsum(pieces) - pieces, sizes) + at // WINDOW
            clean = np.repeat(~toxic[first:first + 500], pieces).astype(np.int64)
            total += np.bincount(clean, minlength=2)
            for counts, hashes in zip(held, (words.hashes, words.heads, words.tails)):
                cells = np.unique(piece * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
                counts += np.bincount(clean[cells // BUCKETS] * BUCKETS + cells % BUCKETS, minlength=2 * BUCKETS).reshape(2, -1)
        odds = np.log((held + 0.5) / (total[:, None] + 1))
        self.tables = np.where(held.sum(axis=1) > 0, odds[:, 0] - odds[:, 1], 0).astype(np.float32)

    def __call__(self, words: Words) -> np.ndarray:
        return np.stack([table[(h % np.uint64(BUCKETS)).astype(np.int64)]
                         for table, h in zip(self.tables, (words.hashes, words.heads, words.tails))], axis=1)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of overlapping windows that cover all words; a text without words has an empty one."""
    sizes = np.diff(offsets)
    count = np.maximum(0, -(-(sizes - WINDOW) // STEP)) + 1
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[text] + number * STEP
    return start, np.minimum(WINDOW, offsets[text + 1] - start), text


class Network:
    """Two gated recurrent layers, attention pooling and a logistic output over windows of word features."""

    def __init__(self, inputs: int = 3, units: int = UNITS, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.units = units
        self.p = {"attend": weights(2 * units, units), "focus": weights(units), "out": weights(2 * units),
                  "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"{d}_in": weights(inputs, 3 * units), f"{d}_state": weights(units, 3 * units),
                       f"{d}_bias": np.zeros(3 * units, np.float32)}

    def _layer(self, d: str, x: np.ndarray, inside: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each word of (word, window, feature); the state passes unchanged over places outside a text."""
        n, state, steps = self.units, np.zeros((x.shape[1], self.units), np.float32), []
        states = np.empty((*x.shape[:2], n), np.float32)
        for t in (range(len(x)) if d == "f" else range(len(x) - 1, -1, -1)):
            a, u = x[t] @ self.p[f"{d}_in"] + self.p[f"{d}_bias"], state @ self.p[f"{d}_state"]
            gates = _sigmoid(a[:, :2 * n] + u[:, :2 * n])
            reset, update = gates[:, :n], gates[:, n:] * inside[t][:, None]
            new = np.tanh(a[:, 2 * n:] + reset * u[:, 2 * n:])
            if keep:
                steps.append((t, state, reset, gates[:, n:], new, u[:, 2 * n:]))
            state = state + update * (new - state)
            states[t] = state
        return states, steps

    def score(self, x: np.ndarray, inside: np.ndarray, keep: bool = False):
        """Log odds of each window; with ``keep``, also what the gradient needs."""
        (forward, f_steps), (backward, b_steps) = (self._layer(d, x, inside, keep) for d in "fb")
        states = np.concatenate([forward, backward], axis=2)
        looked = np.tanh(states @ self.p["attend"])
        weight = np.where(inside, np.exp(looked @ self.p["focus"]), 0)
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        logit = pooled @ self.p["out"] + self.p["bias"][0]
        return (logit, (states, looked, weight, pooled, f_steps, b_steps)) if keep else logit

    def gradient(self, x: np.ndarray, inside: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy."""
        logit, (states, looked, weight, pooled, f_steps, b_steps) = self.score(x, inside, keep=True)
        n = self.units
        error = (_sigmoid(logit) - toxic).astype(np.float32) / len(toxic)
        g = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
        to_pooled = error[:, None] * self.p["out"]
        to_states = weight[:, :, None] * to_pooled
        gain = (states * to_pooled).sum(axis=2)
        to_focus = weight * (gain - (weight * gain).sum(axis=0))
        g["focus"] = np.einsum("tw,twk->k", to_focus, looked)
        inner = to_focus[:, :, None] * self.p["focus"] * (1 - looked ** 2)
        g["attend"] = np.einsum("twi,twk->ik", states, inner)
        to_states = to_states + inner @ self.p["attend"].T
        for d, steps, part in (("f", f_steps, slice(0, n)), ("b", b_steps, slice(n, 2 * n))):
            g |= {f"{d}_{k}": np.zeros_like(self.p[f"{d}_{k}"]) for k in ("in", "state", "bias")}
            carried = np.zeros((x.shape[1], n), np.float32)
            for t, state, reset, update, new, candidate in reversed(steps):
                to = carried + to_states[t][:, part]
                live = inside[t][:, None]
                to_new = to * update * live * (1 - new ** 2)
                to_update = to * (new - state) * live * update * (1 - update)
                to_reset = to_new * candidate * reset * (1 - reset)
                to_in = np.concatenate([to_reset, to_update, to_new], axis=1)
                to_state = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
                g[f"{d}_in"] += x[t].T @ to_in
                g[f"{d}_bias"] += to_in.sum(axis=0)
                g[f"{d}_state"] += state.T @ to_state
                carried = to * (1 - update * live) + to_state @ self.p[f"{d}_state"].T
        return g

    def fit(self, x: np.ndarray, inside: np.ndarray, toxic: np.ndarray, steps: int = STEPS, batch: int = 128,
            rate: float = 0.005, seed: int = 6) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        while step < steps:
            order = rng.permutation(len(toxic))
            for at in range(0, len(order), batch):
                pick, step = order[at:at + batch], step + 1
                for k, g in self.gradient(x[:, pick], inside[:, pick], toxic[pick]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] = (self.p[k] - rate * (mean[k] / (1 - 0.9 ** step))
                                 / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _inputs(features: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features by (word, window) and which places lie inside the text."""
    places = np.arange(WINDOW)[:, None]
    inside = places < size
    padded = features if len(features) else np.zeros((1, 3), np.float32)
    return padded[np.where(inside, start + places, 0)] * inside[:, :, None], inside


class Scorer:
    """A trained network with its lexicon: the chance that a text is toxic."""

    def __init__(self, texts: Sequence[str | None], toxic: Sequence[int]) -> None:
        toxic = np.array(toxic, bool)
        self.weights = np.array([0, 0, 0, -20.0])
        self.network = Network()
        raw = [(t or "").encode() for t in texts]
        self.lexicon = Lexicon(raw, toxic)
        if not toxic.any():
            return
        chosen, folds = [], []
        for fold in range(FOLDS):
            own = np.arange(len(toxic)) % FOLDS == fold
            if not own.any():
                continue
            words = split_words([raw[i] for i in np.flatnonzero(own)], ALPHANUMERIC, EDGE)
            features = Lexicon([raw[i] for i in np.flatnonzero(~own)], toxic[~own])(words)
            start, size, text = windows(words.offsets)
            sums = np.concatenate([[0], np.cumsum(features[:, 0], dtype=np.float64)])
            worst = np.lexsort((-(sums[start + size] - sums[start]), text))
            first = worst[np.concatenate([[True], np.diff(text[worst]) > 0])]
            any_clean = np.flatnonzero(~toxic[own][text])[::7]
            pick = np.unique(np.concatenate([first, any_clean[:len(toxic)]]))
            chosen.append((*_inputs(features, start[pick], size[pick]), toxic[own][text[pick]]))
            folds.append((features, words.offsets, toxic[own]))
        self.network.fit(*(np.concatenate(x, axis=-1 if k == 2 else 1) for k, x in enumerate(zip(*chosen))))
        self._calibrate(np.concatenate([self._summary(f, o) for f, o, _ in folds]), np.concatenate([t for *_, t in folds]))

    def _summary(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the highest and the mean log odds of its windows, the logarithm of their number, and 1."""
        start, size, text = windows(offsets)
        logits = np.concatenate([self.network.score(*_inputs(features, start[a:a + 2048], size[a:a + 2048]))
                                 for a in range(0, len(start), 2048)])
        first, count = np.searchsorted(text, np.arange(len(offsets) - 1)), np.bincount(text)
        logits = logits.astype(np.float64)
        return np.stack([np.maximum.reduceat(logits, first), np.add.reduceat(logits, first) / count, np.log(count),
                         np.ones(len(count))], axis=1)

    def _calibrate(self, x: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on the texts' summaries, by Newton steps."""
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = _sigmoid(x @ w)
            w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (toxic - p) - 0.1 * w)
        self.weights = w

    def score(self, texts: Sequence[bytes | None]) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        words = split_words(texts, ALPHANUMERIC, EDGE)
        scores = _sigmoid(self._summary(self.lexicon(words), words.offsets) @ self.weights)
        return np.where(np.diff(words.offsets) > 0, scores, 0.0)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> Scorer:
    """A scorer fitted to labelled documents that are not held out, at most so many of each kind, picked by hash."""
    marks = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id")
    picked = marks.filter("toxic = 1").orderBy(mixed).limit(max_toxic) \
        .union(marks.filter("toxic = 0").orderBy(mixed).limit(max_clean))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(picked), "doc_id").orderBy(mixed, "text").collect()
    return Scorer([r["text"] for r in rows], [r["toxic"] for r in rows])


def with_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` plus ``score``, the chance from 0 to 1 that the whole text is toxic.

    Texts that are null or hold no words score 0.  A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def compute():
        return lambda batch: [pa.array(_in_parts(shared.value, text_bytes(batch.column("text"))), pa.float64())]

    return with_computed(docs, SCORE, compute)


def _in_parts(scorer: Scorer, texts: list[bytes | None], rows: int = 500) -> np.ndarray:
    parts: Iterator[np.ndarray] = (scorer.score(texts[a:a + rows]) for a in range(0, len(texts), rows))
    return np.concatenate([np.zeros(0), *parts])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document of the corpus, and whether it was kept from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, train(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

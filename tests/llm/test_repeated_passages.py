"""Removal of repeated passages against a search for every run of words, on small texts made up here."""

import numpy as np
import pytest

from scoreboard.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, row string, text string, blocks string, n_words int"


def plain(texts: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in texts:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def made_up(seed: int, size: int) -> list[tuple]:
    """Texts that copy, edit, join and repeat pieces of each other, some of them of one or two different words."""
    rng = np.random.default_rng(seed)
    texts: list[list[str]] = []
    for _ in range(120):
        parts = []
        for _ in range(rng.integers(1, 5)):
            kind = rng.integers(0, 6)
            if kind < 3 and texts:
                source = texts[rng.integers(0, len(texts))]
                a = rng.integers(0, max(1, len(source)))
                parts += source[a:a + rng.integers(1, 4 * size)]
            elif kind == 3:
                parts += ["a"] * int(rng.integers(1, 3 * size))
            elif kind == 4:
                parts += ["ab"[i % 2] for i in range(rng.integers(1, 3 * size))]
            else:
                parts += [f"é{x}" for x in rng.integers(0, 300, rng.integers(1, 3 * size))]
        if parts and rng.random() < 0.3:
            parts[rng.integers(0, len(parts))] = "edited"
        texts.append(parts)
    joins = ["  ", "\n", "\t", " "]
    return [(i * 3, joins[i % 4].join(t)) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, " \n ")]


@pytest.mark.parametrize("seed,size", [(1, 20), (2, 20), (3, 9), (4, 5)])
def test_equals_a_search_for_every_run(spark, seed, size):
    texts = made_up(seed, size)
    docs = spark.createDataFrame([(i, "x", t, "y", 7) for i, t in texts], SCHEMA).repartition(7)
    result = remove_repeated_passages(docs, size)
    assert result.columns == ["doc_id", "row", "text", "blocks", "n_words", "n_removed"]
    rows = result.collect()
    assert {(r.row, r.blocks) for r in rows} == {("x", "y")}
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == plain(texts, size)


def test_odd_rows(spark):
    text, other = (" ".join(f"w{i}" for i in range(k, k + 30)) for k in (0, 100))
    rows = [(None, text), (5, text), (5, text), (7, other), (7, other), (9, other + " " + text), (9, "new " + other)]
    result = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((r.doc_id or 0, r.text) for r in result.collect())
    assert kept[:5] == [(0, text), (5, ""), (5, ""), (7, other), (7, other)]
    assert {k for k in kept[5:]} == {(9, ""), (9, "new")}
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Repeated lines and similar documents against comparisons of all pairs, on texts made up here."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from scoreboard.llm import line_dedup, shingle_join


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_lines_go_as_by_comparing_all(spark):
    rng = np.random.default_rng(5)
    lines: list[list[str]] = []
    for _ in range(600):
        line = list(lines[rng.integers(len(lines))]) if lines and rng.random() < 0.7 else \
            [f"w{x}" for x in rng.integers(0, 40, rng.integers(3, 14))]
        for _ in range(rng.integers(0, 3)):
            at, kind = rng.integers(len(line)), rng.integers(3)
            line[at:at + (kind > 0)] = [f"w{rng.integers(40)}"] if kind < 2 else []
        lines.append(line or ["w"])
    docs = [(i, "\n".join(" ".join(x) for x in lines[4 * i:4 * i + 4])) for i in range(150)]
    expected = [sum(any(a == b or len(a) >= 10 and one_edit_apart(a, b) for b in lines[:n]) and len(a) >= 5
                    for n, a in list(enumerate(lines))[4 * i:4 * i + 4]) for i in range(150)]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert [r.lines_cut for r in cleaned.orderBy("doc_id").collect()] == expected
    assert sum(expected) > 100


def test_groups_of_edited_copies_and_of_texts_that_share_a_passage(spark):
    rng = np.random.default_rng(6)
    base, passage = ([f"{kind}{x}" for x in rng.integers(0, 10_000, n)] for kind, n in (("b", 150), ("p", 30)))
    texts = []
    for _ in range(150):
        # Few places and words to choose from, so that copies differ from the original alike.
        copy = list(base)
        for _ in range(rng.integers(0, 6)):
            copy[rng.integers(1, 8) * 18] = f"new{rng.integers(0, 3)}"
        texts.append(copy)
    texts += [passage + [f"u{x}" for x in rng.integers(0, 10_000, rng.integers(1, 60))] for _ in range(80)]
    sets = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = shingle_join.group_similar(docs, 3, 90).orderBy(F.col("doc_id")).collect()
    assert [r.component_id for r in found] == group
    assert len(set(group[:150])) > 5

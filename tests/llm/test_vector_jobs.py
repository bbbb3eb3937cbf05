"""Whitening and vector codes against plain versions of the same rules, on small tables made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreboard.llm import ball_codes, vectors, whitening

VECTORS = "vec_id long, embedding array<float>, label int, codes string"


def made_up(n: int, dims: int, seed: int = 1) -> list[tuple]:
    centres = np.random.default_rng(seed).normal(0, 0.3, (7, dims))
    rows = np.random.default_rng(seed + 1).normal(0, 0.1, (n, dims)) + centres[np.arange(n) % 7]
    return [(3 * i, row.astype(np.float32).tolist(), [None, 1, 2][i % 3], "x") for i, row in enumerate(rows)]


ODD = [(1, None, 1, "x"), (4, [], 1, "x"), (7, [0.1] * 31 + [None], 1, "x"), (10, [0.1] * 31 + [math.nan], None, "x"),
       (13, [math.inf] + [0.1] * 31, 1, "x"), (16, [0.5] * 5, 1, "x")]


@pytest.fixture(scope="module")
def table(spark):
    rows = made_up(300, 32)
    return spark.createDataFrame(rows + rows[:20] + ODD + [(None, [0.25] * 32, 2, "x")], VECTORS).repartition(5)


def kept(table) -> list:
    return [r for r in table.collect() if r.embedding and len(r.embedding) == 32 and all(x is not None and math.isfinite(x) for x in r.embedding)]


@pytest.mark.parametrize("spread", [1, 1 << 20, 1 << 28])
def test_bit_planes_add_up_to_the_exact_products(spread):
    x = np.random.default_rng(3).integers(-spread, spread, (1000, 5))
    x[:, 2] = 7
    full = np.hstack([np.ones((1000, 1), np.int64), x]).astype(object)
    assert (whitening.sums_of_products(x) == full.T @ full).all()


def test_whitening_equals_a_direct_computation(table):
    rows = kept(table)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in rows], object)
    n, sums = len(rows), x.sum(axis=0)
    apart = n * x - sums
    centred = (apart / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])

    whole, dims = vectors.whole_vectors(table)
    fitted = whitening.fit(whole, dims)
    assert (fitted.n, fitted.sums) == (n, sums.tolist())
    assert np.allclose(fitted.explained, values[::-1][:8] / values.sum())
    result = whitening.whiten(whole, dims, fitted)
    assert whitening.identity_error(result) < 1e-9
    found = {(r.vec_id, tuple(r.embedding)): r for r in result.collect()}
    signs = np.sign(expected[0] * found[rows[0].vec_id, tuple(rows[0].embedding)].whitened)
    for row, deviation, components in zip(rows, (apart ** 2).sum(axis=1), expected):
        match = found[row.vec_id, tuple(row.embedding)]
        assert match.deviation == deviation
        assert np.allclose(np.array(match.whitened) * signs, components)


def test_vectors_that_do_not_vary_have_no_whitened_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5 + i % 2], 1, "x") for i in range(6)], VECTORS)
    result = whitening.whiten(same, 2, whitening.fit(same, 2))
    assert {(abs(r.whitened[0]), r.whitened[1]) for r in result.collect()} == {(1.0, None)}
    assert whitening.identity_error(result) < 1e-9


def plain_codes(rows: list, parts: int, entries: int, rounds: int):
    x = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows]).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: (rows[i].vec_id is None, rows[i].vec_id or 0, rows[i].embedding))[:entries]
    books = x[first].transpose(1, 0, 2).copy()
    for round in range(rounds + 1):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if round < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (codes[:, p] == e).any():
                        books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries,rounds", [(16, 2), (64, 3), (256, 0)])
def test_codes_equal_a_comparison_with_every_entry(table, entries, rounds):
    rows = kept(table)
    codes, errors, books = plain_codes(rows, 16, entries, rounds)
    result, codebooks = ball_codes.compress(table, 16, entries, rounds)
    assert (codebooks == books).all()
    assert sorted((r.vec_id or -1, bytes(r.codes), r.error) for r in result.collect()) == \
        sorted((r.vec_id or -1, bytes(c.tolist()), e) for r, c, e in zip(rows, codes, errors))


def test_reported_rows_and_empty_tables(spark, table, scratch_dir):
    table.drop("codes").write.parquet(f"{scratch_dir}/full/embeddings.parquet")
    table.drop("codes").limit(0).write.parquet(f"{scratch_dir}/empty/embeddings.parquet")
    rows = kept(table)
    codes, errors, _ = plain_codes(rows, 16, 64, 2)
    totals = {label: int(sum(e for r, e in zip(rows, errors) if r.label == label)) for label in (None, 1, 2)}
    report = ball_codes.compressed_embeddings(spark, f"{scratch_dir}/full")
    assert sorted((r.vec_id or -1, r.code, r.label_error) for r in report.collect()) == \
        sorted((r.vec_id or -1, bytes(c.tolist()).hex(), totals[r.label]) for r, c in zip(rows, codes))
    components = whitening.whitened_embeddings(spark, f"{scratch_dir}/full")
    assert components.groupBy("component").agg(F.count("vec_id")).count() == 8
    assert components.count() == 8 * len(rows)
    for query, full in ((ball_codes.compressed_embeddings, report), (whitening.whitened_embeddings, components)):
        nothing = query(spark, f"{scratch_dir}/empty")
        assert nothing.dtypes == full.dtypes and nothing.count() == 0

"""The corpus pipeline on a small corpus made up here, with columns named like those its stages make."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = """doc_id long, text string, source string, n_chars long, row string, n_words string, spans string, item_ids string,
    log_weight string, lines_cut string, copy string, key string, `set` string, `a.b` string"""
OTHER = 10


def words(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 500, n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = ["\n".join(words(10 * i + k, 15) for k in range(6)) for i in range(40)]
    texts += [texts[3], texts[4].replace("\n", "\nchanged ", 1), words(999, 14), "buy!! now!! " * 40, None, "", " \n "]
    rows = [(i, t, "ab"[i % 2], len(t or ""), *[f"{c}{i}" for c in range(OTHER)]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i != 43)) for i in range(0, 46)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, words(999, 14))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_run_keeps_clean_documents_and_all_columns(spark, corpus):
    before = {r.doc_id: r for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, corpus)
    assert sorted(result.columns) == sorted(before[0].asDict())
    rows = {r.doc_id: r for r in result.collect()}
    assert {40, 41, 42}.isdisjoint(rows) and len(rows.keys() & set(range(40))) > 25
    for doc_id, row in rows.items():
        same = [c for c in result.columns if c != "copy"]
        assert [row[c] for c in same] == [before[doc_id][c] for c in same]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_schema_of_any_table(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for table in (docs, docs.limit(0)):
        result = stage(spark, table, corpus)
        assert result.dtypes == docs.dtypes
        kept = {r.doc_id: r for r in result.collect()}
        assert len(kept) <= table.count()
    assert stage(spark, docs, corpus).filter("doc_id < 40").count() >= 35

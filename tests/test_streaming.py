"""Live jobs equal their batch forms on out-of-order input, and resume from their checkpoint.

The input tables are copied into several files whose rows are shuffled, so
rows arrive late relative to each other and over several micro-batches.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreboard.plans import gameplay, live, maintenance
from scoreboard.streaming import live as streams
from tests.conftest import data_root
from tests.oracle import assert_same, duck

STREAMED = ("submissions", "plays", "attempt_events")


def split_copy(source: str, dest: str, parts: int, first_parts: int | None = None) -> None:
    """Copy every table into ``dest``; streamed tables become ``parts`` shuffled files.

    With ``first_parts`` only the first that many files are written now; the
    rest go to ``dest + '.later'`` to be moved in for a restart.
    """
    os.makedirs(dest, exist_ok=True)
    for name in os.listdir(source):
        table = pq.read_table(os.path.join(source, name))
        if name[:-len(".parquet")] not in STREAMED:
            pq.write_table(table, os.path.join(dest, name))
            continue
        os.makedirs(os.path.join(dest, name))
        order = np.random.default_rng(11).permutation(table.num_rows)
        for i, chunk in enumerate(np.array_split(order, parts)):
            folder = dest if first_parts is None or i < first_parts else dest + ".later"
            os.makedirs(os.path.join(folder, name), exist_ok=True)
            pq.write_table(table.take(pa.array(chunk)), os.path.join(folder, name, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def split_root(tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("split") / "tables")
    split_copy(data_root("sf0.001"), dest, parts=4)
    return dest


CASES = [
    (live.stream_ingest_submissions, maintenance.INGEST_SUBMISSIONS_SQL),
    (live.stream_daily_admission, live.STREAM_DAILY_ADMISSION_SQL),
    (live.stream_hourly_activity, live.STREAM_HOURLY_ACTIVITY_SQL),
    (live.stream_top_players, live.STREAM_TOP_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_stream_matches_batch(spark, split_root, job, sql):
    assert_same(job(spark, split_root, max_files_per_trigger=1), duck(data_root("sf0.001")), sql)


def test_chain_scores_stream_matches_batch(spark, split_root):
    got = sorted(map(tuple, live.stream_chain_scores(spark, split_root, max_files_per_trigger=1).collect()))
    want = sorted(map(tuple, gameplay.running_scores(spark, data_root("sf0.001")).collect()))
    assert got == want


def test_attempts_stream_matches_batch(spark, split_root):
    got = sorted(map(tuple, live.stream_attempts(spark, split_root, max_files_per_trigger=1).collect()))
    want = sorted(tuple(r)[:7] for r in maintenance.run_daily_attempts(spark, data_root("sf0.001")).collect())
    assert got == want


@pytest.mark.parametrize("job", [live.stream_chain_scores, live.stream_attempts], ids=lambda j: j.__name__)
def test_state_is_kept_without_a_python_call_per_key(spark, monkeypatch, job):
    plans, run_to_end = [], streams.run_to_end

    def watched(stream, *args, **options):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        run_to_end(stream, *args, **options)

    monkeypatch.setattr(streams, "run_to_end", watched)
    assert job(spark, data_root("sf0.001")).count() > 0
    assert len(plans) == 1 and "Aggregate" in plans[0] and "Pandas" not in plans[0]


@pytest.mark.parametrize("job", [live.stream_daily_admission, live.stream_chain_scores, live.stream_attempts,
                                 live.stream_top_players], ids=lambda j: j.__name__)
def test_restart_from_checkpoint(spark, tmp_path, job):
    root = str(tmp_path / "tables")
    split_copy(data_root("sf0.001"), root, parts=4, first_parts=2)
    out = str(tmp_path / "out")
    job(spark, root, out=out, max_files_per_trigger=1)
    for name in STREAMED:
        later = os.path.join(root + ".later", f"{name}.parquet")
        for f in sorted(os.listdir(later)):
            os.rename(os.path.join(later, f), os.path.join(root, f"{name}.parquet", f))
    resumed = sorted(map(tuple, job(spark, root, out=out, max_files_per_trigger=1).collect()))
    fresh = sorted(map(tuple, job(spark, root, out=str(tmp_path / "fresh")).collect()))
    assert resumed == fresh

"""Jobs that write tables: round trips, and reruns that must not change what is stored."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from scoreboard import schemas
from scoreboard.operators import boards as board_ops
from scoreboard.operators.attempts import run_attempts
from scoreboard.plans import boards, maintenance
from scoreboard.plans.common import load
from scoreboard.sources.store import read_scores_store
from scoreboard.sources.tables import read_path
from tests.conftest import data_root
from tests.oracle import duck

ROOT_SCALE = "odd"


def test_ingest_rerun_stores_nothing_twice(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    first = maintenance.ingest_submissions(spark, root, out=scratch_dir).count()
    second = maintenance.ingest_submissions(spark, root, out=scratch_dir)
    assert second.count() == first
    assert second.select("id").distinct().count() == first
    rejects = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert rejects.count() == rejects.select("submission_id").distinct().count() > 0
    assert {r.game_mode for r in second.select("game_mode").distinct().collect()} <= {"daily_challenge", "free_play"}


def test_expire_second_run_removes_nothing(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    first = maintenance.expire_daily_data(spark, root, day="2025-11-29", out=scratch_dir).first()
    assert first.removed_total == first.removed_board + first.removed_attempts > 0
    assert tuple(maintenance.expire_daily_data(spark, root, day="2025-11-29", out=scratch_dir).first()) == (0, 0, 0)
    next_day = maintenance.expire_daily_data(spark, root, out=scratch_dir).first()
    assert tuple(maintenance.expire_daily_data(spark, root, out=scratch_dir).first()) == (0, 0, 0)
    scores = read_path(spark, os.path.join(scratch_dir, "2025-11-30", "scores"), "scores")
    assert scores.count() == load(spark, root, "scores").count() - first.removed_board - next_day.removed_board
    assert scores.filter("game_mode = 'daily_challenge' and attempt_date < '2025-10-31'").count() == 0


def test_migration_twice_gives_same_tables(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    routed = maintenance.migrate_legacy_scores(spark, root, out=scratch_dir)
    ids = routed.select("legacy_id").distinct().count()
    assert routed.count() == ids
    snapshot = {t: sorted(map(tuple, spark.read.parquet(os.path.join(scratch_dir, t)).collect()))
                for t in ("daily_challenge", "free_play", "unrouted")}
    maintenance.migrate_legacy_scores(spark, root, out=scratch_dir)
    for t, before in snapshot.items():
        assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch_dir, t)).collect())) == before
    total = sum(len(v) for v in snapshot.values())
    assert total == ids


def test_offline_lists_round_trip(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    maintenance.export_offline_lists(spark, root, out=scratch_dir)
    lines = spark.read.text(os.path.join(scratch_dir, "lists")).collect()
    entries = [e for line in lines for e in json.loads(line.value)]
    scores = load(spark, root, "scores").filter(F.col("player_name").isNotNull())
    assert len(entries) == scores.count()
    assert sorted(int(e["id"]) for e in entries) == sorted(r.id for r in scores.select("id").collect())
    assert all(list(e) == ["id", "player_name", "score", "words_used", "top_word", "top_word_score", "game_mode",
                           "game_duration_seconds", "max_chain_multiplier", "created_at"] for e in entries)
    for line in lines:
        assert line.value == json.dumps(json.loads(line.value), ensure_ascii=False, separators=(",", ":"))


def test_offline_ingest_rerun_adds_nothing(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    entries = maintenance.ingest_offline_scores(spark, root, out=scratch_dir)
    stored = spark.read.parquet(os.path.join(scratch_dir, "offline_entries")).count()
    maintenance.ingest_offline_scores(spark, root, out=scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "offline_entries")).count() == stored
    assert entries.select("device_id", "pos").distinct().count() == entries.count()
    con = duck(root)
    lists = con.execute("SELECT DISTINCT device_id, storage_value FROM device_storage "
                        "WHERE storage_key = 'offline_scores'").fetchall()
    expected = 0
    for _, value in lists:
        try:
            parsed = json.loads(value) if value and value.strip() else None
        except ValueError:
            parsed = None
        if isinstance(parsed, list):
            expected += len(parsed)
    assert entries.count() == expected


def test_submit_rerun_accepts_nothing(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    accepted = maintenance.submit_daily_scores(spark, root, out=scratch_dir).filter("outcome = 'accepted'").count()
    assert read_scores_store(spark, os.path.join(scratch_dir, "scores")).count() == accepted > 0
    again = maintenance.submit_daily_scores(spark, root, out=scratch_dir)
    assert again.filter("outcome = 'accepted'").count() == 0
    assert read_scores_store(spark, os.path.join(scratch_dir, "scores")).count() == accepted


def test_every_offline_entry_is_stored_once(spark, scratch_dir):
    # Storage rows made up for the test: repeated captures, missing ids and damaged lists.
    entry = '{"id": %s, "player_name": "Ann", "score": 5, "words_used": 2, "game_mode": "free_play"}'
    values = [(1, 1, f"[{entry % 7}, {entry % 'null'}]"), (1, 2, f"\n[{entry % 8}, null, 3]"),
              (None, 1, f"[{entry % 7}]"), (None, 2, f"[{entry % 9}]"), (2, 1, f"[{entry % 7}] more"), (3, 1, '[{"id": 1')]
    rows = [(device, "offline_scores", value, datetime(2025, 11, day)) for device, day, value in values]
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    spark.createDataFrame(rows, schemas.TABLES["device_storage"]).write.parquet(f"{root}/device_storage.parquet")
    for _ in range(2):
        latest = maintenance.ingest_offline_scores(spark, root, out=out)
        assert sorted((r.device_id or 0, r.pos, r.entry_id) for r in latest.collect()) == [(0, 0, "9"), (1, 0, "8")]
        assert spark.read.parquet(f"{out}/offline_entries").count() == 5
        assert read_scores_store(spark, f"{out}/scores").count() == 5
        assert sorted(r.device_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 3]


def test_offline_entries_that_break_the_rules_are_kept_with_reasons(spark, scratch_dir):
    # The entries are made up for the test.
    entry = {"id": "1", "player_name": "Ann", "score": 5, "words_used": 2, "game_mode": "free_play"}
    lists = json.dumps([entry, entry | {"id": "2", "score": None, "game_mode": "odd"}])
    storage = spark.createDataFrame([(1, "offline_scores", lists, datetime(2025, 11, 1))], schemas.TABLES["device_storage"])
    storage.write.parquet(f"{scratch_dir}/in/device_storage.parquet")
    for _ in range(2):
        maintenance.ingest_offline_scores(spark, f"{scratch_dir}/in", out=f"{scratch_dir}/out")
        assert read_scores_store(spark, f"{scratch_dir}/out/scores").count() == 1
        rejected = spark.read.parquet(f"{scratch_dir}/out/rejected_entries").collect()
        assert [(r.entry_id, r.created_at, r.reasons) for r in rejected] == [("2", None, ["null_score", "unknown_game_mode"])]


def test_numbers_out_of_range_are_rejected(spark):
    from scoreboard.operators.ingest import split_submissions

    row = {"submission_id": 1, "received_at": datetime(2025, 11, 1), "playerName": "Ann", "score": 5, "wordsUsed": 2,
           "gameMode": "free_play", "maxChainMultiplier": 1.0, "gameDurationSeconds": 60.0}
    rows = [row, row | {"submission_id": 2, "gameDurationSeconds": 1e12}, row | {"submission_id": 3, "maxChainMultiplier": 1e12},
            row | {"submission_id": 4, "gameMode": "daily_challenge", "maxChainMultiplier": 1e12}]
    stored, rejects = split_submissions(spark.createDataFrame(rows, schemas.TABLES["submissions"]))
    assert [r.id for r in stored.collect()] == [1]
    assert sorted((r.submission_id, *r.reasons) for r in rejects.collect()) == [(i, "number_out_of_range") for i in (2, 3, 4)]


def test_attempts_rerun_changes_no_table(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    first = maintenance.run_daily_attempts(spark, root, out=scratch_dir)
    attempts = read_path(spark, os.path.join(scratch_dir, "attempts"), "attempts")
    board = read_scores_store(spark, os.path.join(scratch_dir, "scores"))
    scores = load(spark, root, "scores").unionByName(board)
    result, updated, new_board = run_attempts(load(spark, root, "attempt_events"), attempts, scores, "demo_salt")
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, attempts.collect()))
    assert new_board.join(board, "id", "left_anti").count() == 0
    assert result.filter("outcome = 'started'").count() == first.filter("outcome = 'started'").count()


def test_publish_rerun_replaces_a_day(spark, scratch_dir):
    root = data_root(ROOT_SCALE)
    first = boards.publish_daily_boards(spark, root, out=scratch_dir)
    n = first.count()
    one_day = sorted(map(tuple, first.filter(F.col("attempt_date") == "2025-11-30").collect()))
    boards.write_daily_boards(board_ops.daily_boards_per_day(load(spark, root, "scores"), 10)
                              .filter(F.col("attempt_date") == "2025-11-30"), scratch_dir)
    again = boards.read_daily_boards(spark, scratch_dir)
    assert again.count() == n
    assert sorted(map(tuple, again.filter(F.col("attempt_date") == "2025-11-30").collect())) == one_day


def test_offline_export_reads_back_exactly(spark, scratch_dir):
    from scoreboard.operators.ingest import read_offline_export

    root = data_root(ROOT_SCALE)
    maintenance.export_offline_lists(spark, root, out=scratch_dir)
    entries = read_offline_export(spark, os.path.join(scratch_dir, "lists"))
    got = sorted(tuple(r) for r in entries.select(
        F.col("entry_id").cast("long"), "player_name", "score", "words_used", "top_word", "top_word_score",
        "game_mode", "game_duration_seconds", "max_chain_multiplier", "created_at").collect())
    want = sorted(tuple(r) for r in load(spark, root, "scores").filter(F.col("player_name").isNotNull()).select(
        "id", "player_name", "score", "words_used", F.coalesce("top_word", F.lit("")),
        F.coalesce("top_word_score", F.lit(0)), "game_mode", F.coalesce("game_duration_seconds", F.lit(0)),
        F.coalesce("max_chain_multiplier", F.lit(0)), F.date_trunc("millisecond", "created_at")).collect())
    assert got == want


def test_configured_session_settings_survive():
    from scoreboard.session import session_settings

    assert not {"spark.master", "spark.sql.shuffle.partitions"} & set(session_settings())
    assert session_settings("local[2]", 3)["spark.sql.shuffle.partitions"] == "3"

"""Generic table operations: insert-ignore, added columns, conforming old layouts, updates.

Rows below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from scoreboard import schemas
from scoreboard.operators import maintenance
from scoreboard.operators.tables import add_columns, apply_updates, conform, insert_ignore, inserted
from scoreboard.sources.tables import register_views, scan_scores
from tests.conftest import data_root


def test_insert_ignore_key_scoped_to_daily_rows(spark):
    target = spark.createDataFrame([(1, "amy", "daily_challenge", dt.date(2025, 1, 1))],
                                   "id bigint, player_name string, game_mode string, d date")
    rows = spark.createDataFrame([
        (2, "amy", "daily_challenge", dt.date(2025, 1, 1)),   # key taken
        (3, "amy", "daily_challenge", dt.date(2025, 1, 2)),   # new key, first to arrive
        (4, "amy", "daily_challenge", dt.date(2025, 1, 2)),   # same key, later
        (5, "amy", "free_play", dt.date(2025, 1, 1)),         # outside the key's scope
        (6, "amy", "free_play", dt.date(2025, 1, 1)),
    ], target.schema)
    where = F.col("game_mode") == "daily_challenge"
    got = sorted(r.id for r in inserted(target, rows, ["player_name", "d"], where, F.col("id")).collect())
    assert got == [3, 5, 6]
    assert insert_ignore(target, rows, ["player_name", "d"], where, F.col("id")).count() == 4
    again = insert_ignore(target, rows, ["player_name", "d"], where, F.col("id"))
    assert sorted(r.id for r in inserted(again, rows.filter(where), ["player_name", "d"], where).collect()) == []


def test_add_columns_keeps_existing(spark):
    df = spark.createDataFrame([(1, 5)], "id bigint, top_word_score int")
    out = add_columns(df, {"top_word_score": F.lit(0), "daily_seed": F.lit("0"), "top_word": F.lit(None).cast("string")})
    assert out.columns == ["id", "top_word_score", "daily_seed", "top_word"]
    assert tuple(out.first()) == (1, 5, "0", None)


def test_legacy_rows_without_mode_column_are_all_time(spark):
    old = spark.createDataFrame([("u1", 1, "old name", 10, dt.datetime(2025, 3, 1, 12, 0))],
                                "legacy_id string, schema_version int, player_name string, score int, created_at timestamp")
    routed = maintenance.route_legacy(old).first()
    assert routed.target == "free_play" and routed.words_used is None
    assert conform(old, schemas.LEGACY_SCORES).columns == [f.name for f in schemas.LEGACY_SCORES.fields]


def test_apply_updates_stamps_matched_rows(spark):
    target = spark.createDataFrame([(1, 10, dt.datetime(2025, 1, 1)), (2, 20, dt.datetime(2025, 1, 1))],
                                   "id bigint, score int, updated_at timestamp")
    changes = spark.createDataFrame([(2, 99)], "id bigint, score int")
    now = F.lit(dt.datetime(2025, 2, 1)).cast("timestamp")
    got = sorted(tuple(r) for r in apply_updates(target, changes, "id", now).collect())
    assert got == [(1, 10, dt.datetime(2025, 1, 1)), (2, 99, dt.datetime(2025, 2, 1))]


def test_scan_and_views(spark):
    root = data_root("sf0.001")
    df = scan_scores(spark, f"{root}/scores.parquet", ["id", "score"])
    assert df.columns == ["id", "score"]
    register_views(spark, root, ["scores"])
    assert spark.sql("SELECT count(*) FROM scores").first()[0] == df.count()


def test_command_line_lists_and_runs_jobs(spark, tmp_path):
    from scoreboard.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"daily_top", "run_daily_attempts", "stream_attempts", "seed_audit"} <= set(jobs)
    assert "load" not in jobs and "write_daily_boards" not in jobs
    main(["daily_top", data_root("sf0.001"), "--out", str(tmp_path / "top")])
    from pyspark.sql import SparkSession

    assert SparkSession.getActiveSession().read.parquet(str(tmp_path / "top")).count() > 0

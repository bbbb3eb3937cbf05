"""Values of the display columns, the approximate counts and the offline lists, on rows made up here."""

import datetime as dt

from scoreboard.operators import boards, ingest, reports
from tests.conftest import data_root

UTC = dt.timezone.utc


def test_local_times_across_both_clock_changes(spark):
    # New York moved its clocks at 06:00 UTC on 2 November and at 07:00 UTC on 9 March 2025.
    instants = [dt.datetime(2025, 11, 2, 5, 59), dt.datetime(2025, 11, 2, 6, 0), dt.datetime(2025, 3, 9, 6, 59), dt.datetime(2025, 3, 9, 7, 0)]
    scores = spark.createDataFrame([(i, "ann", t.replace(tzinfo=UTC)) for i, t in enumerate(instants)], "id long, player_name string, created_at timestamp")
    rows = {r.id: r for r in boards.localize_times(scores).collect()}
    assert [rows[i].utc_time for i in range(4)] == instants
    assert [rows[i].ny_time for i in range(4)] == [dt.datetime(2025, 11, 2, 1, 59), dt.datetime(2025, 11, 2, 1, 0),
                                                  dt.datetime(2025, 3, 9, 1, 59), dt.datetime(2025, 3, 9, 3, 0)]
    assert [rows[i].position for i in (1, 0, 3, 2)] == [1, 2, 3, 4]


def test_board_display_with_nulls(spark):
    board = spark.createDataFrame([(1, "ann", 1234567, 3, 120, 9), (2, "Ann", 999, None, None, None), (3, "bob", 0, 1, 0, 0), (4, "cid", 5, 2, 7, 1)],
                                  "position int, player_name string, score int, max_chain_multiplier int, game_duration_seconds int, words_used int")
    assert [tuple(r) for r in boards.annotate_board(board, "ann").collect()] == [
        (1, "ann", "🥇", True, True, "1,234,567", "3.0x", "120.0s", 9), (2, "Ann", "🥈", True, False, "999", "1.0x", "0.0s", 0),
        (3, "bob", "🥉", True, False, "0", "1.0x", "0.0s", 0), (4, "cid", "", False, False, "5", "2.0x", "7.0s", 1)]
    assert not any(r.is_viewer for r in boards.annotate_board(board, None).collect())


def test_approximate_players_stay_within_their_limit(spark):
    start = dt.datetime(2025, 11, 3, tzinfo=UTC)
    sizes = [1, 40, 99, 100, 1000, 8000]
    rows = [(f"p{i}", start + dt.timedelta(hours=h, seconds=i % 3600)) for h, n in enumerate(sizes) for i in range(n)]
    made_up = spark.createDataFrame(rows, "player_name string, created_at timestamp")
    stored = spark.read.parquet(f"{data_root('sf0.01')}/scores.parquet").select("player_name", "created_at")
    for scores in (made_up, stored):
        exact: dict = {}
        for name, at in scores.collect():
            exact.setdefault(at.replace(minute=0, second=0, microsecond=0), []).append(name)
        result = reports.approx_hourly_players(scores).collect()
        assert {r.hour_start: r.entries for r in result} == {h: len(names) for h, names in exact.items()}
        for row in result:
            players = len(set(exact[row.hour_start]) - {None})
            assert abs(row.players_approx - players) <= (5 if players < 100 else 0.05 * players)


def test_strings_that_hold_an_object_are_no_offline_entries(spark):
    # A list made up for the test.
    value = '[{"id": "1", "score": "12"}, "{\\"id\\": 2}", 3, null, [4], {"id": 5}]'
    lists = spark.createDataFrame([(7, value), (8, '["{}"]'), (9, None), (10, '[{"id": 6, "id": 6}]')], "device_id long, v string")
    entries = ingest.offline_entries(lists, "v", ["device_id"]).orderBy("device_id", "pos").collect()
    assert [(r.device_id, r.pos, r.entry_id, r.score) for r in entries] == [(7, 0, "1", 12), (7, 5, "5", None), (10, 0, "6", None)]

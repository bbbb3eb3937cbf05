"""The daily attempt rules on single cases made up here, replayed in one job and live."""

import datetime as dt

import pytest

from scoreboard import schemas
from scoreboard.operators import attempts as ops
from scoreboard.streaming import live
from scoreboard.streaming.runner import read_stream
from tests import models

DAY = dt.date(2025, 11, 3)
SALT = "salt"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 11, 3, 10, minute, tzinfo=dt.timezone.utc)


def call(number: int, minute: int, kind: str, player: str = "ann", score: int | None = None) -> tuple:
    return number, player, at(minute), kind, None, score, 5, "WORD", 9, 2


def stored(number: int, player: str = "ann", done: bool = False) -> tuple:
    return number, player, DAY, models.seed(DAY, SALT), 70 if done else None, None, None, None, None, done, at(0), at(0)


CASES = {
    "another player's attempt has the id of a start": (
        [call(10, 1, "start"), call(11, 2, "complete", score=50)], [stored(10, "bob")], ["started", "completed"]),
    "another player's attempt has the id of a start, and this one is taken": (
        [call(10, 1, "start")], [stored(3), stored(10, "bob")], ["already_attempted"]),
    "a finished attempt stored by its own start": (
        [call(10, 1, "start"), call(11, 2, "complete", score=50)], [stored(10, done=True)], ["started", "already_completed"]),
    "an unfinished attempt stored by its own start": (
        [call(9, 0, "complete", score=40), call(10, 1, "start"), call(11, 2, "complete", score=50)], [stored(10)],
        ["no_attempt", "started", "completed"]),
    "calls without a player name, one of them delivered twice": (
        [call(10, 1, "start", None), call(10, 1, "start", None), call(11, 2, "complete", None, score=50)], [stored(3, "bob")],
        ["invalid", "invalid"]),
}


@pytest.fixture()
def tables(spark):
    def build(calls, attempts):
        return spark.createDataFrame(calls, schemas.ATTEMPT_EVENTS), spark.createDataFrame(attempts, schemas.ATTEMPTS)

    return build


@pytest.mark.parametrize("calls,attempts,expected", CASES.values(), ids=CASES)
def test_stored_attempts_are_matched_by_their_whole_key(spark, tables, scratch_dir, calls, attempts, expected):
    events, stored_attempts = tables(calls, attempts)
    outcomes = ops.call_outcomes(ops.attempt_calls(events, SALT), stored_attempts)
    assert [r.outcome for r in outcomes.orderBy("event_id").collect()] == expected
    table = ops.updated_attempts(outcomes, stored_attempts)
    again = ops.call_outcomes(ops.attempt_calls(events, SALT), table)
    assert sorted(map(tuple, ops.updated_attempts(again, table).collect())) == sorted(map(tuple, table.collect()))
    assert "completed" not in {r.outcome for r in again.collect()}

    events.write.parquet(f"{scratch_dir}/events")
    source = read_stream(spark, f"{scratch_dir}/events", schemas.ATTEMPT_EVENTS)
    streamed = live.stream_attempts(spark, source, stored_attempts, f"{scratch_dir}/out", SALT)
    assert [r.outcome for r in streamed.orderBy("event_id").collect()] == expected
    current = live.current_attempts(spark, stored_attempts, f"{scratch_dir}/out")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, table.collect()))


def test_a_late_earlier_start_takes_the_place_of_a_later_one(spark, tables, scratch_dir):
    attempts = [stored(1, "bob", done=True)]
    batches = [[call(10, 10, "start"), call(11, 11, "complete", score=50)], [call(9, 9, "start"), call(12, 12, "start", "cid")]]
    for calls in batches:
        events, stored_attempts = tables(calls, attempts)
        events.write.mode("append").parquet(f"{scratch_dir}/events")
        source = read_stream(spark, f"{scratch_dir}/events", schemas.ATTEMPT_EVENTS)
        live.stream_attempts(spark, source, stored_attempts, f"{scratch_dir}/out", SALT)
    whole, _ = tables(batches[0] + batches[1], attempts)
    expected = ops.updated_attempts(ops.call_outcomes(ops.attempt_calls(whole, SALT), stored_attempts), stored_attempts)
    current = live.current_attempts(spark, stored_attempts, f"{scratch_dir}/out")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.id for r in current.collect()} == {1, 9, 12}

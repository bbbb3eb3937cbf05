"""Property tests: random small logs (made up by Hypothesis) against the sequential models.

Inputs include ties, nulls, equal timestamps and repeated rows on purpose.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreboard import schemas
from scoreboard.operators import attempts, gameplay, lookups
from tests import models

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2025, 11, 29, 23, 59, 50, tzinfo=dt.timezone.utc)
WORDS = ["CAT", "DOG", "FOX", "QUIZ"]

play_rows = st.lists(st.tuples(
    st.integers(1, 3), st.integers(1, 40), st.integers(0, 20_000),
    st.sampled_from(["word", "word", "miss", "other"]),
    st.sampled_from(["cat", "DOG", "fox ", "QZX", "quiz", None, ""])), min_size=1, max_size=60)


@SETTINGS
@given(play_rows)
def test_chains_match_sequential_model(spark, rows):
    distinct = {(g, s): (g, s, t, k, None if k == "miss" else w) for g, s, t, k, w in rows}
    data = list(distinct.values()) + list(distinct.values())[:3]
    plays = spark.createDataFrame(data, schemas.PLAYS)
    words = spark.createDataFrame([(w,) for w in WORDS + ["CAT"]], schemas.WORD_LIST)
    got = {(r[0], r[1]): tuple(r) for r in gameplay.running_scores(plays, words).collect()}
    assert got == models.running_scores(data, set(WORDS))


tap_rows = st.lists(st.tuples(
    st.integers(1, 2), st.integers(1, 50), st.sampled_from(["tap", "tap", "tap", "hold"]),
    st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from(list("CATDOGX")))),
    min_size=1, max_size=50)


@SETTINGS
@given(tap_rows)
def test_tap_words_match_sequential_model(spark, rows):
    distinct = {(g, s): (g, s, k, None if k == "hold" else tile, None if k == "hold" else letter)
                for g, s, k, tile, letter in rows}
    taps = spark.createDataFrame(list(distinct.values()), schemas.TAPS)
    words = spark.createDataFrame([(w,) for w in WORDS], schemas.WORD_LIST)
    got = {(r[0], r[1]): tuple(r) for r in gameplay.score_tap_words(taps, words).collect()}
    assert got == models.tap_words(list(distinct.values()), set(WORDS))


arrivals = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 40))),
                    min_size=1, max_size=40)


@SETTINGS
@given(arrivals)
def test_rank_at_submission_matches_direct_count(spark, rows):
    day = dt.date(2025, 11, 30)
    data = []
    for i, (d, second, score) in enumerate(rows):
        data.append((i + 1, f"p{i % 4}", score, None, "daily_challenge", None, None, None, None,
                     day + dt.timedelta(days=d), None, BASE + dt.timedelta(seconds=second), BASE))
    scores = spark.createDataFrame(data, schemas.SCORES)
    got = {r.id: (r.rank, r.participants) for r in lookups.rank_at_submission(scores).collect()}
    kept = [r for r in data if r[2] is not None]
    for r in kept:
        same_day = [q for q in kept if q[9] == r[9]]
        earlier = [q for q in same_day if (q[11], q[0]) < (r[11], r[0])]
        assert got[r[0]] == (1 + sum(1 for q in earlier if q[2] > r[2]), len(earlier) + 1)
    assert len(got) == len(kept)


calls = st.lists(st.tuples(
    st.sampled_from(["ann", "bob", None]), st.integers(0, 20), st.sampled_from(["start", "complete", "ping"]),
    st.one_of(st.none(), st.just(dt.date(2025, 11, 29))), st.one_of(st.none(), st.integers(0, 50))),
    min_size=1, max_size=30)


@SETTINGS
@given(calls, st.booleans())
def test_attempt_replay_matches_sequential_model(spark, rows, with_stored):
    events = [(i + 1, name, BASE + dt.timedelta(seconds=sec), kind, d, score, 3, "CAT", 5, 1)
              for i, (name, sec, kind, d, score) in enumerate(rows)]
    events += events[:2]
    stored = []
    if with_stored:
        day = dt.date(2025, 11, 30)
        stored = [(900, "ann", day, models.seed(day, "demo_salt"), None, None, None, None, None, False, BASE, BASE),
                  (901, "bob", day, models.seed(day, "demo_salt"), 10, 3, "DOG", 5, 1, True, BASE, BASE)]
    ev = spark.createDataFrame(events, schemas.ATTEMPT_EVENTS)
    att = spark.createDataFrame(stored, schemas.ATTEMPTS)
    board = spark.createDataFrame([], schemas.SCORES)
    result, _, _ = attempts.run_attempts(ev, att, board, "demo_salt")
    got = {r[0]: tuple(r) for r in result.collect()}
    want = models.daily_attempts([e[:6] for e in events], [(a[0], a[1], a[2], a[3], a[9]) for a in stored], [],
                                 "demo_salt")
    assert got == want


submissions = st.lists(st.tuples(
    st.sampled_from(["ann", "bob", "cy"]), st.integers(0, 30), st.integers(0, 30),
    st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=25)


@SETTINGS
@given(submissions)
def test_first_submission_wins_and_positions(spark, rows):
    data = [(i + 1, BASE + dt.timedelta(seconds=sec), None, name, score, words, "daily_challenge", None, None,
             None, None, None) for i, (name, sec, score, words) in enumerate(rows)]
    subs = spark.createDataFrame(data, schemas.SUBMISSIONS)
    board = spark.createDataFrame([], schemas.SCORES)
    outcomes, _ = attempts.submit_daily(subs, board)
    got = {r.submission_id: (r.outcome, r.position, r.participants) for r in outcomes.collect()}
    accepted, want = [], {}
    for sid, received, _, name, score, words, *_ in sorted(data, key=lambda r: (r[1], r[0])):
        day = received.date()
        if any(a[1] == name and a[2] == day for a in accepted):
            want[sid] = ("already_submitted", None, None)
            continue
        same_day = [a for a in accepted if a[2] == day]
        key = (-score, words if words is not None else 10 ** 9)
        ahead = sum(1 for a in same_day if (-a[3], a[4] if a[4] is not None else 10 ** 9) <= key)
        accepted.append((sid, name, day, score, words))
        want[sid] = ("accepted", 1 + ahead, len(same_day) + 1)
    assert got == want

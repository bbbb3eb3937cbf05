"""Hand-made inputs for ties, nulls, boundaries and the rules' documented examples.

All player names, scores and times below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from scoreboard import schemas
from scoreboard.functions.expressions import daily_seed, epoch_seed, round_half_up, word_points
from scoreboard.functions.hashing import player_id_from_text
from scoreboard.operators import attempts, boards, gameplay, lookups, maintenance, ranking, reports
from tests import models

UTC = dt.timezone.utc
DAY = dt.date(2025, 11, 30)


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2025, 11, 30, 10, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def score_rows(spark, rows):
    """rows: dicts with any score columns; the rest are null."""
    names = schemas.SCORE_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schemas.SCORES)


def test_row_numbers_and_competition_ranks(spark):
    scores = score_rows(spark, [
        dict(id=1, player_name="a", score=200, game_mode="free_play", created_at=ts(1)),
        dict(id=2, player_name="b", score=200, game_mode="free_play", created_at=ts(2)),
        dict(id=3, player_name="c", score=150, game_mode="free_play", created_at=ts(3)),
    ])
    ranked = {r.id: r.rank for r in boards.rank_by_mode(scores).collect()}
    assert ranked == {1: 1, 2: 2, 3: 3}
    probes = spark.createDataFrame([(10, 250), (11, 200), (12, 175), (13, 0), (14, None)],
                                   "request_id bigint, score int")
    got = {r.request_id: r.rank for r in lookups.rank_for_score(probes, scores).collect()}
    assert got == {10: 1, 11: 1, 12: 3, 13: 4, 14: None}


def test_rank_rows_spans_partitions(spark):
    rows = spark.range(0, 500).select(F.col("id"), (F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("v"))
    ranked = ranking.rank_rows(rows, ["g"], [F.col("v").desc(), F.col("id").asc()], "rank", partitions=9)
    got = {(r.g, r.id): r.rank for r in ranked.collect()}
    for g in range(3):
        members = sorted([i for i in range(500) if i % 3 == g], key=lambda i: (-(i % 7), i))
        assert [got[(g, i)] for i in members] == list(range(1, len(members) + 1))


def test_rank_at_submission_example(spark):
    scores = score_rows(spark, [
        dict(id=i + 1, player_name=f"p{i}", score=s, game_mode="daily_challenge", attempt_date=DAY,
             created_at=ts(i)) for i, s in enumerate([100, 300, 200, 300])])
    got = sorted((r.id, r.rank, r.participants) for r in lookups.rank_at_submission(scores).collect())
    assert got == [(1, 1, 1), (2, 1, 2), (3, 2, 3), (4, 1, 4)]


def test_prior_better_with_small_buckets_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    data = [(i, rng.randrange(3), ts(rng.randrange(4000)), rng.randrange(40)) for i in range(400)]
    df = spark.createDataFrame(data, "id bigint, g int, t timestamp, code int")
    for strict in (True, False):
        out = ranking.count_prior_better(df, "id", ["g"], "t", "id", "code", strict=strict, bucket_rows=7,
                                         digit_bits=2, name="n")
        got = {r.id: r.n for r in out.collect()}
        for i, g, t, c in data:
            want = sum(1 for j, g2, t2, c2 in data if g2 == g and (t2, j) < (t, i) and (c2 < c if strict else c2 <= c))
            assert got[i] == want
    numbered = {r.id: r.n for r in ranking.arrival_number(df, ["g"], "t", "id", "n", bucket_rows=5).collect()}
    for i, g, t, _ in data:
        assert numbered[i] == 1 + sum(1 for j, g2, t2, _ in data if g2 == g and (t2, j) < (t, i))


def test_efficiency_order_puts_null_word_score_first(spark):
    scores = score_rows(spark, [
        dict(id=1, player_name="a", score=10, words_used=5, top_word_score=9, game_mode="daily_challenge",
             attempt_date=DAY, created_at=ts(1)),
        dict(id=2, player_name="b", score=10, words_used=5, top_word_score=None, game_mode="daily_challenge",
             attempt_date=DAY, created_at=ts(2)),
    ])
    assert [r.id for r in boards.efficiency_top(scores, "2025-11-30").collect()] == [2, 1]


def test_sample_board_orders(spark):
    scores = score_rows(spark, [
        dict(id=1, player_name="Player1", score=150, words_used=8, game_mode="daily_challenge", attempt_date=DAY,
             created_at=ts(1)),
        dict(id=2, player_name="Player2", score=200, words_used=12, game_mode="daily_challenge", attempt_date=DAY,
             created_at=ts(2)),
        dict(id=3, player_name="Player3", score=175, words_used=10, game_mode="daily_challenge", attempt_date=DAY,
             created_at=ts(3)),
    ])
    assert [r.player_name for r in boards.daily_top(scores, "2025-11-30").collect()] == ["Player2", "Player3", "Player1"]
    assert [r.player_name for r in boards.efficiency_top(scores, "2025-11-30").collect()] == \
        ["Player1", "Player3", "Player2"]


def test_pool_of_fifty_owned_by_one_player(spark):
    rows = [dict(id=i, player_name="bot", score=1000 - i, game_mode="free_play", created_at=ts(i)) for i in range(60)]
    rows += [dict(id=100 + i, player_name=f"p{i}", score=500, game_mode="free_play", created_at=ts(100 + i))
             for i in range(30)]
    scores = score_rows(spark, rows)
    assert boards.top_players_pool(scores, 50, 20).count() == 1
    assert boards.top_players(scores, 20).count() == 20


def test_first_daily_submission_wins(spark):
    subs = spark.createDataFrame([
        (1, ts(0), None, "amy", 10, 3, "daily_challenge", None, None, None, None, None),
        (2, ts(5), None, "amy", 99, 3, "daily_challenge", None, None, None, None, None),
    ], schemas.SUBMISSIONS)
    outcomes, rows = attempts.submit_daily(subs, score_rows(spark, []))
    got = {r.submission_id: r.outcome for r in outcomes.collect()}
    assert got == {1: "accepted", 2: "already_submitted"}
    assert [r.score for r in rows.collect()] == [10]
    assert outcomes.filter("submission_id = 1").first().daily_seed == 1764460800


def test_attempt_sequence(spark):
    events = spark.createDataFrame([
        (1, "kim", ts(1), "complete", DAY, 50, 4, "CAT", 5, 1),
        (2, "kim", ts(2), "start", DAY, None, None, None, None, None),
        (3, "kim", ts(3), "start", DAY, None, None, None, None, None),
        (4, "kim", ts(4), "complete", DAY, 60, 4, "CAT", 5, 1),
        (5, "kim", ts(5), "complete", DAY, 70, 4, "CAT", 5, 1),
    ], schemas.ATTEMPT_EVENTS)
    empty = spark.createDataFrame([], schemas.ATTEMPTS)
    result, updated, board = attempts.run_attempts(events, empty, score_rows(spark, []), "demo_salt")
    got = [(r.event_id, r.outcome) for r in result.orderBy("event_id").collect()]
    assert got == [(1, "no_attempt"), (2, "started"), (3, "already_attempted"), (4, "completed"),
                   (5, "already_completed")]
    stored = updated.collect()
    assert len(stored) == 1 and stored[0].completed and stored[0].score == 60 and stored[0].updated_at == ts(4).replace(tzinfo=None)
    assert [r.id for r in board.collect()] == [4]


def test_retention_boundary(spark):
    scores = score_rows(spark, [
        dict(id=1, game_mode="daily_challenge", attempt_date=DAY - dt.timedelta(days=30), created_at=ts(0)),
        dict(id=2, game_mode="daily_challenge", attempt_date=DAY - dt.timedelta(days=31), created_at=ts(0)),
        dict(id=3, game_mode="free_play", attempt_date=DAY - dt.timedelta(days=90), created_at=ts(0)),
        dict(id=4, game_mode="daily_challenge", attempt_date=None, created_at=ts(0)),
    ])
    kept, _, counts = maintenance.expire_daily(scores, spark.createDataFrame([], schemas.ATTEMPTS), "2025-11-30", 30)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    assert tuple(counts.first()) == (1, 0, 1)


def test_rounding_and_defaults(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [3, -2, 0]


def test_audit_first_issue(spark):
    scores = score_rows(spark, [
        dict(id=1, player_name="", score=0, game_mode="free_play", created_at=ts(0)),
        dict(id=2, player_name="ok", score=5, game_mode=None, created_at=ts(0)),
        dict(id=3, player_name="ok", score=5, game_mode="Daily", created_at=ts(0)),
    ])
    got = {r.id: r.issue for r in reports.audit_entries(scores).collect()}
    assert got == {1: "NULL_OR_EMPTY_NAME", 3: "INVALID_MODE"}


def test_player_id_hash_examples(spark):
    texts = ["abc", "polygenelubricants", "\U0001F600", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(player_id_from_text(F.col("s"))).collect()]
    assert got == ["player_22ci", "player_zik0zk", "player_11zz7", "player_0"]
    assert got == [models.client_hash_id(t) for t in texts]


def test_seeds(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 30),)], "d date")
    row = df.select(daily_seed("d", "demo_salt"), epoch_seed("d")).first()
    assert tuple(row) == ("abb16a97a5", 1706572800)


def test_word_points(spark):
    words = ["CAT", "DOG", "fox", "WORLD", "YELLOW", "QUIZ", "Q-Z!", ""]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "w string")
    got = [r[0] for r in df.select(word_points("w")).collect()]
    assert got == [5, 5, 13, 9, 12, 22, 20, 0, None]


def test_taps_to_words(spark):
    taps = spark.createDataFrame([
        (1, 1, "hold", None, None), (1, 2, "tap", 3, "C"), (1, 3, "tap", 3, "C"), (1, 4, "tap", 1, "A"),
        (1, 5, "tap", 20, "T"), (1, 6, "hold", None, None), (1, 7, "tap", 4, "D"),
    ], schemas.TAPS)
    words = spark.createDataFrame([("CAT",)], schemas.WORD_LIST)
    got = [tuple(r) for r in gameplay.score_tap_words(taps, words).collect()]
    assert got == [(1, 6, 1, "CAT", True, 5)]


def test_chain_example(spark):
    plays = [(1, 1, 0, "word", "CAT"), (1, 2, 3000, "word", "dog"), (1, 3, 4000, "word", "QZX"),
             (1, 4, 6001, "word", "FOX"), (1, 5, 7000, "word", "WORLD")]
    plays += [(1, 6 + i, 7100 + i, "miss", None) for i in range(5)]
    plays += [(1, 20, 8000, "word", "YELLOW")]
    df = spark.createDataFrame(plays, schemas.PLAYS)
    words = spark.createDataFrame([(w,) for w in ["CAT", "DOG", "FOX", "WORLD", "YELLOW"]], schemas.WORD_LIST)
    scored = {r.seq: r for r in gameplay.running_scores(df, words).collect()}
    assert [scored[s].multiplier for s in (1, 2, 3, 4, 5, 20)] == [1, 2, None, 1, 2, 1]
    summary = gameplay.summarize_games(df, words).first()
    assert (summary.score, summary.words_used, summary.highest_chain, summary.top_word, summary.top_word_score) == \
        (58, 5, 3, "WORLD", 18)
    assert summary.share_text == "Score: 58 pts\nChain Max: x3\nWords Used: 5"


def test_a_burst_of_rows_fills_no_block_beyond_its_limit(spark):
    at = dt.datetime(2025, 11, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(i, "burst", at, i * 7 % 101) for i in range(900)] + [(i, "calm", at + dt.timedelta(i), i % 5) for i in range(900, 960)]
    df = spark.createDataFrame(rows, "id long, g string, t timestamp, code int")
    sizes = ranking.in_blocks(df, ["g"], "t", "id", 50).groupBy("g", "_b").count().collect()
    assert max(r["count"] for r in sizes) == 50 and len(sizes) == 20
    got = {r.id: r.better for r in ranking.count_prior_better(df, "id", ["g"], "t", "id", "code", bucket_rows=50, name="better").collect()}
    assert got == {i: sum(g == h and (u, j) < (t, i) and d < c for j, h, u, d in rows) for i, g, t, c in rows}

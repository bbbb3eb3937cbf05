"""Streaks, late submissions and the legacy import against plain loops, on rows made up here."""

import datetime as dt
import math
import random

from scoreboard import schemas
from scoreboard.operators import engagement
from scoreboard.plans import gameplay, maintenance
from scoreboard.sources.tables import read_path
from tests.conftest import data_root

TODAY = dt.date(2025, 11, 30)


def test_streaks_equal_a_walk_over_the_days(spark):
    chance = random.Random(1)
    played = {f"p{i}": {TODAY + dt.timedelta(n) for n in range(-25, 4) if chance.random() < 0.2 + 0.015 * i} for i in range(50)}
    played |= {"today": {TODAY}, "yesterday": {TODAY - dt.timedelta(1)}, "tomorrow": {TODAY + dt.timedelta(1)}}
    rows = [(name, day, "daily_challenge") for name, days in played.items() for day in days for _ in range(2)]
    rows += [("p1", TODAY, "free_play"), (None, TODAY, "daily_challenge"), ("p1", None, "daily_challenge")]

    def length(days: set, end: dt.date) -> int:
        n = 0
        while end - dt.timedelta(n) in days:
            n += 1
        return n

    expected = {}
    for name, days in played.items():
        if days:
            longest, end = max((length(days, d), -d.toordinal()) for d in days)
            start = dt.date.fromordinal(-end - longest + 1)
            expected[name] = (longest, start, length(days, TODAY) or length(days, TODAY - dt.timedelta(1)))
    table = spark.createDataFrame(rows, "player_name string, attempt_date date, game_mode string")
    found = {r[0]: tuple(r)[1:] for r in engagement.daily_streaks(table, str(TODAY)).collect()}
    assert found == expected


def test_percentiles_of_a_day_with_most_rows(spark):
    chance = random.Random(2)
    noon = dt.datetime(2025, 11, 3, 12, tzinfo=dt.timezone.utc)
    late = [round(chance.expovariate(0.01) - 20, 3) for _ in range(999)]
    rows = [(i, noon, noon - dt.timedelta(seconds=s)) for i, s in enumerate(late)] + [(2000, noon, None)]
    rows += [(3000, noon + dt.timedelta(1), None), (3001, noon + dt.timedelta(2), noon)]
    submissions = spark.createDataFrame([r[:2] for r in rows] * 2, "submission_id long, received_at timestamp")
    games = spark.createDataFrame([(r[0], 1, r[2]) for r in rows if r[0] != 2000] * 2, schemas.SUBMISSION_GAMES)
    hot, empty, single = engagement.submission_latency(submissions, games).orderBy("day").collect()
    late.sort()
    assert tuple(hot)[1:] == (1000, 999, *[late[math.ceil(len(late) * p / 100) - 1] for p in (50, 90, 95, 99)], late[-1])
    assert tuple(empty)[1:] == (1, 0, None, None, None, None, None)
    assert tuple(single)[1:] == (1, 1, *[172800.0] * 5)


def test_legacy_import_keeps_ids_traceable_and_adds_nothing_twice(spark, scratch_dir):
    root = data_root("odd")
    for _ in range(2):
        outcomes = maintenance.import_legacy_scores(spark, root, out=scratch_dir).collect()
        ids = {r.id: r.legacy_id for r in spark.read.parquet(f"{scratch_dir}/legacy_ids").collect()}
        rows = read_path(spark, f"{scratch_dir}/scores", "scores").collect()
        assert sorted(ids.values()) == sorted(r.legacy_id for r in outcomes if r.outcome == "inserted")
        assert sorted(r.id for r in rows) == sorted(ids)
    taken = {r.id for r in spark.read.parquet(f"{root}/scores.parquet").select("id").collect()}
    assert not taken & set(ids)
    legacy = {r.legacy_id: r for r in spark.read.parquet(f"{root}/legacy_scores.parquet").collect()}
    for row in rows:
        old = legacy[ids[row.id]]
        assert (row.player_name, row.score, row.words_used, row.created_at) == (old.player_name, old.score, old.words_used, old.created_at)
        assert (row.daily_seed, row.top_word, row.top_word_score) == ("0", None, 0)
    daily = [(r.player_name, r.attempt_date) for r in rows if r.game_mode == "daily_challenge"]
    assert len(daily) == len(set(daily))


def test_leads_are_the_same_in_small_blocks(spark):
    chance = random.Random(3)
    start = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)
    rows = [(i, chance.choice("abc"), chance.randrange(i // 4 + 5), chance.choice([None, 3, 4]), chance.choice(["free_play", "daily_challenge"]),
             TODAY, start + dt.timedelta(minutes=i // 3)) for i in range(400)]
    scores = spark.createDataFrame(rows, "id long, player_name string, score int, words_used int, game_mode string, attempt_date date, created_at timestamp")
    leads, best = [], {}
    for i, _, score, words, mode, _, _ in rows:
        strength = (score, -(words or 99) if mode == "daily_challenge" else 0)
        if mode not in best or strength > best[mode]:
            best[mode] = strength
            leads.append(i)
    assert [r.id for r in engagement.lead_history(scores, block_rows=9).orderBy("id").collect()] == leads


def test_submitted_scores_are_held_against_the_log(spark):
    root = data_root("odd")
    rows = {r.submission_id: r for r in gameplay.verify_submitted_scores(spark, root).collect()}
    games = {r.game_id: r for r in gameplay.summarize_games(spark, root).collect()}
    named = {r.submission_id: r.game_id for r in spark.read.parquet(f"{root}/submission_games.parquet").collect() if r.game_id is not None}
    sent = {r.submission_id: r.score for r in spark.read.parquet(f"{root}/submissions.parquet").collect()}
    assert rows.keys() == named.keys() & sent.keys()
    for i, row in rows.items():
        log, score = games.get(named[i]), sent[i]
        assert (row.sent_score, row.log_score, row.log_words) == (score, log and log.score, log and log.words_used)
        assert row.verdict == ("no_log" if not log else "incomplete" if score is None else
                               "match" if score == log.score else "higher" if score > log.score else "lower")

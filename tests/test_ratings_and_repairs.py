"""Ratings, best possible words, repaired scores and pseudonyms against direct computations.

All names, scores and storage entries here are made up for the tests.
"""

import datetime as dt
import json
import random
from collections import Counter

import numpy as np

from scoreboard import schemas
from scoreboard.functions.expressions import LETTER_VALUES
from scoreboard.operators import engagement, gameplay, maintenance, privacy, ratings
from scoreboard.plans import maintenance as jobs
from scoreboard.sources.tables import read_path, read_table

START = dt.datetime(2025, 11, 1, 10, tzinfo=dt.timezone.utc)


def score_rows(spark, rows):
    """Score rows from dicts; columns not named are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.SCORE_COLUMNS) for r in rows], schemas.SCORES)


def test_ratings_solve_the_penalised_equations(spark):
    chance = random.Random(3)
    rows, first = [], {}
    for i in range(400):
        name, day = f"p{int(chance.expovariate(0.1))}", chance.randrange(12)
        score = 100 + 7 * int(name[1:]) + 40 * (day % 3) + chance.randrange(30)
        rows.append({"id": i, "player_name": name, "score": score, "game_mode": "daily_challenge",
                     "attempt_date": START.date() + dt.timedelta(3 * day), "created_at": START + dt.timedelta(seconds=i)})
        first.setdefault((name, day), score)
    rows += [{"id": 1000, "score": 9, "game_mode": "daily_challenge", "attempt_date": START.date(), "created_at": START},
             {"id": 1001, "player_name": "p0", "score": 9999, "game_mode": "free_play", "attempt_date": START.date(), "created_at": START}]
    names = sorted({n for n, _ in first})
    system, wanted = [], []
    for (name, day), score in first.items():
        line = np.zeros(1 + len(names) + 12)
        line[[0, 1 + names.index(name), 1 + len(names) + day]] = 1
        system.append(line)
        wanted.append(score)
    system, wanted = np.array(system), np.array(wanted, dtype=float)
    penalty = np.diag([0.0] + [5.0] * (len(names) + 12))
    exact = np.linalg.solve(system.T @ system + penalty, system.T @ wanted)

    rated, eases = ratings.rate_players(score_rows(spark, rows))
    found = {r.player_name: (r.days, r.rating) for r in rated.collect()}
    assert sorted(found) == names
    for i, name in enumerate(names):
        assert found[name][0] == sum(n == name for n, _ in first)
        assert abs(found[name][1] - exact[0] - exact[1 + i]) < 1e-3
    assert np.allclose([r.ease for r in eases.orderBy("attempt_date").collect()], exact[1 + len(names):], atol=1e-3)


def test_ratings_of_no_rows(spark):
    rated, eases = ratings.rate_players(score_rows(spark, []))
    assert rated.count() == eases.count() == 0


def test_missed_words_equal_a_search_of_the_whole_list(spark):
    chance = random.Random(4)
    listed = ["".join(chance.choices("AAEEINRSTQZ", k=chance.randint(1, 5))) for _ in range(300)] + ["EEE", "EE", "Z"]
    sent = ["".join(chance.choices("AEEINRSTQZ", k=chance.randint(1, 9))) for _ in range(200)] + ["EEEE", "E", "BB"]
    taps = []
    for game, word in enumerate(sent):
        taps += [(game, i, "tap", i, letter) for i, letter in enumerate(word)] + [(game, 99, "hold", None, None)]
    found = gameplay.missed_words(spark.createDataFrame(taps + taps[:50], schemas.TAPS),
                                  spark.createDataFrame([(w,) for w in listed + listed[:9]], schemas.WORD_LIST)).collect()
    assert len(found) == len(sent)
    for row in found:
        fits = [(-sum(LETTER_VALUES[c] for c in w), w) for w in listed if Counter(w) <= Counter(row.word)]
        value, best = min(fits, default=(None, None))
        assert row.word == sent[row.game_id]
        assert (row.best_word, row.best_points) == (best, None if best is None else -value)


def test_sessions_end_after_more_than_the_gap(spark):
    minutes = [0, 30, 59, 90, 120, 120, 1000]
    rows = [{"id": i, "player_name": "a", "created_at": START + dt.timedelta(minutes=m)} for i, m in enumerate(minutes)]
    rows += [{"id": 50, "player_name": "a", "created_at": START + dt.timedelta(minutes=1030, microseconds=1)}, {"id": 51, "created_at": START}]
    found = engagement.player_sessions(score_rows(spark, rows)).orderBy("session_no").collect()
    assert [(r.session_no, r.games) for r in found] == [(1, 3), (2, 3), (3, 1), (4, 1)]


def test_repairs_across_hours_and_again(spark):
    def row(i, seconds, **other):
        return {"id": i, "player_name": "a", "score": 5, "words_used": 1, "game_mode": "free_play", "attempt_date": START.date(),
                "created_at": START + dt.timedelta(seconds=seconds), "updated_at": START} | other

    rows = [row(1, -0.4), row(2, 0.5), row(3, 1.5), row(4, 1.5, player_name="A"), row(5, 1.6, game_mode=" TapTile "),
            row(6, 10, game_mode="daily"), row(7, 10.5, game_mode="Daily_Challenge", words_used=9), row(8, 20, game_mode="daily", score=6),
            row(9, 30, game_mode="daily", attempt_date=None), row(10, 40, game_mode="daily", attempt_date=None),
            row(11, 50, game_mode="classic"), row(12, 51, player_name="x" * 51), row(13, 60, game_mode=None)]
    judged = maintenance.repair_outcomes(score_rows(spark, rows))
    outcomes = {r.id: r.outcome for r in judged.collect()}
    others = {2: "double_submit", 5: "double_submit", 7: "double_submit", 8: "repeat_attempt", 11: "rejected", 12: "rejected"}
    assert outcomes == {i: others.get(i, "kept") for i in range(1, 14)}
    again = maintenance.repair_outcomes(judged.filter("outcome = 'kept'").drop("outcome"))
    assert {r.outcome for r in again.collect()} == {"kept"}


def test_repaired_table_is_stored(spark, scratch_dir):
    rows = [{"id": i, "player_name": "a", "score": 5, "words_used": 1, "game_mode": mode, "created_at": START + dt.timedelta(hours=i),
             "updated_at": START, "attempt_date": START.date()} for i, mode in enumerate(["daily", "taptile", "daily", "odd"])]
    score_rows(spark, rows).write.parquet(f"{scratch_dir}/in/scores.parquet")
    jobs.repair_scores(spark, f"{scratch_dir}/in", out=f"{scratch_dir}/out")
    stored = read_path(spark, f"{scratch_dir}/out/scores", "scores")
    assert {(r.id, r.game_mode) for r in stored.collect()} == {(0, "daily_challenge"), (1, "free_play")}
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2


def test_names_in_lists_are_replaced_in_place():
    text = '[ {"player_name" : "a\\"b", "score":1.50, "o":{"player_name":"in"}}, {"player_name":null}, {"x":["player_name"], "player_name":""}, "player_name", {"player_name":7}]'
    renamed, names = privacy.rename_in_list(text, str.upper)
    assert names == ['a"b', ""]
    assert renamed == text.replace('a\\"b', 'A\\"B')
    assert privacy.rename_in_list("[]", str.upper) == ("[]", [])
    for unreadable in (None, "", '[{"player_name":"a"', '{"player_name":"a"}', "[NaN]", "[" * 100_000):
        assert privacy.rename_in_list(unreadable, str.upper) == (None, [])


def test_copies_hold_pseudonyms_only(spark, scratch_dir):
    names = ["Ann", "ann", " ann", "", None]
    tables = {"device_storage": [(1, "player_name", "Ann", START), (1, "high_score:ann", "12", START), (1, "theme", "Ann", START),
                                 (2, "offline_scores", json.dumps([{"player_name": "Ann"}, {"player_name": "Ann"}]), START),
                                 (2, "offline_scores", '[{"player_name":', START), (3, "player_name", None, START), (3, None, "x", START)]}
    for table, column in privacy.NAME_COLUMNS.items():
        columns = schemas.TABLES[table].names
        tables[table] = [tuple(n if c == column else None for c in columns) for n in names]
    for table, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[table]).write.parquet(f"{scratch_dir}/in/{table}.parquet")

    found = {r.player_name: r for r in jobs.pseudonymize_players(spark, f"{scratch_dir}/in", "s1", f"{scratch_dir}/out").collect()}
    assert {n: r.occurrences for n, r in found.items()} == {"Ann": 9, "ann": 7, " ann": 6, "": 6}
    new = {n: r.pseudonym for n, r in found.items()}
    assert len(set(new.values())) == 4 and new["Ann"] == privacy.pseudonym("Ann", "s1") != privacy.pseudonym("Ann", "s2")
    for table, column in privacy.NAME_COLUMNS.items():
        copy = read_table(spark, f"{scratch_dir}/out/tables", table).collect()
        assert Counter(r[column] for r in copy) == Counter([*new.values(), None])
    copy = {tuple(r)[:3] for r in read_table(spark, f"{scratch_dir}/out/tables", "device_storage").collect()}
    assert copy == {(1, "player_name", new["Ann"]), (1, "high_score:" + new["ann"], "12"), (1, "theme", "Ann"), (3, "player_name", None), (3, None, "x"),
                    (2, "offline_scores", json.dumps([{"player_name": new["Ann"]}] * 2)), (2, "offline_scores", None)}

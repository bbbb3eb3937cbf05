"""Jobs without reference SQL, checked against sequential brute-force models over the given tables."""

import duckdb
import pytest

from scoreboard.plans import gameplay, maintenance, players
from tests import models
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def rows(root, table, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT {columns} FROM '{root}/{table}.parquet'").fetchall()


def words(root):
    return {w for (w,) in rows(root, "word_list", "word")}


@pytest.mark.parametrize("scale", SCALES)
def test_running_scores(spark, scale):
    root = data_root(scale)
    expected = models.running_scores(rows(root, "plays", "game_id, seq, t_ms, kind, word"), words(root))
    got = {(r[0], r[1]): tuple(r) for r in gameplay.running_scores(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_summarize_games_and_board(spark, scale):
    root = data_root(scale)
    expected = models.game_summaries(rows(root, "plays", "game_id, seq, t_ms, kind, word"), words(root))
    got = {r[0]: tuple(r) for r in gameplay.summarize_games(spark, root).collect()}
    assert got == expected
    board = [tuple(r) for r in gameplay.plays_to_board(spark, root).collect()]
    ranked = sorted(expected.values(), key=lambda g: (-g[1], g[0]))[:20]
    assert board == [(i + 1, g[0], g[1], g[2], g[3]) for i, g in enumerate(ranked)]


@pytest.mark.parametrize("scale", SCALES)
def test_chain_statistics(spark, scale):
    root = data_root(scale)
    expected = models.chain_statistics(rows(root, "plays", "game_id, seq, t_ms, kind, word"), words(root))
    got = {r[0]: tuple(r) for r in gameplay.chain_statistics(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_score_tap_words(spark, scale):
    root = data_root(scale)
    expected = models.tap_words(rows(root, "taps", "game_id, seq, kind, tile_id, letter"), words(root))
    got = {(r[0], r[1]): tuple(r) for r in gameplay.score_tap_words(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_run_daily_attempts(spark, scale):
    root = data_root(scale)
    expected = models.daily_attempts(
        rows(root, "attempt_events", "id, player_name, ts, kind, attempt_date, score"),
        rows(root, "attempts", "id, player_name, attempt_date, daily_seed, completed"),
        [r[:2] for r in rows(root, "scores", "attempt_date, score, game_mode")
         if r[2] == "daily_challenge" and r[1] is not None],
        "demo_salt")
    got = {r[0]: tuple(r) for r in maintenance.run_daily_attempts(spark, root).collect()}
    assert got == expected


def _number_text(x):
    if x is None:
        return "unknown"
    return str(int(x)) if float(x).is_integer() else repr(float(x))


@pytest.mark.parametrize("scale", SCALES)
def test_player_identity(spark, scale):
    root = data_root(scale)
    derived = {}
    for d, ua, lang, screen, tz, canvas, cores, mem in rows(
            root, "devices", "device_id, user_agent, language, screen, tz_offset_min, canvas_data, "
                             "hardware_concurrency, device_memory_gb"):
        fp = "|".join([ua or "", lang or "", screen or "", "" if tz is None else str(tz), canvas or "",
                       "unknown" if cores is None else str(cores), _number_text(mem)])
        derived[d] = (d, fp, models.client_hash_id(fp))
    assert {r[0]: tuple(r) for r in players.derive_player_ids(spark, root).collect()} == derived

    saved = {(d, k): v for d, k, v in rows(root, "device_storage", "device_id, storage_key, storage_value")}
    expected = {}
    for d in derived:
        name, pid = saved.get((d, "player_name")), saved.get((d, "player_id"))
        if name is not None and name.strip() and name.strip().lower() != "anonymous":
            expected[d] = (d, name, "name")
        elif pid:
            expected[d] = (d, pid, "stored_id")
        else:
            expected[d] = (d, derived[d][2], "derived_id")
    assert {r[0]: tuple(r) for r in players.resolve_players(spark, root).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_answer_board_requests_agrees_with_each_lookup(spark, scale):
    from scoreboard.plans import lookups

    root = data_root(scale)
    answers = {r.request_id: r for r in lookups.answer_board_requests(spark, root).collect()}
    assert len(answers) == len(rows(root, "board_requests", "request_id"))
    for r in lookups.has_started_attempt(spark, root).collect():
        assert answers[r.request_id].answer_flag == r.has_attempted
    for r in lookups.name_taken(spark, root).collect():
        assert answers[r.request_id].answer_flag == r.taken
    for r in lookups.rank_for_score(spark, root).collect():
        assert answers[r.request_id].answer_rank == r.rank
    standing = {r.request_id: r for r in lookups.player_standing(spark, root).collect()}
    for rid, r in standing.items():
        assert (answers[rid].answer_rank, answers[rid].participants) == (r.rank, r.participants)
    kinds = {"has_played_today", "has_attempted", "name_check", "rank_for_score", "todays_standing"}
    for a in answers.values():
        if a.kind not in kinds:
            assert (a.answer_flag, a.answer_rank, a.participants) == (None, None, None)


def _offline_int(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -2 ** 31 <= value < 2 ** 31 else None
    if isinstance(value, str):
        import re
        return int(value) if re.fullmatch(r"[+-]?[0-9]+", value) and -2 ** 31 <= int(value) < 2 ** 31 else None
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_offline_entries_field_by_field(spark, scale, scratch_dir):
    import datetime as dt
    import json

    root = data_root(scale)
    expected = {}
    stored = {}
    for device, key, value, captured in rows(root, "device_storage", "device_id, storage_key, storage_value, captured_at"):
        if key == "offline_scores":
            stored[device] = (value, captured)
    for device, (value, captured) in stored.items():
        try:
            items = json.loads(value) if value and value.strip() else None
        except ValueError:
            items = None
        if not isinstance(items, list):
            continue
        for pos, e in enumerate(items):
            if not isinstance(e, dict):
                continue

            def text(k):
                v = e.get(k)
                return None if v is None else (v if isinstance(v, str) else json.dumps(v))

            created = None
            if isinstance(e.get("created_at"), str):
                try:
                    created = dt.datetime.fromisoformat(e["created_at"].replace("Z", "+00:00"))
                    created = created.astimezone(dt.timezone.utc).replace(tzinfo=None) if created.tzinfo else created
                except ValueError:
                    created = None
            expected[(device, pos)] = (
                device, pos, text("id"), text("player_name"), _offline_int(e.get("score")),
                _offline_int(e.get("words_used")), text("top_word"), _offline_int(e.get("top_word_score")),
                text("game_mode"), _offline_int(e.get("game_duration_seconds")),
                _offline_int(e.get("max_chain_multiplier")), created,
                captured.astimezone(dt.timezone.utc).replace(tzinfo=None))
    got = {(r[0], r[1]): tuple(r) for r in maintenance.ingest_offline_scores(spark, root, out=scratch_dir).collect()}
    assert got.keys() == expected.keys()
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert not mismatched, [(expected[k], got[k]) for k in mismatched[:3]]

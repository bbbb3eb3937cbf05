"""Small sequential models of the game's rules, used as brute-force references.

They process one event at a time, the way the browser and the database
functions do, and are only meant for test-sized inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib

LETTER_POINTS = {c: v for v, letters in [(1, "AEILNORSTU"), (2, "DG"), (3, "BCMP"), (4, "FHVWY"), (5, "K"),
                                         (8, "JX"), (10, "QZ")] for c in letters}


def points(word: str) -> int:
    return sum(LETTER_POINTS.get(c, 0) for c in word.upper())


def client_hash_id(text: str) -> str:
    """``player_`` + abs(32-bit h = 31*h + unit over UTF-16 units) in base 36."""
    h = 0
    raw = text.encode("utf-16-be")
    for i in range(0, len(raw), 2):
        h = (h * 31 + int.from_bytes(raw[i:i + 2], "big")) & 0xFFFFFFFF
    if h >= 2 ** 31:
        h -= 2 ** 32
    h = abs(h)
    digits, out = "0123456789abcdefghijklmnopqrstuvwxyz", ""
    while True:
        out = digits[h % 36] + out
        h //= 36
        if h == 0:
            return "player_" + out


def seed(day: dt.date, salt: str) -> str:
    return hashlib.md5((day.isoformat() + salt).encode()).hexdigest()[:10]


def _by_game(rows, key_len=2):
    distinct = {tuple(r[:key_len]): r for r in rows}
    games: dict = {}
    for r in distinct.values():
        games.setdefault(r[0], []).append(r)
    return games


def running_scores(plays, words, gap_ms=3000, miss_limit=5):
    """{(game_id, seq): (game_id, seq, valid, multiplier, points, running_score, running_words)}."""
    out = {}
    for g, events in _by_game(plays).items():
        events.sort(key=lambda e: (e[2], e[1]))
        last_t, misses, level, score, n = None, 0, 0, 0, 0
        for _, s, t, kind, word in events:
            valid = mult = pts = None
            if kind == "miss":
                misses += 1
            elif kind == "word":
                valid = word is not None and word.upper() in words
                if valid:
                    level = level + 1 if last_t is not None and t - last_t <= gap_ms and misses < miss_limit else 1
                    last_t, misses = t, 0
                    mult, pts = level, level * points(word)
                    score, n = score + pts, n + 1
            out[(g, s)] = (g, s, valid, mult, pts, score, n)
    return out


def game_summaries(plays, words):
    """{game_id: (game_id, score, words_used, highest_chain, top_word, top_word_score, duration_s, share)}."""
    scored = running_scores(plays, words)
    distinct = {tuple(r[:2]): r for r in plays}
    res = {}
    for g, events in _by_game(plays).items():
        events.sort(key=lambda e: (e[2], e[1]))
        score = n = max_mult = 0
        top = None
        for e in events:
            _, s, valid, mult, pts, _, _ = scored[(g, e[1])]
            if valid:
                score, n, max_mult = score + pts, n + 1, max(max_mult, mult)
                if top is None or pts > top[1]:
                    top = (distinct[(g, e[1])][4].upper(), pts)
        chain = max_mult + 1 if n else 1
        duration = (max(e[2] for e in events) - min(e[2] for e in events)) / 1000
        res[g] = (g, score, n, chain, top[0] if top else None, top[1] if top else None, duration,
                  f"Score: {score} pts\nChain Max: x{chain}\nWords Used: {n}")
    return res


def tap_words(taps, words):
    """{(game_id, hold_seq): (game_id, hold_seq, word_no, word, valid, points)}."""
    out = {}
    for g, events in _by_game(taps).items():
        events.sort(key=lambda e: e[1])
        cur, tiles, n = "", set(), 0
        for _, s, kind, tile, letter in events:
            if kind == "tap" and tile is not None and letter is not None:
                if tile not in tiles:
                    tiles.add(tile)
                    cur += letter
            elif kind == "hold":
                if cur:
                    n += 1
                    out[(g, s)] = (g, s, n, cur, cur.upper() in words, points(cur))
                cur, tiles = "", set()
    return out


def daily_attempts(events, attempts, board_scores, salt):
    """Sequential replay of start/complete calls.

    events: (id, player_name, ts, kind, attempt_date, score); attempts: (id, player_name, attempt_date,
    daily_seed, completed); board_scores: (attempt_date, score).  Returns {event_id: outcome row}.
    """
    calls = {e[0]: e for e in events if e[3] in ("start", "complete")}
    att, opened = {}, {}
    for aid, name, day, sd, done in sorted(attempts, key=lambda a: a[0]):
        call = calls.get(aid)
        called_on = call and (call[4] or call[2].astimezone(dt.timezone.utc).date())
        if call and call[3] == "start" and (call[1], called_on, seed(called_on, salt)) == (name, day, sd):
            opened[aid] = bool(done)  # exists only after its start
        else:
            att.setdefault((name, day, sd), [aid, bool(done)])
    board: dict = {}
    for day, s in board_scores:
        board.setdefault(day, []).append(s)
    out = {}
    for eid, name, ts, kind, day, score in sorted(calls.values(), key=lambda c: (c[2], c[0])):
        day = day or ts.astimezone(dt.timezone.utc).date()
        sd = seed(day, salt)
        row = [eid, kind, name, day, sd, None, None, None, None]
        key = (name, day, sd)
        if name is None:
            row[5] = "invalid"
        elif kind == "start":
            if key in att:
                row[5], row[6] = "already_attempted", att[key][0]
            else:
                att[key] = [eid, opened.get(eid, False)]
                row[5], row[6] = "started", eid
        elif score is None:
            row[5] = "invalid"
        elif key not in att:
            row[5] = "no_attempt"
        elif att[key][1]:
            row[5], row[6] = "already_completed", att[key][0]
        else:
            att[key][1] = True
            today = board.setdefault(day, [])
            row[5], row[6], row[7] = "completed", att[key][0], 1 + sum(1 for x in today if x > score)
            today.append(score)
            row[8] = len(today)
        out[eid] = tuple(row)
    return out


def chain_statistics(plays, words, gap_ms=3000, miss_limit=5):
    """{game_id: (game_id, valid_words, chains, longest_chain, breaks_by_gap, breaks_by_misses)}."""
    out = {}
    for g, events in _by_game(plays).items():
        events.sort(key=lambda e: (e[2], e[1]))
        last_t, misses, level = None, 0, 0
        n = chains = longest = by_gap = by_misses = 0
        for _, _, t, kind, word in events:
            if kind == "miss":
                misses += 1
            elif kind == "word" and word is not None and word.upper() in words:
                if last_t is not None and t - last_t <= gap_ms and misses < miss_limit:
                    level += 1
                else:
                    if last_t is not None:
                        if misses >= miss_limit:
                            by_misses += 1
                        else:
                            by_gap += 1
                    level = 1
                    chains += 1
                last_t, misses = t, 0
                n += 1
                longest = max(longest, level)
        out[g] = (g, n, chains, longest, by_gap, by_misses)
    return out

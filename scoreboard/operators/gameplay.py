"""Game rules applied to whole event logs.

The game scores one word at a time in the browser.  Here a whole log is
scored at once, partitioned by ``game_id``: every rule is a window over one
game in (t_ms, seq) order, and all windows share the same partitioning and
ordering, so Spark sorts each game once and the steps stream through it.

Chain rule: a valid word extends the current chain when it comes at most
``gap_ms`` after the game's previous valid word and fewer than
``miss_limit`` misses fell in between; otherwise it starts a new chain.  The
n-th word of a chain scores n times its letter sum.  Invalid words change
nothing.  The highest chain a game reports is its largest multiplier plus one
(the game raises the level after scoring), or 1 without any valid word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreboard.functions.expressions import TILE_POOL, letter_map, word_points
from scoreboard.operators.sizing import broadcast_if_small

CHAIN_GAP_MS = 3000
MISS_LIMIT = 5


def game_events(events: DataFrame) -> DataFrame:
    """Distinct (game_id, seq) events, hash-partitioned by game.

    One shuffle by ``game_id`` serves both the de-duplication (its key
    contains ``game_id``) and every per-game window after it.
    """
    return events.repartition("game_id").dropDuplicates(["game_id", "seq"])


def dictionary(word_list: DataFrame) -> DataFrame:
    """Distinct accepted words, size-checked for broadcasting."""
    return broadcast_if_small(word_list.select(F.col("word").alias("_dict_word")).distinct())


def with_validity(plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """Distinct play events with ``valid``: null for misses, else whether the upper-cased word is accepted."""
    return judged_events(game_events(plays), word_list)


def judged_events(events: DataFrame, word_list: DataFrame) -> DataFrame:
    """``with_validity`` for events as they come, copies included."""
    words = dictionary(word_list).withColumn("_known", F.lit(True))
    joined = events.join(words, F.upper(events["word"]) == words["_dict_word"], "left")
    valid = F.when(F.col("kind") == "miss", F.lit(None).cast("boolean")) \
        .when(F.col("kind") == "word", F.coalesce(F.col("_known"), F.lit(False)))
    return joined.select("game_id", "seq", "t_ms", "kind", "word", valid.alias("valid"))


def score_events(events: DataFrame, gap_ms: int = CHAIN_GAP_MS, miss_limit: int = MISS_LIMIT) -> DataFrame:
    """Chain multiplier, points and running totals for every event of ``with_validity`` output."""
    game = Window.partitionBy("game_id").orderBy("t_ms", "seq")
    upto = game.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = game.rowsBetween(Window.unboundedPreceding, -1)
    is_valid = F.coalesce(F.col("valid"), F.lit(False))

    step1 = events.select(
        "*",
        F.sum(F.when(F.col("kind") == "miss", 1).otherwise(0)).over(upto).alias("_misses"),
        F.sum(F.when(is_valid, 1).otherwise(0)).over(upto).alias("_vn"),
    )
    step2 = step1.select(
        "*",
        F.last(F.when(is_valid, F.col("t_ms")), ignorenulls=True).over(before).alias("_prev_t"),
        F.last(F.when(is_valid, F.col("_misses")), ignorenulls=True).over(before).alias("_prev_misses"),
    )
    starts = is_valid & (F.col("_prev_t").isNull()
                         | ((F.col("t_ms") - F.col("_prev_t")) > gap_ms)
                         | ((F.col("_misses") - F.col("_prev_misses")) >= miss_limit))
    step3 = step2.select("*", F.max(F.when(starts, F.col("_vn"))).over(upto).alias("_chain_start"))
    multiplier = F.when(is_valid, (F.col("_vn") - F.col("_chain_start") + F.lit(1)).cast("int"))
    base = word_points("word")
    points = F.when(is_valid, (multiplier * base).cast("int"))
    broke = is_valid & F.col("_prev_t").isNotNull() & starts
    chain_break = F.when(broke & ((F.col("_misses") - F.col("_prev_misses")) >= miss_limit), F.lit("misses")) \
        .when(broke, F.lit("gap"))
    step4 = step3.select("game_id", "seq", "t_ms", "kind", "word", "valid",
                         multiplier.alias("multiplier"), points.alias("points"), base.alias("base_points"),
                         chain_break.alias("chain_break"))
    return step4.select(
        "*",
        F.sum(F.coalesce(F.col("points"), F.lit(0))).over(upto).cast("long").alias("running_score"),
        F.sum(F.when(is_valid, 1).otherwise(0)).over(upto).cast("long").alias("running_words"),
    )


def running_scores(plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """Every distinct word or miss event with validity, multiplier, points and running totals."""
    scored = score_events(with_validity(plays, word_list))
    return scored.select("game_id", "seq", "valid", "multiplier", "points", "running_score", "running_words")


def summarize_scored(scored: DataFrame) -> DataFrame:
    """One submission per game from scored events (see ``score_events``)."""
    valid = F.coalesce(F.col("valid"), F.lit(False))
    top = F.min(F.when(valid, F.struct((-F.col("points").cast("long")).alias("p"), F.col("t_ms"), F.col("seq"),
                                       F.upper("word").alias("w"), F.col("points").alias("pts"))))
    games = scored.groupBy("game_id").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0))).cast("long").alias("score"),
        F.count_if(valid).cast("long").alias("words_used"),
        F.max("multiplier").alias("_max_mult"),
        top.alias("_top"),
        F.min("t_ms").alias("_first"), F.max("t_ms").alias("_last"))
    highest = F.coalesce(F.col("_max_mult") + F.lit(1), F.lit(1)).cast("int")
    share = F.format_string("Score: %d pts\nChain Max: x%d\nWords Used: %d", F.col("score"), highest, F.col("words_used"))
    return games.select(
        "game_id", "score", "words_used", highest.alias("highest_chain"),
        F.col("_top.w").alias("top_word"), F.col("_top.pts").cast("int").alias("top_word_score"),
        ((F.col("_last") - F.col("_first")) / F.lit(1000.0)).alias("duration_seconds"),
        share.alias("share_text"))


def summarize_games(plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """The score submission each game's log would send."""
    return summarize_scored(score_events(with_validity(plays, word_list)))


def plays_to_board(plays: DataFrame, word_list: DataFrame, k: int = 20) -> DataFrame:
    """Score every game in the log and rank the games by final score (top ``k``)."""
    games = summarize_games(plays, word_list)
    order = [F.col("score").desc(), F.col("game_id").asc()]
    top = games.orderBy(*order).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "game_id", "score", F.col("words_used").alias("words"), "highest_chain") \
        .orderBy("position")


def chain_statistics(plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """Per game: valid words, chains formed, the longest chain, and why chains broke.

    A chain breaks when a valid word comes after the gap limit ("gap") or
    after the miss limit was reached ("misses", checked first); a game's first
    chain is not a break.
    """
    scored = score_events(with_validity(plays, word_list))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    return scored.groupBy("game_id").agg(
        F.count_if(valid).cast("long").alias("valid_words"),
        F.count_if(F.col("multiplier") == 1).cast("long").alias("chains"),
        F.coalesce(F.max("multiplier"), F.lit(0)).cast("int").alias("longest_chain"),
        F.count_if(F.col("chain_break") == "gap").cast("long").alias("breaks_by_gap"),
        F.count_if(F.col("chain_break") == "misses").cast("long").alias("breaks_by_misses"))


def tap_words(taps: DataFrame) -> DataFrame:
    """Words the tap log submits: (game_id, hold_seq, word_no, word).

    A tap appends its letter unless its tile is already in the current word;
    a hold submits the word and clears it.  Each event's word slot is the
    number of holds before it, so the letters of a slot are its first tap per
    tile, in seq order.  Empty words and taps after the last hold yield
    nothing.
    """
    events = game_events(taps)
    game = Window.partitionBy("game_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    is_hold = F.col("kind") == "hold"
    slotted = events.withColumn("_slot", F.coalesce(F.sum(F.when(is_hold, 1).otherwise(0)).over(game), F.lit(0)))
    holds = slotted.filter(is_hold).select("game_id", "_slot", F.col("seq").alias("hold_seq"))
    taps_ok = slotted.filter((F.col("kind") == "tap") & F.col("tile_id").isNotNull() & F.col("letter").isNotNull())
    first_per_tile = taps_ok.groupBy("game_id", "_slot", "tile_id") \
        .agg(F.min(F.struct("seq", "letter")).alias("_first"))
    letters = first_per_tile.join(holds.select("game_id", "_slot"), ["game_id", "_slot"], "left_semi") \
        .groupBy("game_id", "_slot") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("_first")), lambda x: x["letter"]), "")
             .alias("word"))
    submitted = holds.join(letters, ["game_id", "_slot"], "inner").filter(F.col("word") != "")
    numbering = Window.partitionBy("game_id").orderBy("hold_seq")
    return submitted.select("game_id", "hold_seq", F.row_number().over(numbering).cast("int").alias("word_no"), "word")


def score_tap_words(taps: DataFrame, word_list: DataFrame) -> DataFrame:
    """Submitted words from the tap log, checked against the word list, with base points."""
    words = tap_words(taps)
    known = dictionary(word_list).withColumn("_known", F.lit(True))
    joined = words.join(known, F.upper(words["word"]) == known["_dict_word"], "left")
    return joined.select("game_id", "hold_seq", "word_no", "word",
                         F.coalesce(F.col("_known"), F.lit(False)).alias("valid"),
                         word_points("word").cast("int").alias("points"))


def verify_scores(submissions: DataFrame, games: DataFrame, plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """Each submitted score beside what the log of its game earned, and whether they match."""
    sent = submissions.dropDuplicates(["submission_id"]).select("submission_id", F.col("score").alias("sent_score"),
                                                                F.col("wordsUsed").alias("sent_words"))
    named = games.dropDuplicates(["submission_id"]).filter("game_id is not null").select("submission_id", "game_id")
    logs = summarize_games(plays, word_list).select("game_id", F.col("score").alias("log_score"), F.col("words_used").alias("log_words"))
    verdict = F.when(F.col("log_score").isNull(), "no_log").when(F.col("sent_score").isNull(), "incomplete") \
        .when(F.col("sent_score") == F.col("log_score"), "match").when(F.col("sent_score") > F.col("log_score"), "higher").otherwise("lower")
    return sent.join(named, "submission_id").join(logs, "game_id", "left").select(
        "submission_id", "game_id", "sent_score", "sent_words", "log_score", "log_words", verdict.alias("verdict"))


def review_word_list(plays: DataFrame, word_list: DataFrame) -> DataFrame:
    """How often each word was played, in any case, and whether the word list has it; listed words nobody played too."""
    events = plays.filter((F.col("kind") == "word") & F.col("word").isNotNull()).dropDuplicates(["game_id", "seq"])
    # A row per word and game first, so that a word everybody plays is added up inside the tasks.
    played = events.groupBy(F.upper("word").alias("word"), "game_id").agg(F.count(F.lit(1)).alias("times")) \
        .groupBy("word").agg(F.sum("times").alias("times_played"), F.count(F.lit(1)).alias("games"))
    listed = word_list.select("word").distinct().withColumn("listed", F.lit(True))
    return played.join(listed, "word", "full").select("word", F.coalesce("listed", F.lit(False)).alias("listed"),
                                                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("times_played", "games")])


def letter_balance(taps: DataFrame, word_list: DataFrame) -> DataFrame:
    """Per letter: its tiles in the pool, its uses in submitted and in accepted words, and its place in the word list.

    Words are counted before they are taken apart, so each distinct word is split once.
    """
    sent = tap_words(taps).select(F.upper("word").alias("word"), F.lit(1).alias("sent"), F.lit(0).alias("listed"))
    words = sent.unionByName(word_list.select("word", F.lit(0).alias("sent"), F.lit(1).alias("listed"))) \
        .groupBy("word").agg(F.sum("sent").alias("used"), F.max("listed").cast("long").alias("listed"))
    letters = words.select("used", (F.col("used") * F.col("listed")).alias("accepted"), "listed", F.explode(F.split("word", "")).alias("letter"))
    counts = letters.groupBy("letter").agg(*[F.sum(c).alias(c) for c in ("used", "accepted", "listed")])
    pool = taps.sparkSession.range(1).select(F.explode(letter_map(TILE_POOL)).alias("letter", "pool_tiles"))
    return pool.join(counts, "letter", "left").select("letter", "pool_tiles",
                                                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("used", "accepted", "listed")])


def _numbered_letters(word: Column) -> Column:
    """The letters of a word in order, each with its number among equal ones: EVE gives E1, E2, V1."""
    letters = F.array_sort(F.split(word, ""))
    return F.transform(letters, lambda c, i: F.concat(c, (i - F.array_position(letters, c) + F.lit(2)).cast("string")))


def missed_words(taps: DataFrame, word_list: DataFrame) -> DataFrame:
    """For each submitted word, the listed word of most points that its letters can spell.

    Each distinct set of letters is looked up once.  Listed words are found by their two rarest letters, so a set
    meets only words of which it holds those two, and at most 351 keys are looked up for it, however long it is.
    """
    sent = tap_words(taps).select("game_id", "hold_seq", F.upper("word").alias("word")).withColumn("tiles", _numbered_letters(F.col("word")))
    listed = word_list.filter("word != ''").select("word", _numbered_letters(F.col("word")).alias("needs"), word_points("word").cast("int").alias("points")) \
        .distinct()
    # Letters worth most are the rarest; a word of one letter only has a single key letter.
    by_value = F.array_sort(F.transform(F.array_distinct(F.split("word", "")), lambda c: F.struct((-word_points(c)).alias("value"), c.alias("letter"))))
    rarest = F.array_sort(F.transform(F.slice(by_value, 1, 2), lambda s: s["letter"]))
    listed = listed.withColumn("key", F.array_join(rarest, ""))

    sets = sent.select("tiles").distinct()
    letters = F.array_distinct(F.transform("tiles", lambda t: F.substring(t, 1, 1)))
    pairs = F.flatten(F.transform(letters, lambda a: F.transform(
        F.filter(letters, lambda b: b >= a), lambda b: F.when(a == b, a).otherwise(F.concat(a, b)))))
    best = sets.withColumn("key", F.explode(pairs)).join(listed, "key") \
        .filter(F.size(F.array_except("needs", "tiles")) == 0) \
        .groupBy("tiles").agg(F.min(F.struct((-F.col("points")).alias("value"), "word")).alias("best"))
    return sent.join(best, "tiles", "left").select(
        "game_id", "hold_seq", "word", F.col("best.word").alias("best_word"), (-F.col("best.value")).alias("best_points"))

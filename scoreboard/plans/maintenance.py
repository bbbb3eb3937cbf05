"""Runnable jobs that write tables: ingest, offline lists, migration, retention and the daily challenge.

Each job takes an optional ``out`` folder; without one it writes under a new
run folder of the session's output root.  Rerunning a job into the same
folder is safe: appends skip keys already stored, snapshots are rewritten
whole with the same content.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators import attempts as attempt_ops
from scoreboard.operators import ingest, maintenance, privacy
from scoreboard.operators.ranking import rank_rows
from scoreboard.plans.common import BOARD_DAY, SEED_SALT, load
from scoreboard.session import fresh_output_dir
from scoreboard.sources.store import (
    append_rejects, append_scores, has_table, new_rows, partitioned_write, read_scores_store, subfolders,
)
from scoreboard.sources.tables import read_path, table_path

INGEST_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM submissions),
n AS (
  SELECT submission_id AS id, playerName AS player_name, score, wordsUsed AS words_used, gameMode AS game_mode,
         CASE WHEN gameMode = 'daily_challenge' THEN NULL
              ELSE CAST(coalesce(floor(gameDurationSeconds + 0.5), 0) AS INTEGER) END AS game_duration_seconds,
         CASE WHEN gameMode = 'daily_challenge'
              THEN CAST(CASE WHEN maxChainMultiplier IS NULL OR maxChainMultiplier = 0 THEN 1 ELSE maxChainMultiplier END AS INTEGER)
              ELSE CAST(coalesce(floor(maxChainMultiplier + 0.5), 0) AS INTEGER) END AS max_chain_multiplier,
         coalesce(topWord, '') AS top_word, coalesce(topWordScore, 0) AS top_word_score,
         CAST(received_at AS DATE) AS attempt_date, coalesce(dailySeed, '') AS daily_seed,
         received_at AS created_at, received_at AS updated_at,
         (gameMode = 'daily_challenge' AND maxChainMultiplier IS NOT NULL AND maxChainMultiplier <> 0
          AND maxChainMultiplier <> floor(maxChainMultiplier)) AS fractional
  FROM s)
SELECT id, player_name, score, words_used, game_mode, game_duration_seconds, max_chain_multiplier, top_word,
       top_word_score, attempt_date, daily_seed, created_at, updated_at
FROM n
WHERE player_name IS NOT NULL AND score IS NOT NULL AND words_used IS NOT NULL
  AND game_mode IN ('daily_challenge', 'free_play') AND length(player_name) <= 50 AND length(top_word) <= 20
  AND length(daily_seed) <= 10 AND NOT fractional
"""

MIGRATE_LEGACY_SCORES_SQL = """
SELECT DISTINCT legacy_id,
       CASE WHEN game_mode IS NULL THEN 'free_play'
            WHEN game_mode IN ('daily', 'daily_challenge') THEN 'daily_challenge'
            WHEN game_mode IN ('taptile', 'free_play') THEN 'free_play' END AS target,
       player_name, score, words_used, game_duration_seconds, max_chain_multiplier,
       CAST(created_at AS DATE) AS attempt_date, created_at
FROM legacy_scores
"""

IMPORT_LEGACY_SCORES_SQL = """
WITH l AS (SELECT DISTINCT legacy_id, player_name, created_at, CAST(created_at AS DATE) AS attempt_date,
                  CASE WHEN game_mode IN ('daily', 'daily_challenge') THEN 'daily_challenge'
                       WHEN game_mode IS NULL OR game_mode IN ('taptile', 'free_play') THEN 'free_play' END AS game_mode
           FROM legacy_scores),
n AS (SELECT *, row_number() OVER (PARTITION BY player_name, attempt_date, game_mode ORDER BY created_at, legacy_id) AS k FROM l)
SELECT legacy_id, player_name, game_mode, attempt_date,
       CASE WHEN game_mode IS NULL THEN 'unrouted'
            WHEN game_mode = 'daily_challenge' AND (k > 1 OR EXISTS (
                SELECT 1 FROM scores s WHERE s.game_mode = 'daily_challenge' AND s.player_name = n.player_name
                AND s.attempt_date = n.attempt_date)) THEN 'conflict'
            ELSE 'inserted' END AS outcome
FROM n
"""

EXPIRE_DAILY_DATA_SQL = """
SELECT b.n AS removed_board, a.n AS removed_attempts, b.n + a.n AS removed_total
FROM (SELECT count(*) AS n FROM scores WHERE game_mode = 'daily_challenge' AND attempt_date < DATE '2025-10-31') b,
     (SELECT count(*) AS n FROM attempts WHERE attempt_date < DATE '2025-10-31') a
"""

RETENTION_PREVIEW_SQL = """
WITH b AS (SELECT attempt_date, count(*) AS n FROM scores
           WHERE game_mode = 'daily_challenge' AND attempt_date < DATE '2025-10-31' GROUP BY 1),
a AS (SELECT attempt_date, count(*) AS n FROM attempts WHERE attempt_date < DATE '2025-10-31' GROUP BY 1)
SELECT coalesce(b.attempt_date, a.attempt_date) AS attempt_date, coalesce(b.n, 0) AS board_rows,
       coalesce(a.n, 0) AS attempt_rows
FROM b FULL OUTER JOIN a ON b.attempt_date = a.attempt_date
"""

SUBMIT_DAILY_SCORES_SQL = """
WITH s AS (SELECT DISTINCT submission_id, playerName AS player_name, score, wordsUsed AS w, received_at,
                  CAST(received_at AS DATE) AS d
           FROM submissions WHERE gameMode = 'daily_challenge' AND playerName IS NOT NULL AND score IS NOT NULL),
b AS (SELECT player_name, attempt_date AS d, score, words_used AS w FROM scores
      WHERE game_mode = 'daily_challenge' AND score IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY player_name, d ORDER BY received_at, submission_id) AS rn FROM s),
a AS (SELECT f.* FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM b WHERE b.player_name = f.player_name AND b.d = f.d))
SELECT s.submission_id, s.player_name, s.d AS attempt_date,
       CASE WHEN a.submission_id IS NOT NULL THEN 'accepted' ELSE 'already_submitted' END AS outcome,
       CASE WHEN a.submission_id IS NOT NULL THEN CAST(epoch(CAST(s.d AS TIMESTAMP)) AS BIGINT) END AS daily_seed,
       CASE WHEN a.submission_id IS NOT NULL THEN 1
            + (SELECT count(*) FROM b WHERE b.d = a.d AND (b.score > a.score OR (b.score = a.score
               AND (a.w IS NULL OR (b.w IS NOT NULL AND b.w <= a.w)))))
            + (SELECT count(*) FROM a a2 WHERE a2.d = a.d AND (a2.received_at, a2.submission_id) < (a.received_at, a.submission_id)
               AND (a2.score > a.score OR (a2.score = a.score AND (a.w IS NULL OR (a2.w IS NOT NULL AND a2.w <= a.w)))))
       END AS position,
       CASE WHEN a.submission_id IS NOT NULL THEN (SELECT count(*) FROM b WHERE b.d = a.d)
            + (SELECT count(*) FROM a a2 WHERE a2.d = a.d AND (a2.received_at, a2.submission_id) <= (a.received_at, a.submission_id))
       END AS participants
FROM s LEFT JOIN a USING (submission_id)
"""

REPAIR_SCORES_SQL = """
WITH m AS (SELECT *, CASE WHEN game_mode IS NULL OR lower(trim(game_mode)) IN ('taptile', 'free_play') THEN 'free_play'
                          WHEN lower(trim(game_mode)) IN ('daily', 'daily_challenge') THEN 'daily_challenge' END AS mode FROM scores),
r AS (SELECT *, player_name IS NULL OR score IS NULL OR words_used IS NULL OR mode IS NULL OR length(player_name) > 50
             OR coalesce(length(top_word) > 20, false) AS broken FROM m),
d AS (SELECT *, NOT broken AND coalesce(created_at - lag(created_at) OVER (PARTITION BY broken, player_name, score, mode ORDER BY created_at, id)
             < INTERVAL 1 SECOND, false) AS doubled FROM r),
f AS (SELECT *, row_number() OVER (PARTITION BY broken, doubled, mode, player_name, attempt_date ORDER BY created_at, id) AS n FROM d)
SELECT id, mode AS game_mode, CASE WHEN broken THEN 'rejected' WHEN doubled THEN 'double_submit'
       WHEN mode = 'daily_challenge' AND attempt_date IS NOT NULL AND n > 1 THEN 'repeat_attempt' ELSE 'kept' END AS outcome FROM f
"""


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else fresh_output_dir(spark, job)


def ingest_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalize and validate raw payloads; quarantine rejects; append stored rows by mode and day.

    Writes ``<out>/scores`` (partitioned by game_mode, attempt_date) and
    ``<out>/quarantine``; returns the score store.
    """
    out = _out(spark, "ingest_submissions", out)
    stored, rejects = ingest.split_submissions(load(spark, root, "submissions"))
    append_scores(spark, stored, f"{out}/scores")
    quarantine = f"{out}/quarantine"
    append_rejects(spark, rejects, quarantine)
    return read_scores_store(spark, f"{out}/scores")


OFFLINE_ENTRY_COLUMNS = ["device_id", "pos", "entry_id", "player_name", "score", "words_used", "top_word",
                         "top_word_score", "game_mode", "game_duration_seconds", "max_chain_multiplier",
                         "created_at", "captured_at"]


def ingest_offline_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse saved offline lists into typed entries, quarantine unreadable lists, merge new entries.

    Entries of all captured lists go to ``<out>/offline_entries``, once each.  Those that keep the score table's
    rules also go to ``<out>/scores``, the others with their reasons to ``<out>/rejected_entries``.  What is stored
    already is skipped, so a rerun adds nothing.  Returns the entries of each device's latest list.
    """
    out = _out(spark, "ingest_offline_scores", out)
    entries, unreadable = ingest.parse_offline_lists(load(spark, root, "device_storage"))
    store = f"{out}/offline_entries"
    firsts = entries.select(*OFFLINE_ENTRY_COLUMNS, ingest.entry_key().alias("entry_key")).dropDuplicates(["entry_key"])
    old = spark.read.parquet(store) if has_table(spark, store) else None
    new_rows(firsts, old, ["entry_key"]).write.mode("append").parquet(store)
    accepted, rejected = ingest.split_offline_entries(spark.read.parquet(store))
    append_scores(spark, accepted, f"{out}/scores")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_entries")
    quarantine = f"{out}/quarantine"
    keyed = unreadable.withColumn("list_key", F.sha2(F.to_json(F.struct("device_id", "captured_at", "raw")), 256))
    old_q = spark.read.parquet(quarantine) if has_table(spark, quarantine) else None
    new_rows(keyed, old_q, ["list_key"]).write.mode("append").parquet(quarantine)
    return entries.filter("latest").select(*OFFLINE_ENTRY_COLUMNS)


def export_offline_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON array per player and day as a text line under ``<out>/lists``.

    The lists are built once into ``<out>/lists_table`` (with their keys); the
    text lines and the returned rows are read from that table.
    """
    out = _out(spark, "export_offline_lists", out)
    ingest.offline_lists(load(spark, root, "scores")).write.mode("overwrite").parquet(f"{out}/lists_table")
    lists = spark.read.parquet(f"{out}/lists_table")
    lists.select("payload").write.mode("overwrite").text(f"{out}/lists")
    return lists


def migrate_legacy_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route pre-split rows into the daily and free-play tables, keeping ids.

    Writes ``<out>/routed`` (one row per legacy id), ``<out>/daily_challenge``
    and ``<out>/free_play`` (current score columns), ``<out>/unrouted`` and
    ``<out>/counts``.  Every table is rewritten
    whole, so migrating twice gives the same tables.
    """
    out = _out(spark, "migrate_legacy_scores", out)
    maintenance.route_legacy(load(spark, root, "legacy_scores")).write.mode("overwrite").parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    tables = maintenance.widened(routed)
    for mode in ("daily_challenge", "free_play"):
        tables.filter(F.col("game_mode") == mode).write.mode("overwrite").parquet(f"{out}/{mode}")
    routed.filter(F.col("target").isNull()).write.mode("overwrite").parquet(f"{out}/unrouted")
    counts = None
    for name in ("daily_challenge", "free_play", "unrouted"):
        part = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return routed


def import_legacy_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the scores from before the mode split to the score store, one daily row per player and day.

    Inserted rows get new ids after the greatest one in use, and ``<out>/legacy_ids`` keeps the legacy id of each.
    A run first gives ids to rows that have none and then appends the rows not stored yet to ``<out>/scores``, so
    a rerun adds nothing and completes a run that broke off.
    """
    out = _out(spark, "import_legacy_scores", out)
    scores = load(spark, root, "scores")
    judged = maintenance.legacy_outcomes(load(spark, root, "legacy_scores"), scores)
    judged.write.mode("overwrite").parquet(f"{out}/outcomes")
    judged = spark.read.parquet(f"{out}/outcomes")
    kept = judged.filter("outcome = 'inserted'").drop("outcome")

    ids, known = f"{out}/legacy_ids", None
    last = scores.agg(F.max("id")).first()[0] or 0
    if has_table(spark, ids):
        known = spark.read.parquet(ids)
        last = max(last, known.agg(F.max("id")).first()[0] or 0)
    fresh = rank_rows(new_rows(kept.select("legacy_id"), known, ["legacy_id"]), [], [F.col("legacy_id")], name="position")
    fresh.select("legacy_id", (F.col("position") + F.lit(last)).cast("long").alias("id")).write.mode("append").parquet(ids)
    append_scores(spark, maintenance.legacy_score_rows(kept.join(spark.read.parquet(ids), "legacy_id")), f"{out}/scores")
    return judged.select("legacy_id", "player_name", "game_mode", "attempt_date", "outcome")


def expire_daily_data(spark: SparkSession, root: str, day: str = BOARD_DAY, keep: int = 30,
                      out: str | None = None) -> DataFrame:
    """Apply the retention rule and write new snapshots of the score and attempts tables.

    Snapshots go to ``<out>/<day>``.  When ``out`` holds one already, the rule applies to the latest of them, so
    a second run removes nothing and leaves that snapshot as it is.
    """
    out = _out(spark, "expire_daily_data", out)
    done = [d for d in subfolders(spark, out) if has_table(spark, f"{out}/{d}/attempts/_SUCCESS")]
    if not done:
        return expire_tables(spark, load(spark, root, "scores"), load(spark, root, "attempts"), day, keep, f"{out}/{day}")
    latest = f"{out}/{max(done)}"
    scores, attempts = read_scores_store(spark, f"{latest}/scores"), read_path(spark, f"{latest}/attempts", "attempts")
    if max(done) >= day:
        return maintenance.expire_daily(scores, attempts, day, keep)[2]
    return expire_tables(spark, scores, attempts, day, keep, f"{out}/{day}")


def retention_preview(spark: SparkSession, root: str, day: str = BOARD_DAY, keep: int = 30) -> DataFrame:
    """Per expiring day: daily-board and attempts rows the retention rule would remove (nothing is written)."""
    return maintenance.retention_preview(load(spark, root, "scores"), load(spark, root, "attempts"), day, keep)


def expire_tables(spark: SparkSession, scores: DataFrame, attempts: DataFrame, day: str, keep: int,
                  out: str) -> DataFrame:
    """Write ``<out>/scores`` and ``<out>/attempts`` without expired rows; return the removal counts."""
    kept_scores, kept_attempts, counts = maintenance.expire_daily(scores, attempts, day, keep)
    partitioned_write(kept_scores, ["attempt_date"]).mode("overwrite") \
        .option("partitionOverwriteMode", "static").parquet(f"{out}/scores")
    partitioned_write(kept_attempts, ["attempt_date"]).mode("overwrite") \
        .option("partitionOverwriteMode", "static").parquet(f"{out}/attempts")
    return counts


def submit_daily_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit each player's first daily score per UTC day; append accepted rows to ``<out>/scores``.

    The accept/reject decisions are written once to ``<out>/decisions`` and
    the board's (day, score, words) histogram to ``<out>/board_hist``; the
    appended rows and the returned outcomes are derived from those tables, so
    the score table is read once for decisions and once for the histogram.  Rows
    that earlier runs appended count as part of the board, so a rerun accepts nothing.
    """
    out = _out(spark, "submit_daily_scores", out)
    scores = load(spark, root, "scores")
    if has_table(spark, f"{out}/scores"):
        scores = scores.unionByName(read_scores_store(spark, f"{out}/scores"))
    judged = attempt_ops.daily_decisions(load(spark, root, "submissions"), scores)
    judged.write.mode("overwrite").parquet(f"{out}/decisions")
    judged = spark.read.parquet(f"{out}/decisions")
    attempt_ops.board_histogram(scores, ["score", "words_used"]).write.mode("overwrite").parquet(f"{out}/board_hist")
    append_scores(spark, attempt_ops.admitted_rows(judged), f"{out}/scores")
    return attempt_ops.place_decisions(judged, spark.read.parquet(f"{out}/board_hist"))


def run_daily_attempts(spark: SparkSession, root: str, salt: str = SEED_SALT, out: str | None = None) -> DataFrame:
    """Replay start and complete calls; write the outcomes, the updated attempts table and new board rows.

    Outcomes are computed once and written to ``<out>/outcomes``; the attempts
    snapshot, the board rows and the ranks are all derived from that table.
    """
    out = _out(spark, "run_daily_attempts", out)
    attempts = load(spark, root, "attempts")
    calls = attempt_ops.attempt_calls(load(spark, root, "attempt_events"), salt)
    attempt_ops.call_outcomes(calls, attempts).write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    attempt_ops.updated_attempts(outcomes, attempts).write.mode("overwrite").parquet(f"{out}/attempts")
    append_scores(spark, attempt_ops.completed_board_rows(outcomes), f"{out}/scores")
    attempt_ops.board_histogram(load(spark, root, "scores"), ["score"]) \
        .write.mode("overwrite").parquet(f"{out}/board_hist")
    return attempt_ops.ranked_outcomes(outcomes, spark.read.parquet(f"{out}/board_hist"))


def repair_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the score table by the board's own rules; return what became of each row.

    ``<out>/scores`` is the repaired table and ``<out>/quarantine`` holds all other rows with their outcome.  Repairing
    a repaired table keeps every row.
    """
    out = _out(spark, "repair_scores", out)
    maintenance.repair_outcomes(load(spark, root, "scores")).write.mode("overwrite").parquet(f"{out}/outcomes")
    judged = spark.read.parquet(f"{out}/outcomes")
    partitioned_write(judged.filter("outcome = 'kept'").drop("outcome"), ["game_mode", "attempt_date"]).mode("overwrite") \
        .option("partitionOverwriteMode", "static").parquet(f"{out}/scores")
    judged.filter("outcome != 'kept'").write.mode("overwrite").parquet(f"{out}/quarantine")
    return judged.select("id", "game_mode", "outcome")


def pseudonymize_players(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Copy every table that holds player names with pseudonyms in their place; return the names with their pseudonyms.

    The copies under ``<out>/tables`` can be given to analysts, who may run the other jobs on them.  ``<out>/names`` must be kept from
    them.  Runs with the same ``secret`` give a name the same pseudonym.  Without one a new secret is drawn and not kept, so that
    the pseudonyms only hold within the run.
    """
    out = _out(spark, "pseudonymize_players", out)
    secret = secret or secrets.token_hex(32)
    tables = {name: load(spark, root, name) for name in [*privacy.NAME_COLUMNS, "device_storage"]}
    for name, rows in tables.items():
        privacy.pseudonymized(name, rows, secret).write.mode("overwrite").parquet(table_path(f"{out}/tables", name))
    privacy.name_occurrences(tables, secret).write.mode("overwrite").parquet(f"{out}/names")
    return spark.read.parquet(f"{out}/names")

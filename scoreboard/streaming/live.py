"""Live forms of the jobs, with Structured Streaming.

Each job reads its table as a file stream (declared schema, checkpoint),
runs everything available, and returns the final result read back from its
output folder.  Run again with the same ``out`` folder, a job resumes from
its checkpoint and only processes new files.

How each job stays exact when rows arrive late, twice, or out of order:

``stream_ingest_submissions``
    Stateless per batch; appends skip ids already in the store, so a copy
    delivered days later is stored once.
``stream_daily_admission``
    A streaming ``min`` over (arrival time, id) per (player, day) held in the
    state store; each batch writes the keys it changed, and the board is the
    latest row per key, so an earlier submission arriving late replaces the
    one admitted before it.
``stream_hourly_activity``
    Streaming de-duplication by submission id, then a count per (hour,
    player) in the state store; late rows update their own hour.
``stream_top_players``
    Bests only grow, so the top k after a batch are among the previous top k
    and the batch's rows: each batch's snapshot is a function of the previous
    snapshot and the batch alone, and a replayed batch rewrites the same one.
``stream_chain_scores`` and ``stream_attempts``
    The outcome of an event depends on every earlier event of its game (or
    attempt key), including ones that arrive later.  A streaming aggregate
    keeps each key's distinct events in the state store.  A batch replays the
    keys it brings events for, with the operators of the batch job, so the
    final answer equals that job on the whole table whatever the arrival
    order, and a batch only touches the state of its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from scoreboard import schemas
from scoreboard.functions.expressions import DAILY_MODE, FREE_PLAY_MODE, daily_seed, hour_start, utc_date
from scoreboard.operators import attempts as attempt_ops
from scoreboard.operators import gameplay, ingest
from scoreboard.operators.ranking import first_rows
from scoreboard.sources.store import append_rejects, append_scores, path_exists, read_scores_store
from scoreboard.streaming.runner import BATCH_COL, latest_per_key, read_batches, run_to_end, write_batch

# ---------------------------------------------------------------------------
# Ingest


def stream_ingest_submissions(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Normalize, validate, quarantine and append payloads as they arrive; returns the score store."""
    store, quarantine = f"{out}/scores", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored, rejects = ingest.split_submissions(batch)
        append_scores(spark, stored, store)
        append_rejects(spark, rejects, quarantine)

    run_to_end(source, handle, f"{out}/_checkpoint")
    return read_scores_store(spark, store)


# ---------------------------------------------------------------------------
# First daily score per player and day

_ADMISSION = T.StructType([
    T.StructField("player_name", T.StringType()), T.StructField("attempt_date", T.DateType()),
    T.StructField("submission_id", T.LongType()), T.StructField("score", T.IntegerType()),
    T.StructField("words_used", T.IntegerType()), T.StructField("received_at", T.TimestampType()),
])


def stream_daily_admission(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Admit the earliest daily score per (player, UTC day), whatever the arrival order."""
    considered = source.filter((F.col("gameMode") == DAILY_MODE) & F.col("playerName").isNotNull()
                               & F.col("score").isNotNull())
    earliest = considered.groupBy(F.col("playerName").alias("player_name"),
                                  utc_date("received_at").alias("attempt_date")).agg(
        F.min(F.struct("received_at", "submission_id", "score", F.col("wordsUsed").alias("words_used")))
        .alias("_first"))
    board = f"{out}/daily_board"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("player_name", "attempt_date", "_first.submission_id", "_first.score",
                               "_first.words_used", "_first.received_at")
        write_batch(changed, board, batch_id)

    run_to_end(earliest, handle, f"{out}/_checkpoint", output_mode="update")
    return read_admissions(spark, board)


def read_admissions(spark: SparkSession, board: str) -> DataFrame:
    rows = read_batches(spark, board, _ADMISSION)
    if rows is None:
        return spark.createDataFrame([], _ADMISSION)
    return latest_per_key(rows, ["player_name", "attempt_date"],
                          ["submission_id", "score", "words_used", "received_at"])


# ---------------------------------------------------------------------------
# Hourly activity

_HOURLY = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("player_name", T.StringType()),
    T.StructField("submissions", T.LongType()),
])


def stream_hourly_activity(spark: SparkSession, source: DataFrame, out: str) -> DataFrame:
    """Distinct submissions and players per UTC hour; late rows count in their own hour."""
    counted = source.dropDuplicates(["submission_id"]) \
        .groupBy(hour_start("received_at").alias("hour_start"), F.col("playerName").alias("player_name")) \
        .agg(F.count(F.lit(1)).alias("submissions"))
    folder = f"{out}/hour_player_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)

    run_to_end(counted, handle, f"{out}/_checkpoint", output_mode="update")
    return read_hourly(spark, folder)


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_batches(spark, folder, _HOURLY)
    if rows is None:
        return spark.createDataFrame([], "hour_start timestamp, submissions bigint, players bigint")
    current = latest_per_key(rows, ["hour_start", "player_name"], ["submissions"])
    return current.groupBy("hour_start").agg(F.sum("submissions").cast("long").alias("submissions"),
                                             F.count("player_name").cast("long").alias("players"))


# ---------------------------------------------------------------------------
# Top players board

_BOARD = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("player_name", T.StringType()),
    T.StructField("best_score", T.IntegerType()), T.StructField("achieved_at", T.TimestampType()),
])


def top_k_bests(candidates: DataFrame, k: int) -> DataFrame:
    """Top ``k`` players by best score (earliest time reached breaks ties, then name)."""
    best = first_rows(candidates, ["player_name"],
                      F.struct((-F.col("best_score").cast("long")).alias("s"), F.col("achieved_at").alias("t")),
                      ["best_score", "achieved_at"])
    order = [F.col("best_score").desc(), F.col("achieved_at").asc(), F.col("player_name").asc()]
    top = best.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "player_name", "best_score", "achieved_at")


def stored_board(scores: DataFrame, k: int) -> DataFrame:
    rows = scores.filter((F.col("game_mode") == FREE_PLAY_MODE) & F.col("player_name").isNotNull()
                         & F.col("score").isNotNull())
    return top_k_bests(rows.select("player_name", F.col("score").alias("best_score"),
                                   F.col("created_at").alias("achieved_at")), k)


def stream_top_players(spark: SparkSession, source: DataFrame, scores: DataFrame, out: str, k: int = 20
                       ) -> DataFrame:
    """Keep the free-play top-``k`` board current; one snapshot per batch, named by batch id."""
    snapshots = f"{out}/board_snapshots"
    arriving = source.filter((F.col("gameMode") == FREE_PLAY_MODE) & F.col("playerName").isNotNull()
                             & F.col("score").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batch ids are consecutive, so the previous board is exactly batch_id - 1
        # (or the stored board before the first batch): no listing of old snapshots.
        previous_path = f"{snapshots}/{BATCH_COL}={batch_id - 1}"
        previous = spark.read.schema(_BOARD).parquet(previous_path) if path_exists(spark, previous_path) \
            else stored_board(scores, k)
        rows = batch.select(F.col("playerName").alias("player_name"), F.col("score").alias("best_score"),
                            F.col("received_at").alias("achieved_at"))
        merged = previous.select("player_name", "best_score", "achieved_at").unionByName(rows)
        write_batch(top_k_bests(merged, k), snapshots, batch_id)

    run_to_end(arriving, handle, f"{out}/_checkpoint")
    final = latest_snapshot(spark, snapshots)
    return final if final is not None else stored_board(scores, k)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest board snapshot."""
    rows = read_batches(spark, folder, _BOARD)
    if rows is None:
        return None
    newest = rows.agg(F.max(BATCH_COL).alias("m")).first()["m"]
    if newest is None:
        return None
    return rows.filter(F.col(BATCH_COL) == newest).select(*[f.name for f in _BOARD.fields])


# ---------------------------------------------------------------------------
# Chain scores and attempts: per-key state replayed when a key receives events


def events_by_key(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A stream of all distinct events so far of each key that a batch brings events for, one row per event.

    The events are a streaming aggregate, so Spark merges, stores and emits them itself, without a call per key.
    """
    columns = [c for c in events.columns if c not in keys]
    return events.groupBy(*keys).agg(F.collect_set(F.struct(*columns)).alias("_events")).select(*keys, F.inline("_events"))


def rewritten(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` in place of an earlier batch's and read back, so that they are computed once."""
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


_CHAIN_OUT = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("valid", T.BooleanType()), T.StructField("multiplier", T.IntegerType()),
    T.StructField("points", T.IntegerType()), T.StructField("running_score", T.LongType()),
    T.StructField("running_words", T.LongType()),
])


def stream_chain_scores(spark: SparkSession, source: DataFrame, word_list: DataFrame, out: str) -> DataFrame:
    """Running chain scores per game, exact under late and repeated events.

    Validity is a stream-static join with the word list.  The state store
    holds the distinct events of each game, and a batch scores the games it
    touches, all at once, under the rules of ``gameplay.score_events``.
    """
    scored = f"{out}/scored_events"
    held = events_by_key(gameplay.judged_events(source, word_list), ["game_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = gameplay.score_events(gameplay.game_events(batch))
        write_batch(rows.select(*[f.name for f in _CHAIN_OUT.fields]), scored, batch_id)

    run_to_end(held, handle, f"{out}/_checkpoint", output_mode="update")
    rows = read_batches(spark, scored, _CHAIN_OUT)
    if rows is None:
        return spark.createDataFrame([], _CHAIN_OUT)
    return latest_per_key(rows, ["game_id", "seq"],
                          ["valid", "multiplier", "points", "running_score", "running_words"])


_OUTCOME = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("player_name", T.StringType()), T.StructField("attempt_date", T.DateType()),
    T.StructField("daily_seed", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("attempt_id", T.LongType()),
])


def stream_attempts(spark: SparkSession, source: DataFrame, attempts: DataFrame, out: str, salt: str
                    ) -> DataFrame:
    """Outcome of every start and complete call, exact under late and repeated calls.

    The state store holds the distinct calls of each player and day.  A batch
    replays the calls of the players and days it touches, all at once, under
    the rules of ``attempts.call_outcomes``.  It also writes
    ``<out>/attempt_changes``: the current rows of the attempts its keys touch
    (see ``current_attempts``).
    """
    outcomes_dir, changes = f"{out}/outcomes", f"{out}/attempt_changes"
    key = attempt_ops.ATTEMPT_KEY
    # A call without a player name belongs to no attempt, so it is a key of its own.
    nameless = F.when(F.col("player_name").isNull(), F.col("event_id"))
    held = events_by_key(attempt_ops.dated_calls(source).withColumn("_nameless", nameless),
                         ["player_name", "attempt_date", "_nameless"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        calls = rewritten(spark, batch.drop("_nameless"), f"{out}/touched_calls").dropDuplicates(["event_id"]) \
            .withColumn("daily_seed", daily_seed("attempt_date", salt))
        touched = rewritten(spark, attempts.join(calls.select(*key).distinct(), key, "left_semi"), f"{out}/touched_attempts")
        write_batch(attempt_ops.call_outcomes(calls, touched), outcomes_dir, batch_id)
        results = spark.read.parquet(f"{outcomes_dir}/{BATCH_COL}={batch_id}")
        write_batch(attempt_ops.updated_attempts(results, touched), changes, batch_id)

    run_to_end(held, handle, f"{out}/_checkpoint", output_mode="update")
    if not path_exists(spark, outcomes_dir):
        return spark.createDataFrame([], _OUTCOME)
    rows = spark.read.option("basePath", outcomes_dir).parquet(outcomes_dir) \
        .select(*[f.name for f in _OUTCOME.fields], F.col(BATCH_COL).cast("long"))
    return latest_per_key(rows, ["event_id"], [f.name for f in _OUTCOME.fields if f.name != "event_id"])


def current_attempts(spark: SparkSession, attempts: DataFrame, out: str) -> DataFrame:
    """The attempts table as the stream has left it.

    Each batch writes all attempts of the keys (player, day, seed) it touches, so a key's rows from its latest batch replace
    everything known of it before.  An attempt that a late, earlier start made invalid goes that way.
    """
    columns, key = [f.name for f in schemas.ATTEMPTS.fields], attempt_ops.ATTEMPT_KEY
    rows = read_batches(spark, f"{out}/attempt_changes", schemas.ATTEMPTS)
    if rows is None:
        return attempts.select(*columns)
    latest = rows.groupBy(*key).agg(F.max(BATCH_COL).alias(BATCH_COL))
    untouched = attempts.join(latest, key, "left_anti")
    return untouched.select(*columns).unionByName(rows.join(latest, [*key, BATCH_COL], "left_semi").select(*columns))

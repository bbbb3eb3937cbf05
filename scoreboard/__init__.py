"""Spark-native leaderboard and game-event analytics.

The package turns the raw tables of a falling-letter word game (score rows,
daily-challenge attempts, play and tap logs, browser storage, lookup logs)
into leaderboards, rank lookups, data-quality reports, table upkeep jobs and
scored event logs.  Every job is a DataFrame plan: operators in
``scoreboard.operators`` map DataFrames to DataFrames, ``scoreboard.plans``
wires them to tables on disk, and ``scoreboard.streaming`` runs the live forms
with Structured Streaming.
"""

__all__ = ["session", "schemas"]

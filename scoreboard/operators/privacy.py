"""Pseudonyms in place of player names, in every table that holds them.

A pseudonym is the keyed hash (HMAC-SHA-256) of the exact name.  It needs no table of names, so each table is copied in
one pass without a shuffle, however many rows one account holds.  The hash runs in Python and not as a Spark
expression because Spark writes the constants of its expressions, and so the secret, to plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.ingest import OFFLINE_KEY

# The column of each table that holds a name; browser storage holds names in keys and values.
NAME_COLUMNS = {"scores": "player_name", "attempts": "player_name", "attempt_events": "player_name", "submissions": "playerName",
                "legacy_scores": "player_name", "board_requests": "player_name"}
NAME_KEY = "player_name"
HIGH_SCORE_PREFIX = "high_score:"

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}:,]', re.DOTALL)


def pseudonym(name: str, secret: str) -> str:
    return hmac.new(secret.encode(), name.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def _no_constant(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def rename_in_list(text: str | None, rename: Callable[[str], str]) -> tuple[str | None, list[str]]:
    """(text, names): a JSON array with the names of its objects replaced and every other character as it was.

    Only text under ``player_name`` in an object that stands directly in the array is a name.  Anything but a readable array gives null.
    """
    try:
        if not isinstance(json.loads(text or "", parse_constant=_no_constant), list):
            return None, []
    except (ValueError, RecursionError):
        return None, []
    pieces, names, end = [], [], 0
    open_brackets, key, last = [], None, ""
    for token in _TOKEN.finditer(text):
        mark = token.group()
        if mark in "[{":
            open_brackets.append(mark)
        elif mark in "]}":
            open_brackets.pop()
        elif mark == ":":
            key = json.loads(last)
        elif mark == ",":
            key = None
        elif key == NAME_KEY and open_brackets == ["[", "{"]:
            names.append(json.loads(mark))
            pieces += [text[end:token.start()], json.dumps(rename(names[-1]))]
            end = token.end()
        if mark in "[{]}":
            key = None
        last = mark
    return "".join(pieces) + text[end:], names


def pseudonyms(name: str | Column, secret: str) -> Column:
    """The pseudonym of each name; null stays null."""
    def replace(names: pd.Series) -> pd.Series:
        return names.map({n: pseudonym(n, secret) for n in names.dropna().unique()}).astype(object)

    return F.pandas_udf(replace, "string")(name)


def _storage_entry(secret: str) -> Column:
    """A storage row's new key and value and the names that stood in them."""
    def rename(name: str) -> str:
        return pseudonym(name, secret)

    def entry(key: str | None, value: str | None) -> tuple:
        if key == NAME_KEY and value is not None:
            return key, rename(value), [value]
        if key == OFFLINE_KEY:
            return key, *rename_in_list(value, rename)
        if key is not None and key.startswith(HIGH_SCORE_PREFIX):
            name = key[len(HIGH_SCORE_PREFIX):]
            return HIGH_SCORE_PREFIX + rename(name), value, [name]
        return key, value, []

    def replace(keys: pd.Series, values: pd.Series) -> pd.DataFrame:
        rows = [entry(None if pd.isna(k) else k, None if pd.isna(v) else v) for k, v in zip(keys, values)]
        return pd.DataFrame(rows, columns=["storage_key", "storage_value", "names"])

    return F.pandas_udf(replace, "storage_key string, storage_value string, names array<string>")("storage_key", "storage_value")


def pseudonymized(table: str, rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` of ``table`` with every name replaced and all else unchanged; offline lists that can't be read become null."""
    if table in NAME_COLUMNS:
        return rows.withColumn(NAME_COLUMNS[table], pseudonyms(NAME_COLUMNS[table], secret))
    entries = rows.withColumn("_entry", _storage_entry(secret))
    return entries.withColumns({c: F.col(f"_entry.{c}") for c in ("storage_key", "storage_value")}).drop("_entry")


def name_occurrences(tables: dict[str, DataFrame], secret: str) -> DataFrame:
    """(player_name, pseudonym, occurrences) of each distinct name in ``tables``, by the places where it stands."""
    counts = None
    for table, rows in tables.items():
        names = F.col(NAME_COLUMNS[table]) if table in NAME_COLUMNS else F.explode(_storage_entry(secret)["names"])
        part = rows.select(names.alias("player_name")).filter("player_name is not null").groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    totals = counts.groupBy("player_name").agg(F.sum("n").alias("occurrences"))
    return totals.select("player_name", pseudonyms("player_name", secret).alias("pseudonym"), "occurrences")

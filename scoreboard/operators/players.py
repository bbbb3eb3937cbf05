"""Player identity from devices and their browser storage.

The client submits under its saved name when that is usable, else under a
saved player id, else under an id hashed from browser attributes.  Storage is
a key-value table; the two keys needed are pivoted with one aggregate per
device, so a device with many keys never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.functions.expressions import strip_ws
from scoreboard.functions.hashing import player_id_from_text, shortest_number_text

UNKNOWN = "unknown"


def fingerprint(devices: DataFrame) -> DataFrame:
    """``devices`` with ``fingerprint``: the attributes joined with ``|`` in the client's order."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    parts = [
        text("user_agent"), text("language"), text("screen"),
        F.coalesce(F.col("tz_offset_min").cast("string"), F.lit("")),
        text("canvas_data"),
        F.coalesce(F.col("hardware_concurrency").cast("string"), F.lit(UNKNOWN)),
        F.coalesce(shortest_number_text(F.col("device_memory_gb")), F.lit(UNKNOWN)),
    ]
    return devices.withColumn("fingerprint", F.concat_ws("|", *parts))


def derive_player_ids(devices: DataFrame) -> DataFrame:
    """Fallback player id per device from its attribute fingerprint."""
    fp = fingerprint(devices)
    return fp.select("device_id", "fingerprint", player_id_from_text(F.col("fingerprint")).alias("player_id"))


def saved_identity(storage: DataFrame) -> DataFrame:
    """Per device: the saved ``player_name`` and ``player_id`` values (null when absent)."""
    keyed = storage.filter(F.col("storage_key").isin("player_name", "player_id"))
    return keyed.groupBy("device_id").agg(
        F.max(F.when(F.col("storage_key") == "player_name", F.col("storage_value"))).alias("_saved_name"),
        F.max(F.when(F.col("storage_key") == "player_id", F.col("storage_value"))).alias("_saved_id"))


def resolve_players(devices: DataFrame, storage: DataFrame) -> DataFrame:
    """The identity each device submits under, and where it came from."""
    derived = derive_player_ids(devices).select("device_id", F.col("player_id").alias("_derived"))
    joined = derived.join(saved_identity(storage), "device_id", "left")
    name = F.col("_saved_name")
    trimmed = strip_ws(name)
    usable = name.isNotNull() & (trimmed != "") & (F.lower(trimmed) != "anonymous")
    has_id = F.col("_saved_id").isNotNull() & (F.col("_saved_id") != "")
    identity = F.when(usable, name).when(has_id, F.col("_saved_id")).otherwise(F.col("_derived"))
    source = F.when(usable, F.lit("name")).when(has_id, F.lit("stored_id")).otherwise(F.lit("derived_id"))
    return joined.select("device_id", identity.alias("identity"), source.alias("source"))

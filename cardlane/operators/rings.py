"""Rings of accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlane.operators.components import components
from cardlane.sources.sinks import write_table


def device_uses(rows: DataFrame) -> DataFrame:
    """Each account (``account``) with each ``device`` it used; rows without either are left out.
    Repeated uses fall away before the shuffle."""
    device = F.get_json_object("metadata", "$.device_fingerprint")
    return rows.select(F.col("account_id_token").alias("account"), device.alias("device")).where("account != '' and device != ''").distinct()


def device_rings(rows: DataFrame, folder: str) -> DataFrame:
    """The ring of every account that shares a device with another one, directly or through others.

    ``rows`` need account_id_token and metadata as JSON text. A device links all its accounts to
    the first of them, so one that very many accounts use makes as many links, not all pairs.
    """
    uses = write_table(device_uses(rows), f"{folder}/uses")
    shared = uses.groupBy("device").agg(F.count("*").alias("users"), F.min("account").alias("first")).where("users > 1")
    shared = write_table(shared.select("device", "first"), f"{folder}/shared")
    links = uses.join(shared, "device").select(F.col("account").alias("a"), F.col("first").alias("b"))
    members = components(links, folder)
    devices = shared.join(members, F.col("first") == F.col("node")).groupBy("root").agg(F.count("*").alias("shared_devices"))
    rings = members.groupBy("root").agg(F.min("node").alias("ring_id"), F.count("*").alias("ring_accounts")).join(devices, "root")
    return members.join(rings, "root").select(F.col("node").alias("account_id_token"), "ring_id", "ring_accounts", "shared_devices")

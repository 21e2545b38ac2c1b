"""Quarantine of event logs whose payload cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.payload import payload_problem


def event_log_rejects(logs: DataFrame) -> DataFrame:
    """One row per log with a null payload or one that is not a JSON object, repeats kept."""
    return logs.select(
        "tx_hash", "event_index", "contract_address", "_inserted_timestamp",
        payload_problem(F.col("decoded_log")).alias("reason"),
    ).where(F.col("reason").isNotNull())

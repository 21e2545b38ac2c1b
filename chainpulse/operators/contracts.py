"""Discovering the application's contracts from admin role events.

A contract belongs to the application when, strictly after the reporting
start, it emitted a log whose payload grants or revokes one of the admin roles
and whose sender is the admin account. The event name is not checked, so a
revocation qualifies too, and every log of a qualifying contract after the
start counts, including logs earlier than the marker itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.payload import payload, raffle_key
from chainpulse.functions.time import after_start
from chainpulse.operators.sizing import materialize_small

LOG_COLUMNS = (
    "tx_hash", "block_number", "block_timestamp", "event_index",
    "contract_address", "event_name", "decoded_log", "_inserted_timestamp",
)


def _marker_rows(logs: DataFrame, cfg: AppConfig, roles: tuple[str, ...]) -> DataFrame:
    p = payload(F.col("decoded_log"))
    # Cheap text test before JSON parsing: a qualifying payload names the
    # admin sender, unless it spells it with JSON escapes (kept, to stay exact).
    mentions_admin = F.col("decoded_log").contains(cfg.admin_sender) | F.col("decoded_log").contains("\\")
    return (
        logs.where(after_start("block_timestamp", cfg) & mentions_admin)
        .select(
            "tx_hash", "event_index", "block_timestamp", "contract_address", "event_name",
            p.getField("role").alias("role"), p.getField("sender").alias("sender"), "_inserted_timestamp",
        )
        .where(F.col("role").isin(*roles) & (F.col("sender") == F.lit(cfg.admin_sender)))
    )


def role_markers(logs: DataFrame, cfg: AppConfig, roles: tuple[str, ...] | None = None) -> DataFrame:
    """Admin role logs after the start: one row per qualifying log, repeats kept."""
    return _marker_rows(logs, cfg, cfg.activity_roles if roles is None else roles).select(
        "tx_hash", "event_index", "block_timestamp", "contract_address", "event_name", "role",
        (F.col("role") == F.lit(cfg.operator_role)).alias("in_sales_set"),
    )


def marked_contracts(logs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Activity-set contracts and when the first role event that qualifies them landed."""
    return _marker_rows(logs, cfg, cfg.activity_roles).groupBy("contract_address").agg(
        F.min("_inserted_timestamp").alias("marker_landed"))


def discovered_contracts(logs: DataFrame, cfg: AppConfig, roles: tuple[str, ...]) -> DataFrame:
    """Distinct contracts with a qualifying marker, and the time of their first one."""
    return (
        role_markers(logs, cfg, roles)
        .groupBy("contract_address")
        .agg(F.min("block_timestamp").alias("first_marker_ts"))
    )


def tracked_contracts(logs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Contracts of both role sets, labelled 'activity' and 'sales'.

    Both sets come from one pass over the markers: a contract is in the sales
    set through its operator-role markers only.
    """
    markers = role_markers(logs, cfg, cfg.activity_roles)
    activity = markers.groupBy("contract_address").agg(
        F.min("block_timestamp").alias("first_marker_ts"),
        F.min(F.when(F.col("in_sales_set"), F.col("block_timestamp"))).alias("first_sales_ts"),
    )
    return activity.select(
        F.explode(F.array(
            F.struct(F.lit("activity").alias("role_set"), F.col("first_marker_ts").alias("ts")),
            F.struct(F.lit("sales").alias("role_set"), F.col("first_sales_ts").alias("ts")),
        )).alias("s"),
        "contract_address",
    ).where(F.col("s.ts").isNotNull()).select(
        F.col("s.role_set").alias("role_set"), "contract_address",
        F.col("s.ts").alias("first_marker_ts"),
    )


def contract_keys(contracts: DataFrame, stored: bool = False) -> DataFrame:
    """The distinct contract addresses, materialized and broadcast when their count allows.

    ``stored`` says ``contracts`` already reads a stored table, so it is only counted.
    """
    return materialize_small(contracts.select("contract_address").distinct(), store=not stored)


def logs_of_keys(logs: DataFrame, keys: DataFrame, cfg: AppConfig) -> DataFrame:
    """All logs after the start of contracts in ``keys`` (see ``contract_keys``)."""
    return logs.where(after_start("block_timestamp", cfg)).join(keys, "contract_address", "left_semi")


def logs_of_contracts(logs: DataFrame, contracts: DataFrame, cfg: AppConfig) -> DataFrame:
    """All logs after the start of the given contracts; a semi-join never duplicates a log."""
    return logs_of_keys(logs, contract_keys(contracts), cfg)


def tracked_logs(logs: DataFrame, cfg: AppConfig, roles: tuple[str, ...] | None = None) -> DataFrame:
    """Logs after the start of contracts discovered through ``roles`` (default: activity set)."""
    roles = cfg.activity_roles if roles is None else roles
    found = logs_of_contracts(logs, discovered_contracts(logs, cfg, roles), cfg)
    return found.select(*LOG_COLUMNS)


def with_raffle_id(logs: DataFrame) -> DataFrame:
    """Logs with ``raffle_id`` = ``<contract>_<raffleId>`` (null without a raffle)."""
    return logs.withColumn(
        "raffle_id",
        raffle_key(F.col("contract_address"), payload(F.col("decoded_log")).getField("raffleId")),
    )


def tracked_logs_with_raffle(logs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Activity-set logs with their raffle key."""
    return with_raffle_id(tracked_logs(logs, cfg, cfg.activity_roles))


def sale_logs(tracked: DataFrame, cfg: AppConfig) -> DataFrame:
    """Sale events of tracked logs with their raffle and buyer fields and UTC day."""
    p = payload(F.col("decoded_log"))
    return tracked.where(F.col("event_name") == F.lit(cfg.sale_event)).select(
        "tx_hash", "event_index", "block_timestamp", "contract_address",
        F.to_date("block_timestamp").alias("tx_dt"),
        p.getField("raffleId").alias("raffle_id_text"),
        p.getField("buyer").alias("buyer"),
    )

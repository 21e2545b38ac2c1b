"""Transactions and gas fees of the application's contracts.

The daily gas report pairs every tracked log with the landed transaction rows
of the same hash, so a transaction's fee is added once per log (and once per
landed copy), while transactions are counted distinct within each group. The
fee ratio is the group's fee over its transaction count, and its running mean
is unweighted over all groups up to the day.

Both sides are reduced before they meet. Transactions become one row per hash
(landed copies, fee over all copies, fee of one copy); logs become one row per
hash and (day, contract, event) group with their log count. The reduction of
logs combines map-side, so a transaction with a huge share of all logs arrives
at the join as a handful of rows instead of a skewed partition, and the join is
one-to-one per hash. Fees per log are then the group's log count times the
fee over copies, in exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.numeric import eth_times_count, fee_ratio
from chainpulse.functions.time import after_start
from chainpulse.operators.contracts import sale_logs
from chainpulse.operators.running import with_running_mean
from chainpulse.operators.sizing import materialize

GROUP_KEYS = ["tx_dt", "contract_address", "event_name"]
RATIO = "avg_gas_eth_gas_fee_paid_by_smart_contract"


def transactions_after_start(txs: DataFrame, cfg: AppConfig) -> DataFrame:
    return txs.where(after_start("block_timestamp", cfg))


def fees_per_transaction(txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """One row per hash: landed copies, fee over all copies, and the fee of one copy."""
    return transactions_after_start(txs, cfg).groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("tx_fee").alias("fee_over_copies"),
        F.max("tx_fee").alias("fee_once"),
    )


def _log_keys(tracked: DataFrame) -> DataFrame:
    return tracked.select(
        "tx_hash", "event_index", F.to_date("block_timestamp").alias("tx_dt"),
        "contract_address", "event_name",
    )


def log_groups_with_fees(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """One row per (transaction, day, contract, event) with its logs and fees.

    ``logs`` counts the group's logs of the transaction, ``pairs`` the log x
    landed-copy pairs and ``counted_fee`` the fee the report adds for them.
    Logs without a landed transaction drop out.
    """
    per_group = _log_keys(tracked).groupBy("tx_hash", *GROUP_KEYS).agg(F.count(F.lit(1)).alias("logs"))
    # Both sides are grouped by hash, so they lie side by side already and neither needs to pass the driver.
    return per_group.join(fees_per_transaction(txs, cfg).hint("merge"), "tx_hash", "inner").select(
        "tx_hash", *GROUP_KEYS, "logs", "copies", "fee_once",
        (F.col("logs") * F.col("copies")).alias("pairs"),
        eth_times_count(F.col("fee_over_copies"), F.col("logs")).alias("counted_fee"),
    )


def logs_with_transactions(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Each tracked log paired with each landed row of its transaction (copies multiply)."""
    tx = transactions_after_start(txs, cfg).select("tx_hash", "tx_fee", "eth_value")
    return _log_keys(tracked).join(tx, "tx_hash", "inner").select(
        "tx_hash", "event_index", "tx_dt", "contract_address", "event_name", "tx_fee", "eth_value",
    )


def daily_gas_groups(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Per day, contract and event: distinct transactions, fee per log and their ratio."""
    grouped = log_groups_with_fees(tracked, txs, cfg).groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("tot_txs_count"),
        F.sum("counted_fee").alias("tot_eth_fee"),
    )
    return grouped.withColumn(RATIO, fee_ratio(F.col("tot_eth_fee"), F.col("tot_txs_count")))


def with_running_fee(groups: DataFrame) -> DataFrame:
    out = with_running_mean(groups, "tx_dt", RATIO, "running_avg_fee")
    return out.select(*GROUP_KEYS, "tot_txs_count", "tot_eth_fee", RATIO, "running_avg_fee")


def daily_gas(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """The daily gas report of the tracked (activity-set) logs."""
    return with_running_fee(daily_gas_groups(tracked, txs, cfg))


def daily_gas_fee_once(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Daily gas with each transaction's fee counted once per group."""
    return log_groups_with_fees(tracked, txs, cfg).groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("tot_txs_count"),
        F.sum("fee_once").alias("tot_eth_fee_once"),
    ).withColumn("avg_fee_per_tx", fee_ratio(F.col("tot_eth_fee_once"), F.col("tot_txs_count")))


def daily_failed_gas(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Failed transactions per day and contract, and the fees they burned.

    ``failed_eth_fee`` counts a fee once; ``reported_eth_fee`` is what the gas report
    adds for the same transactions, once per log and landed copy.
    """
    failed = txs.where(F.col("status") == F.lit("FAIL"))
    per_tx = log_groups_with_fees(tracked, failed, cfg).groupBy("tx_dt", "contract_address", "tx_hash").agg(
        F.max("fee_once").alias("fee_once"), F.sum("counted_fee").alias("counted_fee"))
    return per_tx.groupBy("tx_dt", "contract_address").agg(
        F.count(F.lit(1)).alias("failed_txs_count"), F.sum("fee_once").alias("failed_eth_fee"),
        F.sum("counted_fee").alias("reported_eth_fee"))


def daily_unique_txs(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Per day: distinct transactions and their fee once, next to the report's own sums.

    All four numbers come from one reading of the logs and transactions.
    """
    per_tx = log_groups_with_fees(tracked, txs, cfg).groupBy("tx_dt", "tx_hash").agg(
        F.max("fee_once").alias("fee_once"), F.count(F.lit(1)).alias("groups"), F.sum("counted_fee").alias("counted_fee"),
    )
    return per_tx.groupBy("tx_dt").agg(
        F.count(F.lit(1)).alias("unique_txs"), F.sum("fee_once").alias("fee_once"),
        F.sum("groups").alias("report_txs"), F.sum("counted_fee").alias("report_fee"),
    )


def contract_activity_summary(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Lifetime pairs, distinct transactions, fees and active span of each tracked contract."""
    # Stored, as two groupings read it.
    groups = materialize(log_groups_with_fees(tracked, txs, cfg))
    per_tx = groups.groupBy("contract_address", "tx_hash").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("counted_fee").alias("fee_per_log"),
        F.max("fee_once").alias("fee_once"),
    ).groupBy("contract_address").agg(
        F.sum("pairs").alias("log_pairs"),
        F.count(F.lit(1)).alias("distinct_txs"),
        F.sum("fee_per_log").alias("fee_per_log"),
        F.sum("fee_once").alias("fee_once"),
    )
    days = groups.groupBy("contract_address").agg(
        F.min("tx_dt").alias("first_day"), F.max("tx_dt").alias("last_day"),
        F.count_distinct("tx_dt").alias("active_days"),
    )
    return per_tx.join(days, "contract_address").select(
        "contract_address", "log_pairs", "distinct_txs", "fee_per_log", "fee_once",
        "first_day", "last_day", "active_days",
    )


def fee_fanout_audit(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Transactions whose fee the report adds more than once within one group."""
    return log_groups_with_fees(tracked, txs, cfg).where(F.col("pairs") > 1).select(
        *GROUP_KEYS, "tx_hash", F.col("pairs").alias("pair_count"),
        F.col("counted_fee"),
    )


def sales_without_transaction(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Sale logs with no landed transaction after the start: gas and buyer reports drop them."""
    landed = transactions_after_start(txs, cfg).select("tx_hash")
    return sale_logs(tracked, cfg).join(landed, "tx_hash", "left_anti").select(
        "tx_hash", "event_index", "block_timestamp", "contract_address"
    )

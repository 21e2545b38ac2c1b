"""What contracts and sales really received, from the ETH that moved.

The ticket reports add every transfer of a sale's transaction, whoever got it,
and drop sales in hours without a price. Here a transfer counts for the address
that it reached or left, once, and is valued at the latest price known by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.time import after_start, utc_hour
from chainpulse.operators.contracts import logs_of_keys, sale_logs
from chainpulse.operators.sizing import materialize, materialize_small
from chainpulse.plans.prices import latest_prices


def _or_nothing(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(38,18)"))


def contract_cash_flow(contracts: DataFrame, transfers: DataFrame, prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """Daily ETH and USD that each contract received and paid out, and its balance change since the start.

    ``contracts`` has one row per address (see ``contract_keys``). Landed copies of a
    transfer count once, and one from a contract to itself on both sides.
    Transfers are summed per hour before they meet the prices.
    """
    sides = F.array(
        F.struct(F.col("eth_to_address").alias("contract_address"), F.lit(True).alias("received")),
        F.struct(F.col("eth_from_address").alias("contract_address"), F.lit(False).alias("received")))
    moves = (
        transfers.where(after_start("block_timestamp", cfg))
        .select("tx_hash", "identifier", utc_hour("block_timestamp").alias("hour"), "amount", F.inline(sides))
        .join(contracts, "contract_address", "left_semi").distinct())
    hourly = materialize(moves.groupBy("contract_address", "hour", "received").agg(F.sum("amount").alias("amount")))
    price = materialize_small(latest_prices(hourly, prices, cfg))
    usd = F.col("amount").cast("double") * F.coalesce("price", F.lit(0.0))
    daily = hourly.join(price, F.col("hour") == F.col("price_hour")).groupBy(
        F.to_date("hour").alias("tx_dt"), "contract_address",
    ).agg(
        _or_nothing(F.sum(F.when(F.col("received"), F.col("amount")))).alias("eth_received"),
        _or_nothing(F.sum(F.when(~F.col("received"), F.col("amount")))).alias("eth_paid_out"),
        F.sum(F.when(F.col("received"), F.col("amount")).otherwise(-F.col("amount"))).alias("change"),
        F.sum(F.when(F.col("received"), usd).otherwise(0.0)).alias("usd_received"),
        F.sum(F.when(~F.col("received"), usd).otherwise(0.0)).alias("usd_paid_out"),
    )
    upto = Window.partitionBy("contract_address").orderBy("tx_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "tx_dt", "contract_address", "eth_received", "eth_paid_out",
        F.sum("change").over(upto).alias("eth_balance_change"), "usd_received", "usd_paid_out")


def latest_sales(logs: DataFrame, contracts: DataFrame, cfg: AppConfig) -> DataFrame:
    """The sale logs of ``contracts`` whose latest landed copy is such a sale, once each."""
    newest = logs.groupBy("tx_hash", "event_index").agg(F.max("_inserted_timestamp").alias("_inserted_timestamp"))
    sales = logs_of_keys(logs, contracts, cfg).where(F.col("event_name") == F.lit(cfg.sale_event))
    latest = sales.join(newest, ["tx_hash", "event_index", "_inserted_timestamp"], "left_semi")
    return sale_logs(latest, cfg).distinct()


def sale_payments(logs: DataFrame, contracts: DataFrame, transfers: DataFrame, prices: DataFrame,
                  cfg: AppConfig) -> DataFrame:
    """What each entry sale was paid, in ETH and USD, one row per sale whether paid or not.

    A payment is what reached the contract from other addresses in the sale's
    transaction, shared equally among the contract's sales in it.
    """
    sales = materialize(latest_sales(logs, contracts, cfg))
    per_tx = sales.groupBy("tx_hash", "contract_address").agg(F.count(F.lit(1)).alias("sales"))
    paid = (
        transfers.where(F.col("eth_from_address") != F.col("eth_to_address"))
        .select("tx_hash", "identifier", F.col("eth_to_address").alias("contract_address"), "amount")
        .join(contracts, "contract_address", "left_semi").distinct()
        .groupBy("tx_hash", "contract_address").agg(F.sum("amount").alias("paid")))
    # A table of its own leaves Spark free to split a transaction with very many sales.
    shares = materialize(paid.join(per_tx, ["tx_hash", "contract_address"]).select(
        "tx_hash", "contract_address", (F.col("paid").cast("double") / F.col("sales")).alias("share")))
    hour = utc_hour("block_timestamp")
    price = materialize_small(latest_prices(sales.select(hour.alias("hour")), prices, cfg))
    eth = F.coalesce("share", F.lit(0.0))
    return sales.join(shares, ["tx_hash", "contract_address"], "left").join(price, hour == F.col("price_hour"), "left").select(
        "tx_hash", "event_index", F.col("block_timestamp").alias("tx_timestamp"), "contract_address",
        F.col("raffle_id_text").alias("raffle_number"), F.col("buyer").alias("ticket_buyer_address"),
        eth.alias("eth_paid"), (eth * F.coalesce("price", F.lit(0.0))).alias("usd_paid"))

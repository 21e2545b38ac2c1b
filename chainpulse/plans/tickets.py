"""Ticket money: ETH transfers of sale transactions, valued at the hour's price.

Each sale log of a sales contract pairs with every ETH transfer of its
transaction and every grouped price row of its hour. Transfers are not
filtered by payer or payee, so refunds and onward payments count too, and a
sale without a transfer or without a price in its hour adds nothing.

``ticket_sales`` returns those rows one by one. The aggregate reports do not
need them: they reduce transfers to one (sum, count) row per transaction and
sale logs to one row per transaction and (hour, contract, raffle, buyer) with
their count, both combining map-side, so the join is one-to-one per hash even
for a transaction with a huge share of all rows, and only the price rows of
the hour (a handful) multiply a group. Sums stay exact: an m x n block of rows
adds m times the transaction's transfer total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.numeric import eth_times_count
from chainpulse.operators.contracts import sale_logs
from chainpulse.operators.sizing import materialize_small
from chainpulse.plans.prices import hourly_prices, quoted_hours


def _priced_hours(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    h = hourly_prices(prices, cfg).select(
        F.col("hour").alias("price_hour"), "symbol", "avg_token_price_usd"
    )
    return materialize_small(h)


def _sales_with_hour(tracked_sales: DataFrame, cfg: AppConfig) -> DataFrame:
    return sale_logs(tracked_sales, cfg).withColumn("sale_hour", F.date_trunc("hour", "block_timestamp"))


def ticket_sales(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                 cfg: AppConfig) -> DataFrame:
    """One valued row per sale log x transfer x price row."""
    sales = _sales_with_hour(tracked_sales, cfg)
    moves = transfers.select("tx_hash", "amount")
    h = _priced_hours(prices, cfg)
    rows = sales.join(moves, "tx_hash", "inner").join(h, F.col("sale_hour") == F.col("price_hour"))
    return rows.select(
        "tx_hash",
        F.col("block_timestamp").alias("tx_timestamp"),
        F.col("raffle_id_text").alias("raffle_number"),
        F.col("buyer").alias("ticket_buyer_address"),
        F.col("symbol").alias("payment_method_token"),
        "avg_token_price_usd",
        F.col("amount").alias("tot_token_spent"),
        (F.col("amount").cast("double") * F.col("avg_token_price_usd")).alias("tot_usd_spent"),
    )


def transfers_per_transaction(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("tx_hash").agg(
        F.sum("amount").alias("transfer_eth"), F.count(F.lit(1)).alias("transfer_rows")
    )


def sale_valuations(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                    cfg: AppConfig) -> DataFrame:
    """One row per group of like sale logs of a transaction x price row of their hour.

    ``eth`` and ``usd`` are what the group's ticket rows add up to, and
    ``sale_rows`` the number of ticket_sales rows the group stands for.
    """
    groups = _sales_with_hour(tracked_sales, cfg).groupBy(
        "tx_hash", "sale_hour", "tx_dt", "contract_address", "raffle_id_text", "buyer"
    ).agg(
        F.count(F.lit(1)).alias("logs"),
        F.min("block_timestamp").alias("first_ts"),
        F.max("block_timestamp").alias("last_ts"),
    )
    per_tx = transfers_per_transaction(transfers)
    h = _priced_hours(prices, cfg)
    rows = groups.join(per_tx, "tx_hash", "inner").join(h, F.col("sale_hour") == F.col("price_hour"))
    return rows.select(
        "tx_hash", "contract_address", "tx_dt", "raffle_id_text", "buyer", "first_ts", "last_ts",
        eth_times_count(F.col("transfer_eth"), F.col("logs")).alias("eth"),
        (F.col("transfer_eth").cast("double") * F.col("avg_token_price_usd") * F.col("logs")).alias("usd"),
        (F.col("transfer_rows") * F.col("logs")).alias("sale_rows"),
        "transfer_eth",
    )


def daily_tickets(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                  cfg: AppConfig) -> DataFrame:
    """Daily ETH and USD money spent on entries."""
    return sale_valuations(tracked_sales, transfers, prices, cfg).groupBy("tx_dt").agg(
        F.sum("eth").alias("daily_eth_volume_tickets_sold"),
        F.sum("usd").alias("daily_usd_volume_tickets_sold"),
    )


def raffle_sales(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                 cfg: AppConfig) -> DataFrame:
    """ETH and USD per raffle of the sales contracts, with its distinct paying buyers."""
    v = sale_valuations(tracked_sales, transfers, prices, cfg).withColumn(
        "raffle_id", F.concat(F.col("contract_address"), F.lit("_"), F.col("raffle_id_text"))
    )
    return v.groupBy("contract_address", "raffle_id").agg(
        F.sum("eth").alias("eth_volume"),
        F.sum("usd").alias("usd_volume"),
        F.sum("sale_rows").alias("sale_rows"),
        F.count_distinct("buyer").alias("buyers"),
        F.min("first_ts").alias("first_sale"),
    )


def buyer_spend(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                cfg: AppConfig) -> DataFrame:
    """Total ETH and USD each buyer spent, with active days and last sale."""
    v = sale_valuations(tracked_sales, transfers, prices, cfg)
    return v.groupBy(F.col("buyer").alias("ticket_buyer_address")).agg(
        F.sum("eth").alias("eth_spent"),
        F.sum("usd").alias("usd_spent"),
        F.sum("sale_rows").alias("sale_rows"),
        F.count_distinct("tx_dt").alias("active_days"),
        F.max("last_ts").alias("last_sale"),
    )


def top_buyers(spend: DataFrame, n: int = 100) -> DataFrame:
    """The n buyers who spent the most ETH; ties by address. Planned as a top-k, not a full sort."""
    top = (
        spend.where(F.col("ticket_buyer_address").isNotNull())
        .orderBy(F.col("eth_spent").desc(), F.col("ticket_buyer_address").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("eth_spent").desc(), F.col("ticket_buyer_address").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ticket_buyer_address", "eth_spent", "usd_spent",
    )


def ticket_fanout_audit(tracked_sales: DataFrame, transfers: DataFrame, prices: DataFrame,
                        cfg: AppConfig) -> DataFrame:
    """Sale transactions whose ETH the ticket rows count more than once."""
    v = sale_valuations(tracked_sales, transfers, prices, cfg)
    return v.groupBy("tx_hash").agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("eth").alias("counted_eth"),
        F.max("transfer_eth").alias("transfer_eth"),
    ).where(F.col("sale_rows") > 1)


def unpriced_sales(tracked_sales: DataFrame, prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """Sale logs whose hour has no payment-token quote, so ticket volume drops them."""
    hours = quoted_hours(prices, cfg).withColumnRenamed("hour", "sale_hour")
    return _sales_with_hour(tracked_sales, cfg).join(hours, "sale_hour", "left_anti").select(
        "tx_hash", "event_index", "block_timestamp", "contract_address", "sale_hour"
    )

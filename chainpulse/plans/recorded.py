"""The dashboard's daily figures for many configurations at once.

Every recorded query has a start date, roles and a sender of its own. Different
configurations are numbered, each finds its contracts, and the reports are built
once over the logs of all of them, with the configuration as one more key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.numeric import eth_times_count
from chainpulse.functions.payload import payload
from chainpulse.functions.time import utc_hour
from chainpulse.operators.sizing import materialize, materialize_small
from chainpulse.plans.reports import MEASURES

SETUP = ["start_date", "sender", "roles"]


def _setups(queries: DataFrame) -> DataFrame:
    """Each complete query with its configuration in one spelling and that one's number."""
    roles = F.array_sort(F.array_distinct(F.array_compact("roles")))
    complete = queries.where("start_date IS NOT NULL AND sender IS NOT NULL AND roles IS NOT NULL").select(
        "query_id", "start_date", "sender", roles.alias("roles"))
    return complete.withColumn("setup", F.sha2(F.to_json(F.struct(*SETUP)), 256))


def recorded_query_answers(queries: DataFrame, logs: DataFrame, txs: DataFrame, transfers: DataFrame, prices: DataFrame,
                           cfg: AppConfig) -> DataFrame:
    """One row per recorded query and day with the five figures of its own configuration.

    ``cfg`` gives the sale event and the price symbol; start, roles and sender come
    from the queries. Incomplete queries, and those that find no contract, have no rows.
    """
    asked = materialize(_setups(queries))
    setups = asked.select("setup", F.col("start_date").cast("timestamp").alias("start"), "sender", "roles").distinct()
    wanted = materialize_small(setups.select("setup", "start", "sender", F.explode("roles").alias("role")))
    p = payload(F.col("decoded_log"))
    events = logs.select("contract_address", "block_timestamp", p.getField("role").alias("role"), p.getField("sender").alias("sender"))
    # The contracts of each configuration are few; above the row limit they are joined by a shuffle.
    contracts = materialize_small(
        events.where("role IS NOT NULL AND sender IS NOT NULL").join(wanted, ["role", "sender"])
        .where(F.col("block_timestamp") > F.col("start")).select("setup", "start", "contract_address").distinct())
    tracked = logs.join(contracts, "contract_address").where(F.col("block_timestamp") > F.col("start"))
    per_tx = txs.groupBy("tx_hash").agg(
        F.max("block_timestamp").alias("sent"), F.sum("tx_fee").alias("fee"), F.max("eth_value").alias("value"))
    day = F.to_date("block_timestamp").alias("tx_dt")

    gas = (
        tracked.groupBy("setup", "start", "tx_hash", day, "contract_address", "event_name").agg(F.count(F.lit(1)).alias("logs"))
        .join(per_tx, "tx_hash").where(F.col("sent") > F.col("start")).groupBy("setup", "tx_dt")
        .agg(F.count(F.lit(1)).alias("tot_txs_count"), F.sum(eth_times_count(F.col("fee"), F.col("logs"))).alias("tot_eth_fee")))

    sales = tracked.where(F.col("event_name") == F.lit(cfg.sale_event))
    buyers = (
        sales.select("setup", "start", "tx_hash", day, p.getField("buyer").alias("buyer")).distinct()
        .join(per_tx.where("value > 0"), "tx_hash").where(F.col("sent") > F.col("start"))
        .select("setup", "tx_dt", "buyer").distinct().groupBy("setup", "tx_dt").agg(F.count(F.lit(1)).alias("num_active_users")))

    # An hour with several grouped prices values a sale once for each.
    grouped = prices.where(F.col("symbol") == F.lit(cfg.price_symbol)).groupBy("hour", "token_address", "decimals").agg(
        F.avg("price").alias("price"))
    hours = materialize_small(grouped.groupBy("hour").agg(F.count(F.lit(1)).alias("prices"), F.sum("price").alias("price")))
    moved = transfers.groupBy("tx_hash").agg(F.sum("amount").alias("amount"))
    tickets = (
        sales.groupBy("setup", "start", "tx_hash", day, utc_hour("block_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("logs"))
        .join(moved, "tx_hash").join(hours, "hour").where(F.col("hour") > F.col("start")).groupBy("setup", "tx_dt").agg(
            F.sum(eth_times_count(F.col("amount"), F.col("logs") * F.col("prices"))).alias("daily_eth_volume_tickets_sold"),
            F.sum(F.col("amount").cast("double") * F.col("logs") * F.col("price")).alias("daily_usd_volume_tickets_sold")))

    keys = ["setup", "tx_dt"]
    answers = gas.join(tickets, keys, "full").join(buyers, keys, "full")
    return asked.select("query_id", "setup").join(answers, "setup").select("query_id", "tx_dt", *MEASURES)

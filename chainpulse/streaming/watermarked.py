"""Daily ticket volume that closes each day after a lateness allowance.

Event time is the block time of a sale log and of a transfer. Each input
stream carries a watermark of its latest block time minus the allowance; the
stream-stream join of sale logs and transfers (same hash, same block time)
drops rows that fall behind it, so rows arriving later than the allowance are
ignored rather than reopening a day. Joined rows are valued at the hour's
grouped price (a stream-static join) and summed per one-day window; in append
mode a day is written once, when the watermark passes its end, and never
changes afterwards. State for a transaction is dropped once its block time is
behind the watermark, so the state size is bounded by the allowance, not by the
history.

The sales contracts are the ones discovered, when the stream starts, from the
logs landed so far; a contract marked later is picked up on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainpulse.config import DEFAULT_CONFIG, AppConfig
from chainpulse.functions.payload import payload
from chainpulse.functions.time import after_start
from chainpulse.operators import contracts as C
from chainpulse.operators.sizing import materialize_small
from chainpulse.plans.prices import hourly_prices
from chainpulse.sources.tables import read_table
from chainpulse.streaming.sources import landing_stream

OUTPUT_SCHEMA = (
    "tx_dt date, daily_eth_volume_tickets_sold decimal(38,18), daily_usd_volume_tickets_sold double"
)


def watermarked_tickets(logs: DataFrame, transfers: DataFrame, contracts: DataFrame,
                        prices: DataFrame, cfg: AppConfig, allowance: str) -> DataFrame:
    """The streaming plan: closed days of ticket ETH and USD volume."""
    sales = (
        logs.withWatermark("block_timestamp", allowance)
        .where(after_start("block_timestamp", cfg) & (F.col("event_name") == F.lit(cfg.sale_event)))
        .join(contracts, "contract_address", "left_semi")
        .select(
            F.col("tx_hash").alias("s_hash"), F.col("block_timestamp").alias("s_time"),
            payload(F.col("decoded_log")).getField("buyer").alias("buyer"),
        )
    )
    moves = transfers.withWatermark("block_timestamp", allowance).select(
        F.col("tx_hash").alias("t_hash"), F.col("block_timestamp").alias("t_time"), "amount"
    )
    paired = sales.join(
        moves, (F.col("s_hash") == F.col("t_hash")) & (F.col("s_time") == F.col("t_time")), "inner"
    )
    h = hourly_prices(prices, cfg).select(F.col("hour").alias("price_hour"), "avg_token_price_usd")
    valued = paired.join(materialize_small(h), F.date_trunc("hour", F.col("s_time")) == F.col("price_hour"))
    return (
        valued.groupBy(F.window("s_time", "1 day").alias("day"))
        .agg(
            F.sum("amount").alias("daily_eth_volume_tickets_sold"),
            F.sum(F.col("amount").cast("double") * F.col("avg_token_price_usd"))
            .alias("daily_usd_volume_tickets_sold"),
        )
        .select(
            F.to_date(F.col("day.start")).alias("tx_dt"),
            "daily_eth_volume_tickets_sold", "daily_usd_volume_tickets_sold",
        )
    )


def start_watermarked_tickets(spark: SparkSession, landing_logs: str, landing_transfers: str,
                              source_dir: str, out_path: str, checkpoint: str,
                              allowance: str = "7 days", cfg: AppConfig = DEFAULT_CONFIG,
                              available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; closed days are appended to the Parquet table at ``out_path``."""
    landed = spark.read.schema(read_table(spark, source_dir, "event_logs").schema) \
        .option("recursiveFileLookup", "true").parquet(landing_logs)
    contracts = materialize_small(
        C.discovered_contracts(landed, cfg, cfg.sales_roles).select("contract_address")
    )
    plan = watermarked_tickets(
        landing_stream(spark, landing_logs, "event_logs", files_per_batch),
        landing_stream(spark, landing_transfers, "eth_transfers", files_per_batch),
        contracts, read_table(spark, source_dir, "token_prices"), cfg, allowance,
    )
    writer = (
        plan.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def watermarked_result(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path)

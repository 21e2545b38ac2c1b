"""Hourly payment-token prices.

Quotes of the payment token after the start are averaged per hour, token
address and decimals, with the symbol renamed to the payment symbol. The
symbol test is exact: quotes already named like the payment symbol, or in
another case, are not used. An hour quoted under two addresses or decimals
values keeps two rows, and each of them values a sale again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.functions.time import after_start, start_instant
from chainpulse.operators.ranges import explode_range


def normalize_symbol(symbol: Column, cfg: AppConfig) -> Column:
    """The quoted symbol of the payment token renamed to the payment symbol; others unchanged."""
    return F.when(symbol == F.lit(cfg.price_symbol), F.lit(cfg.payment_symbol)).otherwise(symbol)


def payment_quotes(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    return prices.where(after_start("hour", cfg) & (F.col("symbol") == F.lit(cfg.price_symbol)))


def hourly_prices(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    return (
        payment_quotes(prices, cfg)
        .groupBy(normalize_symbol(F.col("symbol"), cfg).alias("symbol"), "hour", "token_address", "decimals")
        .agg(F.avg("price").alias("avg_token_price_usd"))
    )


def multi_priced_hours(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """Hours with more than one grouped price row, which multiply ticket volume."""
    return (
        hourly_prices(prices, cfg)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.min("avg_token_price_usd").alias("min_price"),
            F.max("avg_token_price_usd").alias("max_price"),
        )
        .where(F.col("price_rows") > 1)
    )


def latest_prices(hours: DataFrame, prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """The payment token's mean price in the latest quoted hour up to each of ``hours``.

    ``hours`` has a column ``hour``. Returns ``price_hour`` and ``price``, one row per
    different hour; the price is null before the first quote. Quotes and hours
    are brought to one row an hour first, so the ordered pass over them is
    bounded by the calendar.
    """
    quotes = prices.where(F.col("symbol") == F.lit(cfg.price_symbol)).groupBy("hour").agg(F.avg("price").alias("price"))
    wanted = hours.select("hour").distinct().select("hour", F.lit(None).cast("double").alias("price"), F.lit(True).alias("wanted"))
    known = quotes.withColumn("wanted", F.lit(False)).unionByName(wanted).groupBy("hour").agg(
        F.max("price").alias("price"), F.max("wanted").alias("wanted"))
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.withColumn("price", F.last("price", ignorenulls=True).over(upto)).where("wanted").select(
        F.col("hour").alias("price_hour"), "price")


def quoted_hours(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """Distinct hours after the start with a payment-token quote."""
    return payment_quotes(prices, cfg).select("hour").distinct()


def price_gap_hours(prices: DataFrame, logs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Whole hours after the start, up to the last log's hour, without a payment-token quote.

    The candidate hours are generated from the time span (one row per hour,
    in chunks spread over tasks) and anti-joined with the quoted hours.
    """
    first = start_instant(cfg) + F.expr("INTERVAL 1 HOUR")
    last = logs.agg(F.date_trunc("hour", F.max("block_timestamp")).alias("last"))
    spans = last.select(
        ((F.unix_seconds("last") - F.unix_seconds(first)) / 3600 + 1).cast("long").alias("hours")
    )
    hours = explode_range(spans, "hours", "i").select(
        F.timestamp_seconds(F.unix_seconds(first) + F.col("i") * 3600).alias("hour")
    )
    quoted = prices.where(F.col("symbol") == F.lit(cfg.price_symbol)).select("hour").distinct()
    return hours.join(quoted, "hour", "left_anti")

"""Period views of the daily reports: headline numbers and chart series.

The daily reports are computed over the whole history first; a period then
selects rows by day, so running means keep their full-history values. Series
sum the report columns the way a stacked bar chart totals them, which keeps
the report's own counting: a transaction spanning two events or contracts is
counted in each, and a fee counts once per log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainpulse.operators.periods import PERIOD_LABELS, each_period, filter_period
from chainpulse.plans.gas import RATIO


def gas_for_period(gas: DataFrame, label: str, as_of: dt.date) -> DataFrame:
    return filter_period(gas, label, as_of).orderBy("tx_dt")


def tickets_for_period(tickets: DataFrame, label: str, as_of: dt.date) -> DataFrame:
    return filter_period(tickets, label, as_of).orderBy("tx_dt")


def buyers_for_period(buyers: DataFrame, label: str, as_of: dt.date) -> DataFrame:
    return filter_period(buyers, label, as_of).orderBy("tx_dt")


def txs_by_day(gas: DataFrame, label: str, as_of: dt.date, by: str) -> DataFrame:
    """Transactions per day and ``by`` (event_name or contract_address)."""
    return filter_period(gas, label, as_of).groupBy("tx_dt", by).agg(
        F.sum("tot_txs_count").alias("total_txs")
    )


def fees_by_day(gas: DataFrame, label: str, as_of: dt.date, by: str) -> DataFrame:
    """Gas fees per day and ``by`` (event_name or contract_address)."""
    return filter_period(gas, label, as_of).groupBy("tx_dt", by).agg(
        F.sum("tot_eth_fee").alias("total_fee")
    )


def fee_ratio_by_event(gas: DataFrame, label: str, as_of: dt.date) -> DataFrame:
    """The sum (not the mean) of the per-row fee ratios of each event name."""
    return filter_period(gas, label, as_of).groupBy("event_name").agg(
        F.sum(RATIO).alias("avg_eth_gas_fee_by_event")
    )


def _sale_rows(gas: DataFrame, label: str, as_of: dt.date, sale_event: str) -> DataFrame:
    return filter_period(gas, label, as_of).where(F.col("event_name") == F.lit(sale_event))


def sale_fee_daily_mean(gas: DataFrame, label: str, as_of: dt.date, sale_event: str) -> DataFrame:
    """Per day, the unweighted mean over contracts of the sale-event fee ratio."""
    return _sale_rows(gas, label, as_of, sale_event).groupBy("tx_dt").agg(
        F.avg(RATIO).alias("ma_eth_gas_fee")
    )


def sale_fee_daily_mean_rows(gas: DataFrame, label: str, as_of: dt.date, sale_event: str) -> DataFrame:
    """Each sale-event row with its day's mean fee ratio attached."""
    rows = _sale_rows(gas, label, as_of, sale_event)
    means = sale_fee_daily_mean(gas, label, as_of, sale_event)
    # One row per calendar day of the period.
    return rows.join(F.broadcast(means), "tx_dt").select(
        "tx_dt", "contract_address", "tot_txs_count", "tot_eth_fee", RATIO, "ma_eth_gas_fee"
    )


def period_headlines(spark: SparkSession, gas: DataFrame, tickets: DataFrame, buyers: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """The five headline numbers for each of the six periods on run day ``as_of``."""
    labels = spark.createDataFrame([(p,) for p in PERIOD_LABELS], "period string")
    g = each_period(gas, as_of).groupBy("period").agg(
        F.sum("tot_txs_count").alias("total_transactions"),
        F.sum("tot_eth_fee").alias("total_gas_fee"),
    )
    t = each_period(tickets, as_of).groupBy("period").agg(
        F.sum("daily_eth_volume_tickets_sold").alias("total_ticket_eth"),
        F.sum("daily_usd_volume_tickets_sold").alias("total_ticket_usd"),
    )
    b = each_period(buyers, as_of).groupBy("period").agg(
        F.avg("num_active_users").alias("avg_daily_buyers")
    )
    zero_eth = F.lit(0).cast("decimal(38,18)")
    return (
        labels.join(g, "period", "left").join(t, "period", "left").join(b, "period", "left")
        .select(
            "period",
            F.coalesce("total_transactions", F.lit(0).cast("long")).alias("total_transactions"),
            F.coalesce("total_gas_fee", zero_eth).alias("total_gas_fee"),
            F.coalesce("total_ticket_eth", zero_eth).alias("total_ticket_eth"),
            F.coalesce("total_ticket_usd", F.lit(0.0)).alias("total_ticket_usd"),
            "avg_daily_buyers",
        )
    )


MEASURES = ("tot_txs_count", "tot_eth_fee", "daily_eth_volume_tickets_sold", "daily_usd_volume_tickets_sold", "num_active_users")


def daily_totals(gas: DataFrame, tickets: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per day with the dashboard's five figures, null where a report lacks the day."""
    per_day = gas.groupBy("tx_dt").agg(F.sum("tot_txs_count").alias("tot_txs_count"), F.sum("tot_eth_fee").alias("tot_eth_fee"))
    return per_day.join(tickets, "tx_dt", "full").join(buyers, "tx_dt", "full").select("tx_dt", *MEASURES)


def weekly_moving_means(totals: DataFrame) -> DataFrame:
    """Means of the daily figures over the seven calendar days up to each day.

    Days without activity count as zero; the first six rows average the days there are.
    """
    days = totals.agg(F.min("tx_dt").alias("first"), F.max("tx_dt").alias("last")).where(F.col("first").isNotNull())
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("tx_dt"))
    filled = calendar.join(totals, "tx_dt", "left").select(
        "tx_dt", *(F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in MEASURES))
    week = Window.orderBy("tx_dt").rowsBetween(-6, Window.currentRow)
    names = ("mean_txs", "mean_eth_fee", "mean_ticket_eth", "mean_ticket_usd", "mean_buyers")
    return filled.select("tx_dt", *(F.avg(x).over(week).alias(name) for x, name in zip(MEASURES, names)))

"""Paying buyers of the application's entries.

A sale log counts when its transaction carried ETH (paid is a property of the
transaction, not of one entry). Buyers are compared exactly, case kept, and a
missing buyer is one value of its own. The daily count is the number of
distinct (day, buyer) pairs; its running mean covers all days up to the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.operators.components import connected_components
from chainpulse.operators.contracts import sale_logs
from chainpulse.operators.periods import PERIOD_LABELS, each_period
from chainpulse.operators.sizing import materialize
from chainpulse.plans.gas import transactions_after_start


def paid_transactions(txs: DataFrame, cfg: AppConfig) -> DataFrame:
    return transactions_after_start(txs, cfg).where(F.col("eth_value") > 0)


def paid_sale_logs(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Sale logs paired with every paid landed row of their transaction."""
    paid = paid_transactions(txs, cfg).select("tx_hash", "eth_value")
    return sale_logs(tracked, cfg).join(paid, "tx_hash", "inner").select(
        "tx_hash", "event_index", "tx_dt", "contract_address", "buyer", "eth_value"
    )


def paid_sales(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Distinct (transaction, day, buyer) of sale logs with at least one paid transaction row.

    Sale logs are reduced to distinct keys before the semi-join (map-side), so a
    transaction with a huge share of all sale logs reaches the join as a few rows.
    """
    keys = sale_logs(tracked, cfg).select("tx_hash", "tx_dt", "buyer").distinct()
    paid = paid_transactions(txs, cfg).select("tx_hash").distinct()
    return keys.join(paid, "tx_hash", "left_semi")


def daily_buyer_pairs(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Distinct (day, buyer) pairs of paid sales."""
    return paid_sales(tracked, txs, cfg).select("tx_dt", "buyer").distinct()


def with_running_buyers(per_day: DataFrame) -> DataFrame:
    """Attach the cumulative mean of a one-row-per-day count (the table is calendar-bounded)."""
    upto = Window.orderBy("tx_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "tx_dt", "num_active_users",
        F.avg("num_active_users").over(upto).alias("avg_num_active_users"),
    )


def daily_buyers(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    per_day = daily_buyer_pairs(tracked, txs, cfg).groupBy("tx_dt").agg(
        F.count(F.lit(1)).alias("num_active_users")
    )
    return with_running_buyers(per_day)


def buyer_retention(pairs: DataFrame) -> DataFrame:
    """Monthly cohorts of buyers by their first purchase, and how many are active in later months.

    ``pairs`` are the distinct (day, buyer) pairs; missing buyers are left out. A
    buyer has no more active months than the calendar, so they travel as one
    list, and everything after that is one row per cohort and month.
    """
    month = F.trunc("tx_dt", "month")
    per_buyer = pairs.where(F.col("buyer").isNotNull()).groupBy("buyer").agg(F.collect_set(month).alias("months"))
    active = per_buyer.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"),
    ).agg(F.count(F.lit(1)).alias("active_buyers"))
    # Everyone in a cohort is active in its first month.
    first = F.max(F.when(F.col("months_later") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_later", first.alias("cohort_buyers"), "active_buyers",
        (F.col("active_buyers") / first).alias("retention"))


def linked_buyers(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """Buyers grouped by who paid for them, directly or through others.

    A paid sale links its buyer to the sender of the transaction. Returns one row
    per buyer with its group's smallest address and number of buyers.
    """
    payers = paid_transactions(txs, cfg).select("tx_hash", "from_address").distinct()
    sales = sale_logs(tracked, cfg).where(F.col("buyer").isNotNull()).select("tx_hash", "buyer").distinct()
    links = materialize(sales.join(payers, "tx_hash").select(F.col("buyer").alias("a"), F.col("from_address").alias("b")).distinct())
    found = connected_components(links)
    buyers = links.select(F.col("a").alias("node")).distinct().withColumn("buys", F.lit(1))
    # Buyers who only pay for themselves have no link to another address.
    grouped = materialize(found.join(buyers, "node", "full").select(
        "node", F.coalesce("component", "node").alias("component"), "buys"))
    groups = materialize(grouped.groupBy("component").agg(F.min("node").alias("group_id"), F.count("buys").alias("group_buyers")))
    return grouped.where("buys = 1").join(groups, "component").select(F.col("node").alias("buyer"), "group_id", "group_buyers")


# Sketches of 2^14 hashes: up to that many buyers are counted exactly, more with a
# standard error of 0.8%.
SKETCH_SIZE = 14


def daily_buyer_sketches(tracked: DataFrame, txs: DataFrame, cfg: AppConfig) -> DataFrame:
    """One small summary per day of who bought, which can be merged over any days."""
    buyers = paid_sales(tracked, txs, cfg).where(F.col("buyer").isNotNull())
    return buyers.groupBy("tx_dt").agg(F.theta_sketch_agg("buyer", SKETCH_SIZE).alias("buyers"))


def distinct_buyers_by_period(sketches: DataFrame, as_of: dt.date) -> DataFrame:
    """The number of different buyers in each reporting period, from the days' summaries alone."""
    counted = each_period(sketches, as_of).groupBy("period").agg(
        F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE)).alias("buyers"))
    labels = sketches.sparkSession.createDataFrame([(label,) for label in PERIOD_LABELS], "period string")
    return labels.join(counted, "period", "left").select("period", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))

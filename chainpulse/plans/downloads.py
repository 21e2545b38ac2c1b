"""The dashboard from downloaded result pages, and how they compare with our own reports.

A download is usable when all its rows have landed and its query was asked with
the dashboard's own start, sender and roles; of those the latest one counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.config import AppConfig
from chainpulse.operators.contracts import tracked_logs
from chainpulse.operators.sizing import materialize
from chainpulse.plans.buyers import daily_buyers
from chainpulse.plans.gas import daily_gas_groups
from chainpulse.plans.reports import MEASURES
from chainpulse.plans.tickets import daily_tickets
from chainpulse.sources.pages import ingest_pages

# The figures that each kind of result holds.
KIND_MEASURES = {"txs_and_gas": MEASURES[:2], "tickets": MEASURES[2:4], "users": MEASURES[4:]}
_WHOLE = ("tot_txs_count", "num_active_users")
_TOLERANCE = 0.000001


def _records(pages: DataFrame) -> DataFrame:
    """All landed records as (query_kind, query_id, tx_dt) and the five figures, null where a kind lacks one."""
    def figures(kind: str) -> DataFrame:
        own = KIND_MEASURES[kind]
        return ingest_pages(pages, kind).select(F.lit(kind).alias("query_kind"), "query_id", "tx_dt", *(
            (F.col(x) if x in own else F.lit(None)).cast("long" if x in _WHOLE else "double").alias(x) for x in MEASURES))

    return reduce(DataFrame.unionByName, map(figures, KIND_MEASURES))


def used_results(pages: DataFrame, records: DataFrame, asked: DataFrame, cfg: AppConfig) -> DataFrame:
    """Per kind the latest complete result that fits the dashboard: ``query_kind``, ``query_id``, ``submitted_at``."""
    expected = pages.groupBy("query_kind", "query_id").agg(
        F.max(F.struct("fetched_at", "total_rows")).getField("total_rows").alias("total_rows"))
    landed = records.groupBy("query_kind", "query_id").agg(F.count(F.lit(1)).alias("rows"))

    def is_set(roles: tuple[str, ...]) -> Column:
        return F.array_sort(F.array_distinct("roles")) == F.array(*map(F.lit, sorted(set(roles))))

    fits = F.when(F.col("query_kind") == "tickets", is_set(cfg.sales_roles)).when(
        F.col("query_kind").isin("txs_and_gas", "users"), is_set(cfg.activity_roles))
    latest = F.max(F.struct("submitted_at", "query_id"))
    return (
        expected.join(landed, ["query_kind", "query_id"], "left").where(F.coalesce("rows", F.lit(0)) == F.col("total_rows"))
        .join(asked, "query_id")
        .where((F.col("start_date") == F.lit(cfg.start.date())) & (F.col("sender") == F.lit(cfg.admin_sender)) & fits)
        .groupBy("query_kind").agg(latest.alias("latest")).select("query_kind", "latest.query_id", "latest.submitted_at"))


def downloaded_totals(pages: DataFrame, asked: DataFrame, cfg: AppConfig) -> tuple[DataFrame, DataFrame]:
    """The daily figures of the used results, and these results."""
    records = materialize(_records(pages))
    used = materialize(used_results(pages, records, asked, cfg))
    # At most one row per kind.
    rows = records.join(F.broadcast(used), ["query_kind", "query_id"]).where(F.col("tx_dt").isNotNull())
    return rows.groupBy("tx_dt").agg(*(F.sum(x).alias(x) for x in MEASURES)), used


def _long(totals: DataFrame, value: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per day and figure that has a value."""
    each = F.array(*(F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias(value)) for x in measures))
    return totals.select("tx_dt", F.inline(each)).where(F.col(value).isNotNull())


def _equal(a: str, b: str) -> Column:
    close = F.abs(F.col(a) - F.col(b)) <= _TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(close, F.col(a).isNull() & F.col(b).isNull())


def report_reconciliation(pages: DataFrame, asked: DataFrame, own: DataFrame, logs: DataFrame, txs: DataFrame,
                          transfers: DataFrame, prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """Compare downloaded figures with our own, day by day, and name the reason for each difference.

    ``own`` has our daily figures over all rows. To tell late rows from real
    differences, each report is also built from the rows that had landed when its
    download was asked for.
    """
    totals, used = downloaded_totals(pages, asked, cfg)
    results = {row["query_kind"]: row["submitted_at"].astimezone(dt.timezone.utc) for row in used.collect()}
    rows = _long(totals, "downloaded").join(_long(own, "own"), ["tx_dt", "measure"], "full")
    then, recent, missing = None, F.lit(False), []
    for kind, measures in KIND_MEASURES.items():
        if kind not in results:
            missing += measures
            continue
        recent = recent | (F.col("measure").isin(*measures) & (F.col("tx_dt") >= F.lit(results[kind].date())))
        landed = [x.where(F.col("_inserted_timestamp") <= F.lit(results[kind])) for x in (logs, txs, transfers)]
        tracked = tracked_logs(landed[0], cfg, cfg.sales_roles if kind == "tickets" else cfg.activity_roles)
        report = {
            "txs_and_gas": lambda: daily_gas_groups(tracked, landed[1], cfg).groupBy("tx_dt").agg(
                *(F.sum(x).alias(x) for x in MEASURES[:2])),
            "tickets": lambda: daily_tickets(tracked, landed[2], prices, cfg),
            "users": lambda: daily_buyers(tracked, landed[1], cfg),
        }[kind]()
        known = _long(report, "own_then", measures)
        then = known if then is None else then.unionByName(known)
    rows = rows.withColumn("own_then", F.lit(None).cast("double")) if then is None else rows.join(then, ["tx_dt", "measure"], "left")
    finding = (
        F.when(F.col("measure").isin(*missing), "no result").when(recent, "too recent")
        .when(_equal("downloaded", "own"), "equal").when(_equal("downloaded", "own_then"), "late rows")
        .when(F.col("downloaded").isNull(), "only own").when(F.col("own").isNull(), "only downloaded").otherwise("different"))
    return rows.select("tx_dt", "measure", "downloaded", "own", finding.alias("finding"))

"""Runnable jobs: each takes a Spark session and the folder of source tables.

These are the entry points a scheduler calls. Each reads the sources with
their declared schemas, builds one report with the plans of this package and
returns it as a DataFrame (nothing is collected). Jobs that the dashboard
caches per run day store their result as a dated snapshot under the shared
working folder (``spark.checkpoint.dir``) and reuse it on rerun.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.config import DEFAULT_CONFIG, AppConfig
from chainpulse.functions.payload import payload_fields
from chainpulse.functions.time import as_date
from chainpulse.operators import contracts as C
from chainpulse.operators.distinct import estimated_distinct
from chainpulse.operators.quarantine import event_log_rejects
from chainpulse.operators.sizing import materialize
from chainpulse.plans import buyers as B
from chainpulse.plans import cash, downloads
from chainpulse.plans import gas as G
from chainpulse.plans import prices as P
from chainpulse.plans import reports as R
from chainpulse.plans import tickets as TK
from chainpulse.plans.recorded import recorded_query_answers
from chainpulse.sources import index_feed as IF
from chainpulse.sources import pages as PG
from chainpulse.sources.csv_io import read_csv_by_name, write_csv
from chainpulse.sources.schemas import DAILY_BUYERS, DAILY_GAS, DAILY_TICKETS
from chainpulse.sources.snapshots import daily_snapshot
from chainpulse.sources.tables import Sources, open_sources, table_fingerprint, work_dir

# Run day used when a caller gives none: the last day of the landed history.
DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_PERIOD = "All time"


def _key(src: Sources, cfg: AppConfig, *extra: str) -> str:
    text = "|".join([os.path.abspath(src.source_dir), cfg.digest(), *extra])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


# ----------------------------------------------------------------- discovery

def role_markers_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return C.role_markers(open_sources(spark, source_dir).event_logs, cfg)


def tracked_contracts_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return C.tracked_contracts(open_sources(spark, source_dir).event_logs, cfg)


def tracked_logs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Activity-set logs with ``raffle_id`` = ``<contract>_<raffleId>`` (null without a raffle)."""
    return C.with_raffle_id(_tracked(open_sources(spark, source_dir), cfg))


def tracked_sales_logs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return _sales_tracked(open_sources(spark, source_dir), cfg)


def tracked_sale_logs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return C.sale_logs(_tracked(src, cfg), cfg).select(
        "tx_hash", "event_index", "block_timestamp", "contract_address", "tx_dt",
        "raffle_id_text", "buyer",
    )


def parse_decoded_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_fields(open_sources(spark, source_dir).event_logs)


def event_log_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unreadable logs to the quarantine table of this source and return it."""
    src = open_sources(spark, source_dir)
    stamp = table_fingerprint(spark, source_dir, "event_logs")
    target = f"{work_dir(spark).rstrip('/')}/quarantine/event_logs/key={_key(src, DEFAULT_CONFIG, stamp)}"
    return _store_once(spark, target, lambda: event_log_rejects(src.event_logs))


def _store_once(spark: SparkSession, target: str, build) -> DataFrame:
    """Store ``build()`` as a new attempt under ``target`` unless a complete one exists."""
    from chainpulse.sources.snapshots import store_once

    return store_once(spark, target, build)


# ----------------------------------------------------------------- gas

def _contracts(src: Sources, cfg: AppConfig) -> DataFrame:
    """Both role sets from one pass over the markers.

    Stored in the working folder under a fingerprint of the event logs (size,
    file count and modification time) and the configuration, so the reports of
    one run share a single scan, and new data gets a new discovery.
    """
    key = ("contracts", cfg)
    if key not in src.memo:
        spark = src.spark
        folder = (
            f"{work_dir(spark).rstrip('/')}/discovery/"
            f"key={_key(src, cfg, table_fingerprint(spark, src.source_dir, 'event_logs'))}"
        )
        src.memo[key] = _store_once(spark, folder, lambda: C.tracked_contracts(src.event_logs, cfg))
    return src.memo[key]


def _tracked(src: Sources, cfg: AppConfig, role_set: str = "activity") -> DataFrame:
    found = _contracts(src, cfg).where(F.col("role_set") == role_set)
    keys = C.contract_keys(found, stored=True)
    return C.logs_of_keys(src.event_logs, keys, cfg).select(*C.LOG_COLUMNS)


def _sales_tracked(src: Sources, cfg: AppConfig) -> DataFrame:
    return _tracked(src, cfg, "sales")


def logs_with_transactions_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.logs_with_transactions(_tracked(src, cfg), src.chain_transactions, cfg)


def daily_gas_report(src: Sources, cfg: AppConfig = DEFAULT_CONFIG, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily gas report, stored as the snapshot of run day ``as_of``."""
    spark = src.spark
    return daily_snapshot(
        spark, f"{work_dir(spark).rstrip('/')}/snapshots", "txs_and_gas", _key(src, cfg), as_of,
        lambda: G.daily_gas(_tracked(src, cfg), src.chain_transactions, cfg), DAILY_GAS,
    )


def daily_tickets_report(src: Sources, cfg: AppConfig = DEFAULT_CONFIG, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    spark = src.spark
    return daily_snapshot(
        spark, f"{work_dir(spark).rstrip('/')}/snapshots", "tickets", _key(src, cfg), as_of,
        lambda: TK.daily_tickets(_sales_tracked(src, cfg), src.eth_transfers, src.token_prices, cfg),
        DAILY_TICKETS,
    )


def daily_buyers_report(src: Sources, cfg: AppConfig = DEFAULT_CONFIG, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    spark = src.spark
    return daily_snapshot(
        spark, f"{work_dir(spark).rstrip('/')}/snapshots", "users", _key(src, cfg), as_of,
        lambda: B.daily_buyers(_tracked(src, cfg), src.chain_transactions, cfg), DAILY_BUYERS,
    )


def daily_gas_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return daily_gas_report(open_sources(spark, source_dir), cfg, as_of_date(as_of))


def daily_tickets_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                      cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return daily_tickets_report(open_sources(spark, source_dir), cfg, as_of_date(as_of))


def daily_buyers_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return daily_buyers_report(open_sources(spark, source_dir), cfg, as_of_date(as_of))


def as_of_date(value: dt.date | str) -> dt.date:
    return as_date(value)


def daily_gas_fee_once_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.daily_gas_fee_once(_tracked(src, cfg), src.chain_transactions, cfg)


def daily_failed_gas_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.daily_failed_gas(_tracked(src, cfg), src.chain_transactions, cfg)


def daily_unique_txs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.daily_unique_txs(_tracked(src, cfg), src.chain_transactions, cfg)


def contract_activity_summary_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.contract_activity_summary(_tracked(src, cfg), src.chain_transactions, cfg)


def fee_fanout_audit_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.fee_fanout_audit(_tracked(src, cfg), src.chain_transactions, cfg)


def sales_without_transaction_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return G.sales_without_transaction(_tracked(src, cfg), src.chain_transactions, cfg)


def approx_daily_gas_txs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily gas for readers that accept estimated transaction counts.

    The fees need logs and transactions joined by hash. After that a group has
    one row per transaction, so its exact count costs nothing more and an
    estimate would only be worse.
    """
    src = open_sources(spark, source_dir)
    return G.daily_gas(_tracked(src, cfg), src.chain_transactions, cfg)


# ----------------------------------------------------------------- buyers

def paid_sale_logs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return B.paid_sale_logs(_tracked(src, cfg), src.chain_transactions, cfg)


def daily_buyer_pairs_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return B.daily_buyer_pairs(_tracked(src, cfg), src.chain_transactions, cfg)


def approx_daily_buyers_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    paid = materialize(B.paid_sales(_tracked(src, cfg), src.chain_transactions, cfg).select("tx_dt", "buyer"))
    per_day = estimated_distinct(paid, ["tx_dt"], "buyer", "num_active_users", count_null=True)
    return B.with_running_buyers(per_day)


def approx_buyers_per_contract_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    sales = materialize(C.sale_logs(_tracked(src, cfg), cfg).select("contract_address", "buyer"))
    logs = sales.groupBy("contract_address").agg(F.count(F.lit(1)).alias("sale_logs"))
    buyers = estimated_distinct(sales, ["contract_address"], "buyer", "buyers")
    return logs.join(buyers, "contract_address").select("contract_address", "buyers", "sale_logs")


def buyer_retention_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return B.buyer_retention(daily_buyer_pairs_job(spark, source_dir, cfg))


def linked_buyers_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return B.linked_buyers(_tracked(src, cfg), src.chain_transactions, cfg)


def distinct_buyers_by_period_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                                  cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Different buyers per period, from daily summaries stored once for these sources."""
    src = open_sources(spark, source_dir)
    stamps = [table_fingerprint(spark, source_dir, name) for name in ("event_logs", "chain_transactions")]
    folder = f"{work_dir(spark).rstrip('/')}/buyer_sketches/key={_key(src, cfg, *stamps)}"
    sketches = _store_once(spark, folder, lambda: B.daily_buyer_sketches(_tracked(src, cfg), src.chain_transactions, cfg))
    return B.distinct_buyers_by_period(sketches, as_date(as_of))


# ----------------------------------------------------------------- prices and tickets

def hourly_prices_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return P.hourly_prices(open_sources(spark, source_dir).token_prices, cfg)


def multi_priced_hours_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return P.multi_priced_hours(open_sources(spark, source_dir).token_prices, cfg)


def price_gap_hours_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return P.price_gap_hours(src.token_prices, src.event_logs, cfg)


def ticket_sales_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TK.ticket_sales(_sales_tracked(src, cfg), src.eth_transfers, src.token_prices, cfg)


def raffle_sales_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TK.raffle_sales(_sales_tracked(src, cfg), src.eth_transfers, src.token_prices, cfg)


def buyer_spend_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TK.buyer_spend(_sales_tracked(src, cfg), src.eth_transfers, src.token_prices, cfg)


def top_buyers_job(spark: SparkSession, source_dir: str, n: int = 100, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return TK.top_buyers(buyer_spend_job(spark, source_dir, cfg), n)


def ticket_fanout_audit_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TK.ticket_fanout_audit(_sales_tracked(src, cfg), src.eth_transfers, src.token_prices, cfg)


def unpriced_sales_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TK.unpriced_sales(_sales_tracked(src, cfg), src.token_prices, cfg)


def _sales_keys(src: Sources, cfg: AppConfig) -> DataFrame:
    return C.contract_keys(_contracts(src, cfg).where(F.col("role_set") == "sales"), stored=True)


def daily_contract_cash_flow_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return cash.contract_cash_flow(_sales_keys(src, cfg), src.eth_transfers, src.token_prices, cfg)


def sale_payments_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return cash.sale_payments(src.event_logs, _sales_keys(src, cfg), src.eth_transfers, src.token_prices, cfg)


# ----------------------------------------------------------------- sentiment feed

def ingest_index_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return IF.ingest_index_feed(open_sources(spark, source_dir).index_responses)


def index_feed_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rejected responses and readings to the feed's quarantine table and return it."""
    src = open_sources(spark, source_dir)
    stamp = table_fingerprint(spark, source_dir, "index_responses")
    target = f"{work_dir(spark).rstrip('/')}/quarantine/index_feed/key={_key(src, DEFAULT_CONFIG, stamp)}"
    return _store_once(spark, target, lambda: IF.index_feed_rejects(src.index_responses))


def sentiment_series_job(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    return IF.sentiment_series(open_sources(spark, source_dir).index_responses, n)


def sentiment_daily_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return IF.settled_readings(open_sources(spark, source_dir).index_responses)


def daily_gas_with_sentiment_job(spark: SparkSession, source_dir: str,
        as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    per_day = daily_gas_report(src, cfg, as_date(as_of)).groupBy("tx_dt").agg(
        F.sum("tot_txs_count").alias("total_txs"), F.sum("tot_eth_fee").alias("total_fee"),
    )
    # The daily index has one row per calendar day.
    index = F.broadcast(IF.daily_index(src.index_responses))
    return per_day.join(index, "tx_dt", "left").select("tx_dt", "total_txs", "total_fee", "index_value")


def daily_tickets_with_sentiment_job(spark: SparkSession, source_dir: str,
        as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    index = F.broadcast(IF.daily_index(src.index_responses))
    return daily_tickets_report(src, cfg, as_date(as_of)).join(index, "tx_dt", "left").select(
        "tx_dt", "daily_eth_volume_tickets_sold", "daily_usd_volume_tickets_sold", "index_value"
    )


# ----------------------------------------------------------------- result pages

def ingest_user_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return PG.ingest_pages(open_sources(spark, source_dir).result_pages, "users")


def ingest_gas_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return PG.ingest_pages(open_sources(spark, source_dir).result_pages, "txs_and_gas")


def ingest_ticket_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return PG.ingest_pages(open_sources(spark, source_dir).result_pages, "tickets")


def result_page_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return PG.result_page_gaps(open_sources(spark, source_dir).result_pages)


def dashboard_from_result_pages_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return downloads.downloaded_totals(src.result_pages, src.result_queries, cfg)[0]


def _daily_totals(src: Sources, cfg: AppConfig, as_of: dt.date) -> DataFrame:
    return R.daily_totals(daily_gas_report(src, cfg, as_of), daily_tickets_report(src, cfg, as_of), daily_buyers_report(src, cfg, as_of))


def report_reconciliation_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                              cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Downloaded against own figures; our own are the snapshots of run day ``as_of``."""
    src = open_sources(spark, source_dir)
    return downloads.report_reconciliation(
        src.result_pages, src.result_queries, _daily_totals(src, cfg, as_date(as_of)),
        src.event_logs, src.chain_transactions, src.eth_transfers, src.token_prices, cfg)


def recorded_query_answers_job(spark: SparkSession, source_dir: str, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return recorded_query_answers(
        src.result_queries, src.event_logs, src.chain_transactions, src.eth_transfers, src.token_prices, cfg)


def weekly_moving_means_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                            cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.weekly_moving_means(_daily_totals(open_sources(spark, source_dir), cfg, as_date(as_of)))


# ----------------------------------------------------------------- period views

def _period_args(label: str, as_of: dt.date | str) -> tuple[str, dt.date]:
    return label, as_date(as_of)


def gas_for_period_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                       as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return R.gas_for_period(daily_gas_report(src, cfg, as_date(as_of)), *_period_args(label, as_of))


def tickets_for_period_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                           as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return R.tickets_for_period(daily_tickets_report(src, cfg, as_date(as_of)), *_period_args(label, as_of))


def buyers_for_period_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                          as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    return R.buyers_for_period(daily_buyers_report(src, cfg, as_date(as_of)), *_period_args(label, as_of))


def txs_by_day_event_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                         as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.txs_by_day(gas, *_period_args(label, as_of), by="event_name")


def txs_by_day_contract_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                            as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.txs_by_day(gas, *_period_args(label, as_of), by="contract_address")


def fees_by_day_event_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                          as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.fees_by_day(gas, *_period_args(label, as_of), by="event_name")


def fees_by_day_contract_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                             as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.fees_by_day(gas, *_period_args(label, as_of), by="contract_address")


def fee_ratio_by_event_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                           as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.fee_ratio_by_event(gas, *_period_args(label, as_of))


def sale_fee_daily_mean_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                            as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.sale_fee_daily_mean(gas, *_period_args(label, as_of), cfg.sale_event)


def sale_fee_daily_mean_rows_job(spark: SparkSession, source_dir: str, label: str = DEFAULT_PERIOD,
                                 as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    gas = daily_gas_report(open_sources(spark, source_dir), cfg, as_date(as_of))
    return R.sale_fee_daily_mean_rows(gas, *_period_args(label, as_of), cfg.sale_event)


def period_headlines_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    src = open_sources(spark, source_dir)
    day = as_date(as_of)
    return R.period_headlines(
        spark, daily_gas_report(src, cfg, day), daily_tickets_report(src, cfg, day), daily_buyers_report(src, cfg, day), day
    )


def dashboard_refresh_job(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                          cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build or reuse the three dated snapshots of run day ``as_of``; report their sizes."""
    src = open_sources(spark, source_dir)
    day = as_date(as_of)
    built = [
        ("txs_and_gas", daily_gas_report(src, cfg, day)),
        ("tickets", daily_tickets_report(src, cfg, day)),
        ("users", daily_buyers_report(src, cfg, day)),
    ]
    out = None
    for name, snap in built:
        row = snap.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(day).alias("as_of"), F.col("rows")
        )
        out = row if out is None else out.unionByName(row)
    return out


# ----------------------------------------------------------------- CSV

def daily_gas_csv_export_job(spark: SparkSession, source_dir: str,
        as_of: dt.date | str = DEFAULT_AS_OF, cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export the daily gas report as headered CSV and read the export back by header name."""
    import uuid

    src = open_sources(spark, source_dir)
    target = f"{work_dir(spark).rstrip('/')}/exports/txs_and_gas/{uuid.uuid4().hex}"
    write_csv(daily_gas_report(src, cfg, as_date(as_of)), target)
    return read_csv_by_name(spark, target, DAILY_GAS)


# ----------------------------------------------------------------- incremental refresh

def _refresh_all(spark: SparkSession, source_dir: str, report, cfg: AppConfig, steps: int,
                 fact_tables: tuple[str, ...]) -> DataFrame:
    """Catch a stored report up with the landed rows, in ``steps`` runs over the landing span."""
    from chainpulse.plans import incremental as INC

    src = open_sources(spark, source_dir)
    root = f"{work_dir(spark).rstrip('/')}/tables/{report.name}/key={_key(src, cfg)}"
    store = INC.UpsertStore(spark, root, report.schema)
    tables = [src.table(name) for name in fact_tables]
    table = store.table()
    for cutoff in INC.landing_cutoffs(tables, steps):
        table = INC.refresh(spark, store, report, cfg, src.event_logs, src.chain_transactions,
                            src.eth_transfers, src.token_prices, cutoff)
    return table


def incremental_daily_gas_job(spark: SparkSession, source_dir: str, steps: int = 4,
                              cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    from chainpulse.plans.incremental import DAILY_GAS_REPORT

    return _refresh_all(spark, source_dir, DAILY_GAS_REPORT, cfg, steps, ("event_logs", "chain_transactions"))


def incremental_daily_tickets_job(spark: SparkSession, source_dir: str, steps: int = 4,
                                  cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    from chainpulse.plans.incremental import DAILY_TICKETS_REPORT

    return _refresh_all(spark, source_dir, DAILY_TICKETS_REPORT, cfg, steps, ("event_logs", "eth_transfers"))


def incremental_daily_buyers_job(spark: SparkSession, source_dir: str, steps: int = 4,
                                 cfg: AppConfig = DEFAULT_CONFIG) -> DataFrame:
    from chainpulse.plans.incremental import DAILY_BUYERS_REPORT

    return _refresh_all(spark, source_dir, DAILY_BUYERS_REPORT, cfg, steps, ("event_logs", "chain_transactions"))

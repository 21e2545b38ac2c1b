"""Incremental refresh: catch-up equals the full report, reruns change nothing,
and a run that stopped before logging its cut-off is redone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainpulse import jobs
from chainpulse.config import DEFAULT_CONFIG as CFG
from chainpulse.plans import incremental as INC
from chainpulse.sources.tables import open_sources


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("report,full", [
    (INC.DAILY_GAS_REPORT, jobs.daily_gas_job),
    (INC.DAILY_TICKETS_REPORT, jobs.daily_tickets_job),
    (INC.DAILY_BUYERS_REPORT, jobs.daily_buyers_job),
])
def test_catch_up_equals_full_report_and_reruns_are_noops(spark, small, tmp_path, report, full):
    src = open_sources(spark, small)
    store = INC.UpsertStore(spark, str(tmp_path / report.name), report.schema)
    tables = [src.event_logs, src.chain_transactions, src.eth_transfers]
    cutoffs = INC.landing_cutoffs(tables, 3)
    for cut in cutoffs:
        INC.refresh(spark, store, report, CFG, src.event_logs, src.chain_transactions,
                    src.eth_transfers, src.token_prices, cut)
    assert store.last_run()[0] == 3
    assert _rows(store.table()) == _rows(full(spark, small))
    INC.refresh(spark, store, report, CFG, src.event_logs, src.chain_transactions,
                src.eth_transfers, src.token_prices, cutoffs[-1])
    assert store.last_run()[0] == 3


def test_a_run_without_a_log_entry_is_redone(spark, small, tmp_path):
    src = open_sources(spark, small)
    report = INC.DAILY_BUYERS_REPORT
    store = INC.UpsertStore(spark, str(tmp_path / "users"), report.schema)
    first, last = INC.landing_cutoffs([src.event_logs, src.chain_transactions], 2)
    INC.refresh(spark, store, report, CFG, src.event_logs, src.chain_transactions,
                src.eth_transfers, src.token_prices, first)
    # A stopped run: its table version and an unfinished log entry were written.
    store.table().limit(1).write.parquet(f"{store.root}/versions/v=00000002/attempt=0-stopped")
    (tmp_path / "users" / "runs" / "seq=00000002" / "attempt=0-stopped").mkdir(parents=True)
    assert store.last_run()[0] == 1
    INC.refresh(spark, store, report, CFG, src.event_logs, src.chain_transactions,
                src.eth_transfers, src.token_prices, last)
    assert store.last_run()[0] == 2
    assert _rows(store.table()) == _rows(jobs.daily_buyers_job(spark, small))


def test_cutoffs_end_past_every_row(spark, small):
    src = open_sources(spark, small)
    cuts = INC.landing_cutoffs([src.event_logs], 4)
    latest = src.event_logs.agg({"_inserted_timestamp": "max"}).first()[0]
    assert len(cuts) == 4 and cuts == sorted(cuts)
    assert cuts[-1] > latest.astimezone(dt.timezone.utc) if latest.tzinfo else cuts[-1].replace(tzinfo=None) > latest


@pytest.fixture
def broadcasts(spark):
    """Whether a plan sends a side to every executor though no table is small enough for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda df: "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hashes_of_rebuilt_days_are_joined_by_a_shuffle(spark, small, broadcasts):
    src = open_sources(spark, small)
    days = src.event_logs.select(F.to_date("block_timestamp").alias("tx_dt")).distinct()
    assert not broadcasts(INC._facts_of(src.chain_transactions, src.event_logs, days))


@pytest.mark.parametrize("report", [INC.DAILY_GAS_REPORT, INC.DAILY_TICKETS_REPORT, INC.DAILY_BUYERS_REPORT])
def test_hashes_of_landed_rows_are_joined_by_a_shuffle(spark, small, broadcasts, report):
    src = open_sources(spark, small)
    logs, txs, transfers = src.event_logs, src.chain_transactions, src.eth_transfers
    seen = INC.Seen(logs, txs, transfers, src.token_prices, logs, txs, transfers, False)
    contracts = logs.select("contract_address").distinct()
    assert not broadcasts(report.affected_days(seen, CFG, contracts, contracts.limit(0)))

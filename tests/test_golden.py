"""Hand-derived results of the reports on the made-up chain of ``fixture``."""

import datetime as dt

import pytest

from chainpulse.operators import contracts as C
from chainpulse.operators.periods import PERIOD_LABELS
from chainpulse.plans import buyers as B
from chainpulse.plans import gas as G
from chainpulse.plans import prices as P
from chainpulse.plans import reports as R
from chainpulse.plans import tickets as TK
from tests import fixture as fx


@pytest.fixture(scope="module")
def inputs(spark):
    return {
        "logs": fx.event_logs(spark),
        "txs": fx.transactions(spark),
        "transfers": fx.transfers(spark),
        "prices": fx.prices(spark),
    }


@pytest.fixture(scope="module")
def reports(spark, inputs):
    cfg = fx.CFG
    tracked = C.tracked_logs(inputs["logs"], cfg, cfg.activity_roles)
    sales = C.tracked_logs(inputs["logs"], cfg, cfg.sales_roles)
    return {
        "tracked": tracked,
        "sales": sales,
        "gas": G.daily_gas(tracked, inputs["txs"], cfg).cache(),
        "tickets": TK.daily_tickets(sales, inputs["transfers"], inputs["prices"], cfg).cache(),
        "buyers": B.daily_buyers(tracked, inputs["txs"], cfg).cache(),
    }


def D(s):
    return dt.date.fromisoformat(s)


def test_discovery_counts(reports):
    assert reports["tracked"].count() == 11
    assert reports["sales"].count() == 9


def test_daily_gas(reports):
    rows = {(r.tx_dt, r.contract_address, r.event_name): r for r in reports["gas"].collect()}
    expected = {
        (D("2022-01-01"), "cA", "EntrySold"): (1, 0.01, 0.01, 0.01),
        (D("2022-01-02"), "cA", "EntrySold"): (2, 0.05, 0.025, 0.02875),
        (D("2022-01-02"), "cA", "Other"): (1, 0.02, 0.02, 0.02875),
        (D("2022-01-02"), "cB", "EntrySold"): (1, 0.06, 0.06, 0.02875),
        (D("2022-01-04"), "cA", "EntrySold"): (2, 0.08, 0.04, 0.031),
    }
    assert set(rows) == set(expected)
    for k, (n, fee, ratio, running) in expected.items():
        r = rows[k]
        assert r.tot_txs_count == n
        assert float(r.tot_eth_fee) == pytest.approx(fee)
        assert r.avg_gas_eth_gas_fee_paid_by_smart_contract == pytest.approx(ratio)
        assert r.running_avg_fee == pytest.approx(running)


def test_daily_tickets(reports):
    rows = {r.tx_dt: r for r in reports["tickets"].collect()}
    assert set(rows) == {D("2022-01-02"), D("2022-01-04")}
    assert float(rows[D("2022-01-02")].daily_eth_volume_tickets_sold) == pytest.approx(4)
    assert rows[D("2022-01-02")].daily_usd_volume_tickets_sold == pytest.approx(8000)
    assert float(rows[D("2022-01-04")].daily_eth_volume_tickets_sold) == pytest.approx(2)
    assert rows[D("2022-01-04")].daily_usd_volume_tickets_sold == pytest.approx(2200)


def test_ticket_rows_match_aggregate(spark, inputs, reports):
    rows = TK.ticket_sales(reports["sales"], inputs["transfers"], inputs["prices"], fx.CFG)
    assert rows.count() == 6
    by_day = {}
    for r in rows.collect():
        by_day.setdefault(r.tx_timestamp.date(), 0)
        by_day[r.tx_timestamp.date()] += float(r.tot_token_spent)
    assert by_day == {D("2022-01-02"): 4.0, D("2022-01-04"): 2.0}


def test_daily_buyers(reports):
    rows = {r.tx_dt: r for r in reports["buyers"].collect()}
    assert {k: v.num_active_users for k, v in rows.items()} == {
        D("2022-01-01"): 1, D("2022-01-02"): 2, D("2022-01-04"): 2}
    assert rows[D("2022-01-04")].avg_num_active_users == pytest.approx(5 / 3)


def test_hourly_prices(spark, inputs):
    assert P.hourly_prices(inputs["prices"], fx.CFG).count() == 4


@pytest.mark.parametrize("label,as_of,expected", [
    ("All time", fx.AS_OF, (7, 0.22, 6, 10200, 5 / 3)),
    ("Unknown label", fx.AS_OF, (7, 0.22, 6, 10200, 5 / 3)),
    ("Last 7 days", fx.AS_OF, (6, 0.21, 6, 10200, 2.0)),
    ("This year", fx.AS_OF, (6, 0.21, 6, 10200, 2.0)),
    ("Last 7 days", dt.date(2022, 6, 1), (0, 0, 0, 0, None)),
])
def test_headlines(spark, reports, label, as_of, expected):
    table = R.period_headlines(spark, reports["gas"], reports["tickets"], reports["buyers"], as_of)
    rows = {r.period: r for r in table.collect()}
    assert set(rows) == set(PERIOD_LABELS)
    r = rows.get(label, rows["All time"])
    txs, fee, eth, usd, avg = expected
    assert r.total_transactions == txs
    assert float(r.total_gas_fee) == pytest.approx(fee)
    assert float(r.total_ticket_eth) == pytest.approx(eth)
    assert r.total_ticket_usd == pytest.approx(usd)
    if avg is None:
        assert r.avg_daily_buyers is None
    else:
        assert r.avg_daily_buyers == pytest.approx(avg)


def test_fee_ratio_and_sale_mean(reports):
    ratio = {r.event_name: r.avg_eth_gas_fee_by_event
             for r in R.fee_ratio_by_event(reports["gas"], "All time", fx.AS_OF).collect()}
    assert ratio["EntrySold"] == pytest.approx(0.135)
    assert ratio["Other"] == pytest.approx(0.02)
    mean = {r.tx_dt: r.ma_eth_gas_fee
            for r in R.sale_fee_daily_mean(reports["gas"], "All time", fx.AS_OF, "EntrySold").collect()}
    assert mean[D("2022-01-01")] == pytest.approx(0.01)
    assert mean[D("2022-01-02")] == pytest.approx(0.0425)
    assert mean[D("2022-01-04")] == pytest.approx(0.04)


def test_running_mean_survives_period_filter(reports):
    kept = R.buyers_for_period(reports["buyers"], "Last 7 days", fx.AS_OF).collect()
    assert [r.avg_num_active_users for r in kept] == pytest.approx([1.5, 5 / 3])

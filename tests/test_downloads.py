"""Downloaded results next to our own reports, on rows made up for the tests."""

import datetime as dt
import json

from chainpulse.operators.contracts import tracked_logs
from chainpulse.plans.buyers import daily_buyers
from chainpulse.plans.downloads import downloaded_totals, report_reconciliation
from chainpulse.plans.gas import daily_gas_groups
from chainpulse.plans.reports import daily_totals
from chainpulse.plans.tickets import daily_tickets
from chainpulse.sources.schemas import RESULT_PAGES, RESULT_QUERIES
from tests import fixture
from tests.fixture import CFG, ts

START = dt.date(2022, 1, 1)


def _pages(spark, results):
    """One page per result, given as query, kind, rows promised and (day, figures) records."""
    rows = []
    for query, kind, total, records in results:
        text = json.dumps([{"tx_dt": f"2022-01-{day:02d}T00:00:00.000Z", **figures} for day, figures in records])
        rows.append((query, kind, 1, 100, total, ts("2022-02-01 00:00:00"), text))
    return spark.createDataFrame(rows, RESULT_PAGES)


def _queries(spark, rows):
    return spark.createDataFrame([(q, ts(t), START, roles, sender) for q, t, roles, sender in rows], RESULT_QUERIES)


def test_the_latest_complete_fitting_result_counts(spark):
    pages = _pages(spark, [
        ("old", "users", 1, [(2, {"num_active_users": 1})]),
        ("good", "users", 3, [(2, {"num_active_users": 2}), (2, {"num_active_users": None}), (3, {"num_active_users": None})]),
        ("partial", "users", 9, [(2, {"num_active_users": 3})]),
        ("foreign", "users", 1, [(2, {"num_active_users": 4})]),
        ("one-role", "users", 1, [(2, {"num_active_users": 5})]),
        ("unknown", "users", 1, [(2, {"num_active_users": 6})]),
        ("one-role", "tickets", 1, [(4, {"daily_eth_volume_tickets_sold": 1.5})]),
    ])
    asked = _queries(spark, [
        ("old", "2022-01-05 00:00:00", ["A", "B"], "admin"), ("good", "2022-01-06 00:00:00", ["B", "A", "B"], "admin"),
        ("partial", "2022-01-07 00:00:00", ["A", "B"], "admin"), ("foreign", "2022-01-08 00:00:00", ["A", "B"], "else"),
        ("one-role", "2022-01-09 00:00:00", ["A"], "admin")])
    totals, used = downloaded_totals(pages, asked, CFG)
    assert {(r.query_kind, r.query_id) for r in used.collect()} == {("users", "good"), ("tickets", "one-role")}
    assert {(r.tx_dt.day, r.num_active_users, r.daily_eth_volume_tickets_sold, r.tot_txs_count) for r in totals.collect()} == {
        (2, 2, None, None), (3, None, None, None), (4, None, 1.5, None)}


def test_every_planted_difference_is_named(spark):
    logs, txs, transfers, prices = (make(spark) for make in (fixture.event_logs, fixture.transactions, fixture.transfers, fixture.prices))
    # Of two paying buyers on 2 January one transaction landed a month late.
    late = ts("2022-02-01 00:00:00")
    txs = txs.selectExpr(*(f"IF(tx_hash = 't3', TIMESTAMP '{late.isoformat()}', {c}) AS {c}" if c == "_inserted_timestamp" else c for c in txs.columns))
    tracked = tracked_logs(logs, CFG)
    own = daily_totals(daily_gas_groups(tracked, txs, CFG),
                       daily_tickets(tracked_logs(logs, CFG, CFG.sales_roles), transfers, prices, CFG), daily_buyers(tracked, txs, CFG))
    users = {row.tx_dt.day: row.num_active_users for row in own.collect() if row.num_active_users is not None}
    assert users[2] == 2
    figures = {1: 7, 2: 1, 3: 5, 4: users[4]}
    pages = _pages(spark, [
        ("u", "users", 5, [(day, {"num_active_users": n}) for day, n in figures.items()] + [(20, {"num_active_users": 1})]),
        ("t", "tickets", 1, [(2, {"daily_eth_volume_tickets_sold": 99.0})])])
    asked = _queries(spark, [("u", "2022-01-20 12:00:00", ["A", "B"], "admin"), ("t", "2022-01-20 12:00:00", ["A"], "admin")])
    found = {(r.tx_dt.day, r.measure): r.finding for r in report_reconciliation(
        pages, asked, own, logs, txs, transfers, prices, CFG).collect()}
    assert found[2, "num_active_users"] == "late rows"
    assert found[3, "num_active_users"] == "only downloaded"
    assert found[4, "num_active_users"] == "equal"
    assert found[20, "num_active_users"] == "too recent"
    assert found[2, "daily_eth_volume_tickets_sold"] == "different"
    assert found[4, "daily_eth_volume_tickets_sold"] == "only own"
    assert found[2, "tot_eth_fee"] == "no result"

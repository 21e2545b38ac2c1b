"""Cash flow, payments and links between buyers, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from chainpulse.operators.contracts import contract_keys
from chainpulse.plans.buyers import linked_buyers
from chainpulse.plans.cash import contract_cash_flow, sale_payments
from chainpulse.sources.schemas import CHAIN_TRANSACTIONS, ETH_TRANSFERS, EVENT_LOGS, TOKEN_PRICES
from tests.fixture import CFG, ts

PRICES = [("2022-01-02 10:00:00", "WETH", 1000.0), ("2022-01-02 10:00:00", "WETH", 2000.0), ("2022-01-02 11:00:00", "USDC", 1.0),
          ("2022-01-05 00:00:00", "WETH", 3000.0)]
TRANSFERS = [
    # tx_hash, identifier, time, from, to, amount
    ("a", "0", "2022-01-02 09:00:00", "u1", "cA", "1"),  # before any price
    ("b", "0", "2022-01-02 10:30:00", "u1", "cA", "2"),
    ("b", "0", "2022-01-02 10:30:00", "u1", "cA", "2"),  # landed twice
    ("b", "1", "2022-01-02 10:30:00", "cA", "u1", "0.5"),
    ("c", "0", "2022-01-04 23:59:59", "u2", "cA", "0.000000000000000001"),  # 61 hours after the last price
    ("d", "0", "2022-01-05 00:00:00", "cA", "cA", "4"),
    ("e", "0", "2022-01-05 01:00:00", "u1", "other", "9"),
]


def _transfers(spark):
    return spark.createDataFrame([(h, 1, ts(t), i, a, b, Decimal(x), ts(t)) for h, i, t, a, b, x in TRANSFERS], ETH_TRANSFERS)


def _prices(spark):
    return spark.createDataFrame([(ts(h), "w", s, 18, p, False) for h, s, p in PRICES], TOKEN_PRICES)


def _contracts(spark):
    return contract_keys(spark.createDataFrame([("cA",)], "contract_address string"))


def test_cash_flow_across_a_price_gap(spark):
    rows = contract_cash_flow(_contracts(spark), _transfers(spark), _prices(spark), CFG).orderBy("tx_dt").collect()
    wei = Decimal("0.000000000000000001")
    assert [tuple(row) for row in rows] == [
        (dt.date(2022, 1, 2), "cA", Decimal(3), Decimal("0.5"), Decimal("2.5"), 3000.0, 750.0),
        (dt.date(2022, 1, 4), "cA", wei, Decimal(0), Decimal("2.5") + wei, 1500.0 * 1e-18, 0.0),
        (dt.date(2022, 1, 5), "cA", Decimal(4), Decimal(4), Decimal("2.5") + wei, 12000.0, 12000.0),
    ]


def test_payments_leave_out_refunds_and_superseded_logs(spark):
    def sale(tx, index, time, landed, buyer="u1", event="EntrySold"):
        return tx, 1, ts(time), index, "cA", event, f'{{"raffleId":1.50,"buyer":"{buyer}"}}', ts(landed)

    logs = spark.createDataFrame([
        sale("b", 0, "2022-01-02 10:30:00", "2022-01-02 11:00:00"), sale("b", 1, "2022-01-02 10:30:00", "2022-01-02 11:00:00"),
        sale("b", 1, "2022-01-02 10:30:00", "2022-01-03 11:00:00", "u7"),  # a later copy names another buyer
        sale("b", 2, "2022-01-02 10:30:00", "2022-01-02 11:00:00"),
        sale("b", 2, "2022-01-02 10:30:00", "2022-01-03 11:00:00", event="Other"),  # no sale after all
        sale("free", 0, "2022-01-05 10:30:00", "2022-01-05 11:00:00"),
    ], EVENT_LOGS)
    rows = sale_payments(logs, _contracts(spark), _transfers(spark), _prices(spark), CFG).orderBy("tx_hash", "event_index").collect()
    assert [(r.tx_hash, r.event_index, r.raffle_number, r.ticket_buyer_address, r.eth_paid, r.usd_paid) for r in rows] == [
        ("b", 0, "1.50", "u1", 1.0, 1500.0), ("b", 1, "1.50", "u7", 1.0, 1500.0), ("free", 0, "1.50", "u1", 0.0, 0.0)]


def test_buyers_linked_through_others(spark):
    # A chain u0 - p0 - u1 - p1 - ..., one buyer who pays for itself, one free entry and one without a buyer.
    paid = [(f"t{i}", f"u{i}", f"p{i}", 1) for i in range(20)] + [(f"s{i}", f"u{i + 1}", f"p{i}", 1) for i in range(19)]
    paid += [("own", "alone", "alone", 1), ("free", "u0", "alone", 0), ("none", None, "p0", 1), ("more", "u5", "p5", 1)]
    day = ts("2022-01-02 10:00:00")
    logs = spark.createDataFrame([
        (tx, 1, day, 0, "cA", "EntrySold", f'{{"buyer":"{buyer}"}}' if buyer else "{}", day) for tx, buyer, _, _ in paid], EVENT_LOGS)
    txs = spark.createDataFrame([
        (tx, 1, day, payer, "cA", Decimal(value), Decimal(0), 1, 1.0, "SUCCESS", "", day) for tx, _, payer, value in paid], CHAIN_TRANSACTIONS)
    rows = {tuple(row) for row in linked_buyers(logs, txs, CFG).collect()}
    assert rows == {(f"u{i}", "p0", 20) for i in range(20)} | {("alone", "alone", 1)}
    assert linked_buyers(logs.limit(0), txs, CFG).count() == 0

"""A small hand-written chain: every row is made up for the tests.

Contract cA is marked with both admin roles, cB with the settler role through
a revocation, cX by another sender and cY exactly at the start, so only cA and
cB are tracked. The rows exercise the counting rules of the reports: fees per
log, distinct transactions per group, transfer and price fan-out, a missing
price hour, a null buyer and a free entry.
"""

import datetime as dt
from decimal import Decimal

from chainpulse.config import AppConfig
from chainpulse.sources.schemas import CHAIN_TRANSACTIONS, ETH_TRANSFERS, EVENT_LOGS, TOKEN_PRICES

CFG = AppConfig(operator_role="A", settler_role="B", admin_sender="admin")
AS_OF = dt.date(2022, 1, 8)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def d(x) -> Decimal:
    return Decimal(str(x))


LOGS = [
    # tx_hash, time, contract, event, payload
    ("g1", "2022-01-02 08:00:00", "cA", "RoleGranted", '{"role":"A","sender":"admin"}'),
    ("g2", "2022-01-02 09:00:00", "cA", "RoleGranted", '{"role":"B","sender":"admin"}'),
    ("g3", "2022-01-02 08:00:00", "cB", "RoleRevoked", '{"role":"B","sender":"admin"}'),
    ("g4", "2022-01-02 08:00:00", "cX", "RoleGranted", '{"role":"A","sender":"other"}'),
    ("g5", "2022-01-01 00:00:00", "cY", "RoleGranted", '{"role":"A","sender":"admin"}'),
    ("t1", "2022-01-01 00:30:00", "cA", "EntrySold", '{"raffleId":1,"buyer":"u1"}'),
    ("t2", "2022-01-02 10:15:00", "cA", "EntrySold", '{"raffleId":1,"buyer":"u1"}'),
    ("t2", "2022-01-02 10:15:00", "cA", "EntrySold", '{"raffleId":2,"buyer":"u1"}'),
    ("t2", "2022-01-02 10:15:00", "cA", "Other", "{}"),
    ("t3", "2022-01-02 10:45:00", "cB", "EntrySold", '{"raffleId":1,"buyer":"u2"}'),
    ("t4", "2022-01-02 11:05:00", "cA", "EntrySold", '{"raffleId":1,"buyer":"u3"}'),
    ("t5", "2022-01-04 09:00:00", "cA", "EntrySold", '{"raffleId":2}'),
    ("t6", "2022-01-04 12:00:00", "cA", "EntrySold", '{"raffleId":2,"buyer":"u2"}'),
    ("t7", "2022-01-04 09:10:00", "cX", "EntrySold", '{"raffleId":9,"buyer":"u9"}'),
    ("t8", "2022-01-04 09:20:00", "cY", "EntrySold", '{"raffleId":9,"buyer":"u9"}'),
]

TXS = [
    ("t1", "2022-01-01 00:30:00", "0.01", "1"),
    ("t2", "2022-01-02 10:15:00", "0.02", "2"),
    ("t3", "2022-01-02 10:45:00", "0.06", "1"),
    ("t4", "2022-01-02 11:05:00", "0.01", "0"),
    ("t5", "2022-01-04 09:00:00", "0.03", "1"),
    ("t6", "2022-01-04 12:00:00", "0.05", "1"),
    ("t7", "2022-01-04 09:10:00", "0.50", "1"),
    ("t8", "2022-01-04 09:20:00", "0.50", "1"),
]

TRANSFERS = [("t1", "1"), ("t2", "1.5"), ("t2", "0.5"), ("t3", "1"), ("t5", "1"), ("t6", "1"),
             ("t7", "1"), ("t8", "1")]

PRICES = [
    ("2022-01-01 00:00:00", "WETH", "w1", 3000.0),
    ("2022-01-02 10:00:00", "WETH", "w1", 1900.0),
    ("2022-01-02 10:00:00", "WETH", "w1", 2100.0),
    ("2022-01-02 10:00:00", "ETH", "e1", 9999.0),
    ("2022-01-02 10:00:00", "USDC", "s1", 1.0),
    ("2022-01-02 11:00:00", "WETH", "w1", 2000.0),
    ("2022-01-04 09:00:00", "WETH", "w1", 1000.0),
    ("2022-01-04 09:00:00", "WETH", "w2", 1200.0),
]


def event_logs(spark):
    rows = [
        (h, 1, ts(t), i, c, e, p, ts(t))
        for i, (h, t, c, e, p) in enumerate(LOGS)
    ]
    return spark.createDataFrame(rows, EVENT_LOGS)


def transactions(spark):
    rows = [(h, 1, ts(t), "f", "to", d(v), d(fee), 1, 1.0, "SUCCESS", "0x", ts(t)) for h, t, fee, v in TXS]
    return spark.createDataFrame(rows, CHAIN_TRANSACTIONS)


def transfers(spark):
    rows = [(h, 1, ts("2022-01-01 00:00:00"), f"{h}-{i}", "a", "b", d(a), ts("2022-01-01 00:00:00"))
            for i, (h, a) in enumerate(TRANSFERS)]
    return spark.createDataFrame(rows, ETH_TRANSFERS)


def prices(spark):
    rows = [(ts(h), a, s, 18, p, False) for h, s, a, p in PRICES]
    return spark.createDataFrame(rows, TOKEN_PRICES)

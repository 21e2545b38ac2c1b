"""Each report equals its DuckDB statement on the small test tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from chainpulse import jobs
from chainpulse.sql import names, statement

TABLES = ["event_logs", "chain_transactions", "eth_transfers", "token_prices",
          "index_responses", "result_pages", "result_queries"]


def _norm(v):
    """A value to sort by: sums of doubles may differ in their last digits."""
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.6g}")
    return _same_zone(v)


def _same_zone(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _equal(a, b):
    """Decimals to the last digit, doubles by relative error."""
    if isinstance(a, float) or isinstance(b, float):
        return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)
    return _same_zone(a) == _same_zone(b)


def _assert_same(got, expected):
    def order(row):
        return repr(tuple(_norm(x) for x in row))

    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=order), sorted(expected, key=order)):
        assert all(map(_equal, a, b)), (a, b)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is not present")
    return str(path)


@pytest.mark.parametrize("name", names())
def test_report_equals_sql(spark, folder, name):
    expected = _duck(folder).execute(statement(name)).fetchall()
    got = getattr(jobs, f"{name}_job")(spark, folder).collect()
    _assert_same(got, expected)


def test_period_views_keep_day_order(spark, data_root):
    rows = jobs.gas_for_period_job(spark, str(data_root / "sf0.001"), "Last year").collect()
    days = [r.tx_dt for r in rows]
    assert days == sorted(days)
    assert all(d > dt.date(2023, 7, 1) for d in days)

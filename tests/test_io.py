"""Landed pages, the index feed, CSV round trips and dated snapshots."""

import datetime as dt

from pyspark.sql import functions as F
from chainpulse.sources.schemas import DAILY_BUYERS, INDEX_RESPONSES, RESULT_PAGES
from chainpulse.sources.snapshots import daily_snapshot, snapshot_dir

T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    full = [("q1", kind, n, 2, 5, T0 + dt.timedelta(seconds=s), rec) for kind, n, s, rec in rows]
    return spark.createDataFrame(full, RESULT_PAGES)


def _responses(spark, bodies):
    rows = [(i, T0 + dt.timedelta(days=i), "u", status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, INDEX_RESPONSES)


def test_snapshot_built_once_and_reused(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([], DAILY_BUYERS)

    day = dt.date(2024, 1, 11)
    first = daily_snapshot(spark, str(tmp_path), "users", "k", day, build, DAILY_BUYERS)
    second = daily_snapshot(spark, str(tmp_path), "users", "k", day, build, DAILY_BUYERS)
    assert len(calls) == 1 and first.count() == 0 and second.schema == DAILY_BUYERS
    daily_snapshot(spark, str(tmp_path), "users", "k", dt.date(2024, 11, 1), build, DAILY_BUYERS)
    assert len(calls) == 2


def test_snapshot_without_marker_is_rebuilt(spark, tmp_path):
    day = dt.date(2024, 1, 11)
    folder = snapshot_dir(str(tmp_path), "users", "k", day)
    # An attempt folder that a stopped run left without its completion marker.
    (tmp_path / "users" / "key=k" / f"as_of={day}" / "attempt=0000000000000-dead").mkdir(parents=True)
    rows = [(day, 1, 1.0)]
    out = daily_snapshot(spark, str(tmp_path), "users", "k", day,
                         lambda: spark.createDataFrame(rows, DAILY_BUYERS), DAILY_BUYERS)
    assert out.count() == 1
    assert folder.endswith("as_of=2024-01-11")


def test_symbol_normalization(spark):
    from chainpulse.config import DEFAULT_CONFIG
    from chainpulse.plans.prices import normalize_symbol

    df = spark.createDataFrame([("WETH",), ("weth",), ("USDC",), (None,)], "symbol string")
    out = [r.s for r in df.select(normalize_symbol(F.col("symbol"), DEFAULT_CONFIG).alias("s")).collect()]
    assert out == ["ETH", "weth", "USDC", None]


def test_numbers_keep_their_spelling(spark):
    from chainpulse.functions.payload import payload

    texts = ['{"raffleId": 1.50, "buyer": 1E3}', '{"raffleId": -0.10,"role":"a: 2.50, \\" \\"x\\": 3.50,"}', '{"x":{"y":1.50},"raffleId":12345678901234567890123}',
             '{"raffleId": 01.50}', '{"raffleId": 1.5x}', '{"buyer":": 1.50,","raffleId":2.0}', '{"raffleId": 1.50']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, decoded_log string").select("i", payload().alias("p")).orderBy("i").collect()
    assert [r.p and (r.p.raffleId, r.p.buyer, r.p.role) for r in rows] == [
        ("1.50", "1E3", None), ("-0.10", None, 'a: 2.50, " "x": 3.50,'), ("12345678901234567890123", None, None),
        None, None, ("2.0", ": 1.50,", None), None]

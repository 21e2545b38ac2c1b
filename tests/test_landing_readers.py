"""Odd landed text: every element gives its row, and only whole JSON values count. All of it is made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse import jobs
from chainpulse.config import DEFAULT_CONFIG as CFG
from chainpulse.functions.payload import payload, payload_problem
from chainpulse.functions.time import epoch_text_to_timestamp, integer_text
from chainpulse.plans import incremental as INC
from chainpulse.sources.tables import open_sources


@pytest.mark.parametrize("text,problem,role", [
    (' {"role":"A","raffleId":12} ', None, "A"), ("{}", None, None), ('{"role":"A"} x', "invalid_json", None),
    ("{'role':'A'}", "invalid_json", None), ('{"role":"A"},{"role":"B"}', "invalid_json", None), ('{"role":"A"}] [', "invalid_json", None),
    ('[{"role":"A"}]', "invalid_json", None), ("3", "invalid_json", None), ("null", "invalid_json", None), ("", "invalid_json", None),
    ('{"role":"A"', "invalid_json", None), (None, "null_payload", None)])
def test_payloads(spark, text, problem, role):
    df = spark.createDataFrame([(text,)], "decoded_log string")
    row = df.select(payload_problem().alias("problem"), payload().getField("role").alias("role")).first()
    assert (row.problem, row.role) == (problem, role)


def test_integers_as_text(spark):
    df = spark.createDataFrame([("00000000000012",), ("99999999999",), ("-5",), ("1.5",), ("",), ("9" * 30,)], "t string")
    assert [r[0] for r in df.select(integer_text(F.col("t"))).collect()] == [12, None, -5, None, None, None]
    assert [r[0] is None for r in df.select(epoch_text_to_timestamp(F.col("t"))).collect()] == [False, False, False, True, True, True]


def test_views_follow_the_run_day(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    for table in ("event_logs", "chain_transactions", "eth_transfers", "token_prices", "index_responses", "result_pages"):
        rows = spark.read.parquet(str(source / f"{table}.parquet"))
        if table == "event_logs":
            late = F.col("block_timestamp") > F.to_timestamp(F.lit("2024-01-01"))
            rows.where(late).write.parquet(str(tmp_path / "late"))
            rows = rows.where(~late)
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = str(tmp_path)

    def totals(day):
        gas = jobs.daily_gas_job(spark, folder, day).agg(F.sum("tot_txs_count")).first()[0]
        headline = {r.period: r for r in jobs.period_headlines_job(spark, folder, day).collect()}["All time"]
        return gas, headline.total_transactions, jobs.txs_by_day_event_job(spark, folder, as_of=day).agg(F.sum("total_txs")).first()[0]

    first = totals("2024-06-29")
    spark.read.parquet(str(tmp_path / "late")).write.mode("append").parquet(str(tmp_path / "event_logs.parquet"))
    second = totals("2024-06-30")
    assert len(set(first)) == len(set(second)) == 1 and second[0] > first[0]


def test_a_price_that_lands_late_reopens_its_day(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    src = open_sources(spark, folder)
    store = INC.UpsertStore(spark, str(tmp_path), INC.DAILY_TICKETS_REPORT.schema)
    early = src.token_prices.where("hour < '2023-06-01'")
    first, last = INC.landing_cutoffs([src.event_logs, src.eth_transfers], 2)
    for prices, cut in ((early, first), (src.token_prices, last)):
        table = INC.refresh(spark, store, INC.DAILY_TICKETS_REPORT, CFG, src.event_logs, src.chain_transactions,
                            src.eth_transfers, prices, cut)
    expected = {r.tx_dt: r for r in jobs.daily_tickets_job(spark, folder).collect()}
    found = {r.tx_dt: r for r in table.collect()}
    assert found.keys() == expected.keys()
    for day, row in found.items():
        assert row.daily_eth_volume_tickets_sold == expected[day].daily_eth_volume_tickets_sold
        assert row.daily_usd_volume_tickets_sold == pytest.approx(expected[day].daily_usd_volume_tickets_sold, rel=1e-12)

"""Properties of the reports: totals agree, partitioning does not matter,
estimates stay within bounds, and the gas report equals a brute-force count."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainpulse import jobs
from chainpulse.config import AppConfig
from chainpulse.operators import contracts as C
from chainpulse.operators.distinct import estimated_distinct
from chainpulse.operators.periods import PERIOD_LABELS
from chainpulse.plans import gas as G
from chainpulse.plans import reports as R
from chainpulse.sources.schemas import CHAIN_TRANSACTIONS, EVENT_LOGS

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def gas(spark, small):
    return jobs.daily_gas_job(spark, small)


@pytest.mark.parametrize("label", PERIOD_LABELS)
def test_chart_series_sum_to_headlines(spark, small, gas, label):
    heads = {r.period: r for r in jobs.period_headlines_job(spark, small).collect()}
    txs_e = R.txs_by_day(gas, label, AS_OF, "event_name").agg(F.sum("total_txs")).first()[0] or 0
    txs_c = R.txs_by_day(gas, label, AS_OF, "contract_address").agg(F.sum("total_txs")).first()[0] or 0
    fee_e = R.fees_by_day(gas, label, AS_OF, "event_name").agg(F.sum("total_fee")).first()[0] or 0
    assert txs_e == txs_c == heads[label].total_transactions
    assert Decimal(fee_e) == heads[label].total_gas_fee


def test_result_does_not_depend_on_partitioning(spark, small):
    src_dir = small
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.daily_buyer_pairs_job(spark, src_dir).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(jobs.daily_buyer_pairs_job(spark, src_dir).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_estimates_are_exact_when_small(spark, small):
    exact = {r.tx_dt: r.num_active_users for r in jobs.daily_buyers_job(spark, small).collect()}
    approx = {r.tx_dt: r.num_active_users for r in jobs.approx_daily_buyers_job(spark, small).collect()}
    assert approx == exact


def test_estimates_stay_within_five_percent_on_large_groups(spark):
    n = 300_000
    df = spark.range(n).select(
        (F.col("id") % 3).alias("g"), F.concat(F.lit("0x"), F.hex(F.col("id"))).alias("v")
    ).union(spark.range(50).select(F.lit(7).cast("long").alias("g"), F.col("id").cast("string").alias("v")))
    got = {r.g: r.n for r in estimated_distinct(df, ["g"], "v", "n").collect()}
    assert got[7] == 50
    for g in (0, 1, 2):
        assert abs(got[g] - n / 3) <= 0.05 * n / 3


CFG = AppConfig(operator_role="R", settler_role="S", admin_sender="adm")
T0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

# Made-up logs: (hash id, day offset, contract id, event id, marker kind).
log_rows = st.lists(
    st.tuples(st.integers(0, 6), st.integers(-1, 4), st.integers(0, 2), st.integers(0, 2),
              st.sampled_from(["none", "R", "S", "other"])),
    min_size=1, max_size=25,
)
tx_rows = st.lists(st.tuples(st.integers(0, 6), st.integers(1, 9)), max_size=10)


def _brute_force_gas(logs, txs):
    start = T0
    marked = {c for h, d, c, e, m in logs if m in ("R", "S") and T0 + dt.timedelta(days=d, hours=1) > start}
    fees = defaultdict(list)
    for h, f in txs:
        fees[h].append(Decimal(f) / 1000)
    groups = defaultdict(lambda: [set(), Decimal(0)])
    for h, d, c, e, m in logs:
        ts = T0 + dt.timedelta(days=d, hours=1)
        if c not in marked or ts <= start or h not in fees:
            continue
        g = groups[(ts.date(), f"c{c}", f"e{e}")]
        g[0].add(h)
        g[1] += sum(fees[h])
    return {k: (len(v[0]), v[1]) for k, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs=log_rows, txs=tx_rows)
def test_daily_gas_equals_brute_force(spark, logs, txs):
    random.seed(0)
    log_df = spark.createDataFrame([
        (f"h{h}", 1, T0 + dt.timedelta(days=d, hours=1), i, f"c{c}", f"e{e}",
         '{"role":"%s","sender":"%s"}' % (m, "adm" if m != "other" else "x") if m != "none" else "{}",
         T0)
        for i, (h, d, c, e, m) in enumerate(logs)
    ], EVENT_LOGS)
    tx_df = spark.createDataFrame([
        (f"h{h}", 1, T0 + dt.timedelta(hours=1), "a", "b", Decimal(0), Decimal(f) / 1000, 1, 1.0, "SUCCESS", "", T0)
        for h, f in txs
    ], CHAIN_TRANSACTIONS)
    got = {
        (r.tx_dt, r.contract_address, r.event_name): (r.tot_txs_count, r.tot_eth_fee)
        for r in G.daily_gas(C.tracked_logs(log_df, CFG), tx_df, CFG).collect()
    }
    assert got == _brute_force_gas(logs, txs)


@pytest.mark.parametrize("count", [0, 1, 9, 10, 11, 35])
def test_explode_range_covers_each_position_once(spark, count):
    from chainpulse.operators.ranges import explode_range

    df = spark.createDataFrame([("a", count), ("b", 3)], "k string, n long")
    rows = explode_range(df, "n", "i", chunk=10).collect()
    got = sorted((r.k, r.i) for r in rows)
    assert got == sorted([("a", i) for i in range(count)] + [("b", i) for i in range(3)])


def test_estimated_reports_meet_their_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {(r.tx_dt, r.contract_address, r.event_name): r for r in jobs.daily_gas_job(spark, folder).collect()}
    approx = {(r.tx_dt, r.contract_address, r.event_name): r for r in jobs.approx_daily_gas_txs_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert a.tot_eth_fee == e.tot_eth_fee
        if e.tot_txs_count <= 100:
            assert a.tot_txs_count == e.tot_txs_count
        assert abs(a.tot_txs_count - e.tot_txs_count) <= 0.05 * e.tot_txs_count
        assert a.running_avg_fee == pytest.approx(e.running_avg_fee, rel=0.05)
    sales = jobs.tracked_sale_logs_job(spark, folder)
    truth = {r.contract_address: (r.b, r.n) for r in sales.groupBy("contract_address").agg(
        F.count_distinct("buyer").alias("b"), F.count("*").alias("n")).collect()}
    for r in jobs.approx_buyers_per_contract_job(spark, folder).collect():
        b, n = truth[r.contract_address]
        assert r.sale_logs == n
        assert r.buyers == b if b <= 100 else abs(r.buyers - b) <= 0.05 * b


def test_eth_times_count_is_exact_for_large_counts(spark):
    from decimal import Decimal, localcontext

    from chainpulse.functions.numeric import eth_times_count

    rows = [(Decimal("0.001234567890123456"), 3), (Decimal("0"), 5),
            (Decimal("0.000000000000000001"), 170_000_000_000),
            (Decimal("0.5"), 10**12), (Decimal("99999999999.999999999999999999"), 1)]
    df = spark.createDataFrame(rows, "a decimal(38,18), n long")
    out = df.select("a", "n", eth_times_count(F.col("a"), F.col("n")).alias("x"))
    assert out.schema["x"].dataType.simpleString() == "decimal(38,18)"
    with localcontext() as ctx:
        ctx.prec = 60
        for r in out.collect():
            assert r.x == (r.a * r.n).quantize(Decimal("1E-18"))

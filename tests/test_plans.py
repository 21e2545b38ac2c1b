"""Physical plans keep the work on the JVM, pruned and pushed down."""

import pytest
from pyspark.sql import functions as F
from chainpulse.config import DEFAULT_CONFIG as CFG
from chainpulse.operators import contracts as C
from chainpulse.plans import gas as G
from chainpulse.plans import tickets as TK
from chainpulse.sources.tables import open_sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, data_root):
    return open_sources(spark, str(data_root / "sf0.001"))


def test_daily_gas_plan_is_jvm_only_and_pushed_down(src):
    df = G.daily_gas_groups(C.tracked_logs(src.event_logs, CFG), src.chain_transactions, CFG)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "GreaterThan(block_timestamp" in text
    assert "input_data" not in text


def test_discovered_contracts_are_broadcast_after_a_size_check(src):
    text = plan_text(C.tracked_logs(src.event_logs, CFG))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_aggregate_ticket_reports_do_not_join_raw_transfers(src):
    tracked = C.tracked_logs(src.event_logs, CFG, CFG.sales_roles)
    plan = TK.daily_tickets(tracked, src.eth_transfers, src.token_prices, CFG)._jdf.queryExecution()
    optimized = plan.optimizedPlan().toString()
    # Transfers are aggregated per hash below the join.
    assert optimized.index("Aggregate [tx_hash") >= 0


def test_running_mean_window_sees_one_row_per_day(src):
    df = G.daily_gas(C.tracked_logs(src.event_logs, CFG), src.chain_transactions, CFG)
    text = plan_text(df)
    window_at = text.index("Window [")
    # The only unpartitioned window runs on the per-day sums.
    assert "_s" in text[window_at:window_at + 400]


def test_over_the_broadcast_limit_the_join_shuffles_and_agrees(spark, src):
    expected = sorted(C.tracked_logs(src.event_logs, CFG).collect(), key=repr)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("chainpulse.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = C.tracked_logs(src.event_logs, CFG)
        text = df._jdf.queryExecution().sparkPlan().toString()
        got = sorted(df.collect(), key=repr)
    finally:
        spark.conf.unset("chainpulse.broadcast.maxRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" not in text
    assert got == expected


def test_shuffles_are_sized_to_the_input(spark, data_root):
    from chainpulse.sources.tables import input_bytes, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    size_shuffles(spark, str(data_root / "sf0.001"))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    # Small inputs never lower the session's own setting.
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert input_bytes(spark, str(data_root / "sf0.001")) > 0


def test_shuffle_partitions_grow_with_the_input_and_never_shrink(spark, data_root, monkeypatch):
    from chainpulse.sources import tables

    own = spark.conf.get("spark.sql.shuffle.partitions")
    source = str(data_root / "sf0.001")
    size = tables.input_bytes(spark, f"{source}/event_logs.parquet")
    try:
        tables.raise_shuffle_partitions(spark, source, ["event_logs"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == own
        monkeypatch.setattr(tables, "INPUT_BYTES_PER_SHUFFLE_PARTITION", size // 50)
        tables.raise_shuffle_partitions(spark, source, ["event_logs", "missing"])
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", own)


def test_transaction_hashes_are_joined_by_a_shuffle(spark):
    row = spark.range(3).select(
        F.col("id").cast("string").alias("tx_hash"), F.col("id").alias("event_index"), F.lit("c").alias("contract_address"),
        F.lit("e").alias("event_name"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("block_timestamp"),
        F.lit(1).cast("decimal(38,18)").alias("tx_fee"))
    joined = G.log_groups_with_fees(row, row, CFG)
    assert "BroadcastExchange" not in plan_text(joined)
    assert joined.count() == 3

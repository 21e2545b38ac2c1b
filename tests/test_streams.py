"""Streams over rows made up for the tests: late rows, compaction and clean-up."""

import datetime as dt
from decimal import Decimal

from chainpulse import jobs
from chainpulse.operators.sizing import materialize, temporary_tables
from chainpulse.plans import incremental as INC
from chainpulse.sources.schemas import CHAIN_TRANSACTIONS, ETH_TRANSFERS, EVENT_LOGS, TOKEN_PRICES
from chainpulse.sources.snapshots import list_children, path_exists
from chainpulse.sources.tables import read_table
from chainpulse.streaming import held
from chainpulse.streaming import jobs as SJ
from chainpulse.streaming import watermarked as WM
from chainpulse.streaming.batches import batch_paths, compact, read_batches, store_batch
from tests.fixture import CFG, ts

ADMIN = [("a1", "2022-01-02 01:00:00", "RoleGranted", '{"role":"A","sender":"admin"}'),
         ("a2", "2022-01-02 01:00:00", "RoleGranted", '{"role":"B","sender":"admin"}')]


def test_rows_later_than_the_allowance_do_not_count(spark, tmp_path):
    source, landing, out = f"{tmp_path}/source", f"{tmp_path}/landing", f"{tmp_path}/out"
    hours = [ts(f"2022-{day} 10:00:00") for day in ("01-02", "01-10", "01-15", "01-20", "03-01")]
    spark.createDataFrame([(h, "w1", "WETH", 18, 2.0, False) for h in hours], TOKEN_PRICES).write.parquet(
        f"{source}/token_prices.parquet")
    spark.createDataFrame([], EVENT_LOGS).write.parquet(f"{source}/event_logs.parquet")

    def land(batch, days, markers=()):
        sales = [(f"s{batch}-{day}", f"2022-{day} 10:15:00", "EntrySold", '{"raffleId":1,"buyer":"u1"}') for day in days]
        logs = [(h, 1, ts(t), i, "cA", event, text, ts(t)) for i, (h, t, event, text) in enumerate([*markers, *sales])]
        moves = [(h, 1, ts(t), f"{h}-0", "a", "b", Decimal(1), ts(t)) for h, t, _, _ in sales]
        spark.createDataFrame(logs, EVENT_LOGS).coalesce(1).write.parquet(f"{landing}/logs/batch={batch}")
        spark.createDataFrame(moves, ETH_TRANSFERS).coalesce(1).write.parquet(f"{landing}/transfers/batch={batch}")
        WM.start_watermarked_tickets(spark, f"{landing}/logs", f"{landing}/transfers", source, out, f"{tmp_path}/checkpoint",
                                     allowance="7 days", cfg=CFG).awaitTermination()

    land(0, ["01-02", "01-20"], ADMIN)
    # The latest block is of 20 January: the 15th is inside the allowance, the 10th and the 2nd are not.
    land(1, ["01-15", "01-10", "01-02"])
    land(2, ["03-01"])
    got = {r.tx_dt: (r.daily_eth_volume_tickets_sold, r.daily_usd_volume_tickets_sold)
           for r in WM.watermarked_result(spark, out).collect()}
    assert got == {dt.date(2022, 1, day): (Decimal(1), 2.0) for day in (2, 15, 20)}


def test_compacted_batches_read_like_single_ones(spark, tmp_path):
    root = str(tmp_path / "rows")
    for i in range(9):
        rows = spark.range(i, i + 1)
        store_batch(spark, root, i, rows)
        compact(spark, root, rows.schema, i, every=2)
    for since in range(9):
        for upto in (since, 7, 8):
            ids = sorted(r.id for r in read_batches(spark, root, rows.schema, upto, since).collect())
            assert ids == list(range(since, upto + 1))
    assert len(batch_paths(spark, root)) == 2
    # A compaction that stopped part way is passed over.
    (next((tmp_path / "rows").glob("compact=000000000000-000000000007/attempt=*")) / "_SUCCESS").unlink()
    assert sorted(r.id for r in read_batches(spark, root, rows.schema).collect()) == list(range(9))


def test_temporary_tables_go_and_others_stay(spark):
    kept = materialize(spark.range(3))
    with temporary_tables(spark):
        gone = materialize(spark.range(4))
        assert gone.count() == 4
        path = gone.inputFiles()[0]
    assert kept.count() == 3 and not path_exists(spark, path)
    assert list_children(spark, path) == []


def test_groups_wait_for_the_role_event_across_stops(spark, tmp_path):
    landing = {t: f"{tmp_path}/{t}" for t in held.TABLES}

    def land(batch, logs, txs):
        """Rows of (transaction, block time, landing time); a log with a role marks the contract."""
        spark.createDataFrame([
            (tx, 1, ts(f"2022-{at}"), i, "cA", "RoleGranted" if role else "EntrySold", f'{{"role":"{role}","sender":"admin"}}', ts(f"2022-{landed}"))
            for i, (tx, at, landed, role) in enumerate(logs)], EVENT_LOGS).coalesce(1).write.parquet(f"{landing['event_logs']}/{batch}")
        spark.createDataFrame([
            (tx, 1, ts(f"2022-{at}"), "u", "cA", Decimal(1), Decimal("0.1"), 1, 1.0, "SUCCESS", "", ts(f"2022-{landed}"))
            for tx, at, landed in txs], CHAIN_TRANSACTIONS).coalesce(1).write.parquet(f"{landing['chain_transactions']}/{batch}")
        # Each call is a stream of its own that goes on from the saved progress.
        held.start_held_gas_stream(spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint", CFG, compact_every=2).awaitTermination()
        return {(r.tx_dt.day, r.event_name): (r.tot_txs_count, r.tot_eth_fee, r.waiting_since.day) for r in held.held_gas_result(spark, f"{tmp_path}/out").collect()}

    early = [("t1", "01-02 10:00:00", "01-03 00:00:00", ""), ("t1", "01-02 10:00:00", "01-03 00:00:00", ""),
             ("t2", "01-02 11:00:00", "01-03 00:00:00", "")]
    assert land(0, early, [("t1", "01-02 10:00:00", "01-04 00:00:00")]) == {}
    # The role event lands on the 9th. Transaction t3 lands with it, so it didn't wait.
    marker = [("t4", "01-05 10:00:00", "01-09 00:00:00", "A"), ("t3", "01-05 10:00:00", "01-06 00:00:00", "")]
    assert land(1, marker, [("t3", "01-05 10:00:00", "01-09 00:00:00")]) == {(2, "EntrySold"): (1, Decimal("0.2"), 4)}
    # A transaction from before the role event arrives behind the logs, and one from after it changes nothing.
    more = [("t5", "01-02 12:00:00", "01-10 00:00:00", "")]
    assert land(2, more, [("t2", "01-02 11:00:00", "01-08 00:00:00"), ("t5", "01-02 12:00:00", "01-10 00:00:00")]) == {
        (2, "EntrySold"): (2, Decimal("0.3"), 4)}


def _land_in_parts(spark, small, tmp_path, tables):
    """Each table in three files."""
    for t in tables:
        read_table(spark, small, t).repartition(3).write.parquet(f"{tmp_path}/{t}")
    return {t: f"{tmp_path}/{t}" for t in tables}


def test_a_report_batch_takes_several_files(spark, data_root, tmp_path):
    small, report = str(data_root / "sf0.001"), INC.DAILY_BUYERS_REPORT
    landing = _land_in_parts(spark, small, tmp_path, SJ.REPORT_TABLES[report.name])
    SJ.start_report_stream(spark, report, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=3).awaitTermination()
    assert INC.UpsertStore(spark, f"{tmp_path}/out/table", report.schema).last_run()[0] == 1
    found, expected = SJ.report_result(spark, report, f"{tmp_path}/out"), jobs.daily_buyers_job(spark, small)
    assert sorted((r.tx_dt, r.num_active_users) for r in found.collect()) == sorted((r.tx_dt, r.num_active_users) for r in expected.collect())


def test_a_batch_of_waiting_gas_takes_several_files(spark, data_root, tmp_path):
    landing = _land_in_parts(spark, str(data_root / "sf0.001"), tmp_path, held.TABLES)
    held.start_held_gas_stream(spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=3).awaitTermination()
    assert list_children(spark, f"{tmp_path}/out/out") == ["batch=000000000000"]
    assert held.held_gas_result(spark, f"{tmp_path}/out").count() > 0

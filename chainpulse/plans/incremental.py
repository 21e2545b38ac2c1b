"""Incremental refresh of the daily reports as rows land.

Source rows carry the instant they landed (``_inserted_timestamp``). A refresh
run with cut-off ``c`` sees every row landed at or before ``c``; it finds the
report days that rows landed since the previous completed run can change, and
recomputes only those days from all rows seen so far:

* days of newly landed logs of tracked contracts,
* days of tracked logs whose transaction (or transfer) landed since,
* for ticket volume, days with an hour whose price landed or changed since,
* every day of a contract whose qualifying role event landed since, since
  its earlier logs now count.

The stored table is then upserted by key (changed days replaced, new days
added, days that lost all rows dropped) and the running means, which depend
on every earlier day, are recomputed over the stored table (one row per day
and group, small next to the sources).

The discovered contracts are kept with the table: a run looks for role
events only among newly landed logs and adds their contracts to the stored
set, so no run rescans the history for markers. Rebuilding a day reads the
logs, transactions and transfers of that day only, as a block-time range that
the Parquet reader can use to skip row groups.

Each run writes a new version of the table and then records its cut-off in
the run log; a run counts as completed only when its log entry carries Spark's
``_SUCCESS`` marker. A stopped run leaves no log entry, so the next run resumes
from the last completed one, and a rerun with a cut-off that is not later than
the last completed one changes nothing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.config import AppConfig
from chainpulse.functions.time import after_start
from chainpulse.operators import contracts as C
from chainpulse.operators.sizing import materialize, materialize_small, temporary_tables
from chainpulse.plans import buyers as B
from chainpulse.plans import gas as G
from chainpulse.plans import tickets as TK
from chainpulse.plans.prices import hourly_prices
from chainpulse.sources.schemas import DAILY_BUYERS, DAILY_GAS, DAILY_TICKETS
from chainpulse.sources.snapshots import complete_attempt, list_children

# Cut-offs are kept as microseconds since the epoch, free of any time zone.
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("cutoff_us", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("contracts", T.StringType()),
    T.StructField("prices", T.StringType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("prices", T.ArrayType(T.DoubleType())),
])

CONTRACTS_SCHEMA = T.StructType([
    T.StructField("role_set", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("first_marker_ts", T.TimestampType()),
])


@dataclass(frozen=True)
class Seen:
    """Source rows visible to a run.

    ``logs``, ``txs`` and ``transfers`` hold every row seen so far; the
    ``new_*`` frames hold the rows that arrived since the previous completed
    run. ``first`` marks a run with no earlier table, which rebuilds everything.
    """

    logs: DataFrame
    txs: DataFrame
    transfers: DataFrame
    prices: DataFrame
    new_logs: DataFrame
    new_txs: DataFrame
    new_transfers: DataFrame
    first: bool

    @staticmethod
    def by_cutoff(logs: DataFrame, txs: DataFrame, transfers: DataFrame, prices: DataFrame,
                  prev: int | None, cut: int) -> "Seen":
        upto = F.col("_inserted_timestamp") <= instant(cut)
        logs, txs, transfers = logs.where(upto), txs.where(upto), transfers.where(upto)
        if prev is None:
            return Seen(logs, txs, transfers, prices, logs, txs, transfers, True)
        since = F.col("_inserted_timestamp") > instant(prev)
        return Seen(logs, txs, transfers, prices, logs.where(since), txs.where(since),
                    transfers.where(since), False)


def instant(micros: int):
    return F.timestamp_micros(F.lit(micros))


def to_micros(value: dt.datetime) -> int:
    """Epoch microseconds of an instant; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@dataclass(frozen=True)
class Report:
    """How to refresh one stored report."""

    name: str
    schema: T.StructType
    role_set: str
    # (seen rows, config, keys of contracts now, contracts new in this run) -> changed days
    affected_days: Callable[[Seen, AppConfig, DataFrame, DataFrame], DataFrame]
    # (seen rows, config, keys of contracts now, days or None for all) -> rebuilt rows
    rebuild_days: Callable[[Seen, AppConfig, DataFrame, DataFrame | None], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    # Whether the report also depends on token prices, which may land after their sales.
    priced: bool = False


class UpsertStore:
    """A versioned table keyed by day under ``root``, with a log of completed runs."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def last_run(self) -> tuple[int, int, str, str, str | None] | None:
        """(seq, cut-off, versions of table, contracts and prices) of the latest completed run."""
        runs = [name for name in list_children(self.spark, f"{self.root}/runs") if name.startswith("seq=")]
        # Numbers are padded, so names sort as runs do; only the newest may be incomplete.
        for name in sorted(runs, reverse=True):
            attempt = complete_attempt(self.spark, f"{self.root}/runs/{name}")
            if attempt is not None:
                row = self.spark.read.schema(RUN_LOG_SCHEMA).parquet(attempt).first()
                return int(row.seq), int(row.cutoff_us), row.version, row.contracts, row.prices
        return None

    def table(self) -> DataFrame:
        last = self.last_run()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(last[2])

    def contracts(self) -> DataFrame:
        last = self.last_run()
        if last is None:
            return self.spark.createDataFrame([], CONTRACTS_SCHEMA)
        return self.spark.read.schema(CONTRACTS_SCHEMA).parquet(last[3])

    def prices(self) -> DataFrame:
        """The hourly prices that the table was built with."""
        last = self.last_run()
        if last is None or last[4] is None:
            return self.spark.createDataFrame([], PRICES_SCHEMA)
        return self.spark.read.schema(PRICES_SCHEMA).parquet(last[4])

    def commit(self, seq: int, cutoff: int, rows: DataFrame, contracts: DataFrame,
               prices: DataFrame | None = None) -> None:
        """Write run ``seq``'s table, contracts and prices, then its run-log entry.

        Every attempt writes folders of its own, so a run that stopped part way
        leaves nothing a redo would collide with; only a log entry with its
        completion marker makes the run count.
        """
        attempt = f"attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        version = f"{self.root}/versions/v={seq:08d}/{attempt}"
        known = f"{self.root}/contracts/v={seq:08d}/{attempt}"
        rows.select(*self.schema.fieldNames()).write.parquet(version)
        contracts.select(*CONTRACTS_SCHEMA.fieldNames()).write.parquet(known)
        quoted = None
        if prices is not None:
            quoted = f"{self.root}/prices/v={seq:08d}/{attempt}"
            prices.write.parquet(quoted)
        entry = self.spark.createDataFrame([(seq, cutoff, version, known, quoted)], RUN_LOG_SCHEMA)
        entry.coalesce(1).write.parquet(f"{self.root}/runs/seq={seq:08d}/{attempt}")


def refresh(spark: SparkSession, store: UpsertStore, report: Report, cfg: AppConfig,
            logs: DataFrame, txs: DataFrame, transfers: DataFrame, prices: DataFrame,
            cutoff: dt.datetime) -> DataFrame:
    """One run with ``cutoff``: upsert the days that new rows change; return the table."""
    cut = to_micros(cutoff)
    last = store.last_run()
    if last is not None and last[1] >= cut:
        return store.table()
    prev = None if last is None else last[1]
    seen = Seen.by_cutoff(logs, txs, transfers, prices, prev, cut)
    apply_run(store, report, cfg, seen, 1 if last is None else last[0] + 1, cut)
    return store.table()


def apply_run(store: UpsertStore, report: Report, cfg: AppConfig, seen: Seen, seq: int,
              marker: int) -> None:
    """Upsert the days changed by ``seen``'s new rows and record run ``seq``."""
    with temporary_tables(store.spark):
        _upsert(store, report, cfg, seen, seq, marker)


def _upsert(store: UpsertStore, report: Report, cfg: AppConfig, seen: Seen, seq: int, marker: int) -> None:
    old = store.table()
    before = store.contracts()
    found = C.tracked_contracts(seen.new_logs, cfg)
    known = materialize(
        before.unionByName(found).groupBy("role_set", "contract_address")
        .agg(F.min("first_marker_ts").alias("first_marker_ts"))
    )
    now = known.where(F.col("role_set") == F.lit(report.role_set))
    keys = C.contract_keys(now)
    prices = materialize(_prices_by_hour(seen.prices, cfg)) if report.priced else None
    if seen.first:
        rebuilt = report.rebuild_days(seen, cfg, keys, None)
        kept = old.limit(0)
    else:
        newly = now.join(before.where(F.col("role_set") == F.lit(report.role_set)),
                         "contract_address", "left_anti")
        changed = report.affected_days(seen, cfg, keys, newly)
        if prices is not None:
            changed = changed.unionByName(_repriced_days(store.prices(), prices))
        days = materialize_small(changed.distinct())
        rebuilt = report.rebuild_days(seen, cfg, keys, days)
        kept = old.join(days, "tx_dt", "left_anti")
    merged = report.finish(kept.select(*_base_columns(report)).unionByName(rebuilt))
    store.commit(seq, marker, merged, known, prices)


def _prices_by_hour(prices: DataFrame, cfg: AppConfig) -> DataFrame:
    """All grouped prices of each hour, as one row that can be compared."""
    return hourly_prices(prices, cfg).groupBy("hour").agg(
        F.sort_array(F.collect_list("avg_token_price_usd")).alias("prices"))


def _repriced_days(before: DataFrame, now: DataFrame) -> DataFrame:
    """Days with an hour whose prices came, went or changed since the last run."""
    return before.join(now.withColumnsRenamed({"prices": "new_prices"}), "hour", "full").where(
        ~F.col("prices").eqNullSafe(F.col("new_prices"))).select(F.to_date("hour").alias("tx_dt"))


def _base_columns(report: Report) -> list[str]:
    drop = {"running_avg_fee", "avg_num_active_users"}
    return [c for c in report.schema.fieldNames() if c not in drop]


def _days_of(df: DataFrame) -> DataFrame:
    return df.select(F.to_date("block_timestamp").alias("tx_dt"))


def _restrict(logs: DataFrame, days: DataFrame | None) -> DataFrame:
    """Rows of the given days, as block-time ranges that let the reader skip row groups.

    There are no more days than the calendar has, so they may come to the driver.
    """
    if days is None:
        return logs
    ranges: list[list[dt.date]] = []
    for day in sorted(row.tx_dt for row in days.select("tx_dt").distinct().collect() if row.tx_dt is not None):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    inside = F.lit(False)
    for first, end in ranges:
        inside = inside | ((F.col("block_timestamp") >= F.to_timestamp(F.lit(first.isoformat())))
                           & (F.col("block_timestamp") < F.to_timestamp(F.lit(end.isoformat()))))
    return logs.where(inside)


def _tracked_affected(seen: Seen, cfg: AppConfig, now: DataFrame, newly: DataFrame,
                      new_facts: DataFrame, sale_only: bool) -> DataFrame:
    """Days changed by new logs, new fact rows (transactions or transfers) and new contracts."""
    def only_sales(df: DataFrame) -> DataFrame:
        return df.where(F.col("event_name") == F.lit(cfg.sale_event)) if sale_only else df

    tracked = only_sales(C.logs_of_keys(seen.logs, now, cfg))
    by_logs = _days_of(only_sales(C.logs_of_keys(seen.new_logs, now, cfg)))
    # A transaction, its logs and its transfers share their block time, so only
    # the new rows' own days can hold logs that they change.
    # There are as many hashes as rows, so they are joined by a shuffle and not sent to every executor.
    arrived = materialize(new_facts.select("tx_hash", F.to_date("block_timestamp").alias("tx_dt")).distinct())
    near = only_sales(C.logs_of_keys(_restrict(seen.logs, arrived), now, cfg))
    changed = by_logs.unionByName(_days_of(near.join(arrived.hint("merge"), "tx_hash", "left_semi")))
    if newly.isEmpty():
        return changed
    # All earlier logs of a contract count from the run on that finds it.
    earlier = tracked.join(newly.select("contract_address"), "contract_address", "left_semi")
    return changed.unionByName(_days_of(earlier))


def _tracked_days(seen: Seen, cfg: AppConfig, now: DataFrame, days: DataFrame | None) -> DataFrame:
    logs = C.logs_of_keys(_restrict(seen.logs, days), now, cfg)
    return logs.select(*C.LOG_COLUMNS)


def _facts_of(facts: DataFrame, logs: DataFrame, days: DataFrame | None) -> DataFrame:
    """Fact rows (transactions or transfers) of the rebuilt logs' hashes.

    A full rebuild uses every fact row; a partial one keeps only the hashes of
    the rebuilt days' logs, so a run never aggregates the whole history of the fact
    tables. The hashes grow with the logs and stay on the executors.
    """
    if days is None:
        return facts
    hashes = materialize(logs.select("tx_hash").distinct())
    return _restrict(facts, days).join(hashes.hint("merge"), "tx_hash", "left_semi")


# ----------------------------------------------------------------- reports

def _gas_affected(seen: Seen, cfg: AppConfig, now: DataFrame, newly: DataFrame) -> DataFrame:
    txs = seen.new_txs.where(after_start("block_timestamp", cfg))
    return _tracked_affected(seen, cfg, now, newly, txs, sale_only=False)


def _gas_rebuild(seen: Seen, cfg: AppConfig, now: DataFrame, days: DataFrame | None) -> DataFrame:
    logs = _tracked_days(seen, cfg, now, days)
    return G.daily_gas_groups(logs, _facts_of(seen.txs, logs, days), cfg)


DAILY_GAS_REPORT = Report("txs_and_gas", DAILY_GAS, "activity", _gas_affected, _gas_rebuild,
                          G.with_running_fee)


def _tickets_affected(seen: Seen, cfg: AppConfig, now: DataFrame, newly: DataFrame) -> DataFrame:
    return _tracked_affected(seen, cfg, now, newly, seen.new_transfers, sale_only=True)


def _tickets_rebuild(seen: Seen, cfg: AppConfig, now: DataFrame, days: DataFrame | None) -> DataFrame:
    logs = _tracked_days(seen, cfg, now, days)
    return TK.daily_tickets(logs, _facts_of(seen.transfers, logs, days), seen.prices, cfg)


DAILY_TICKETS_REPORT = Report("tickets", DAILY_TICKETS, "sales", _tickets_affected, _tickets_rebuild,
                              lambda t: t, priced=True)


def _buyers_affected(seen: Seen, cfg: AppConfig, now: DataFrame, newly: DataFrame) -> DataFrame:
    paid = B.paid_transactions(seen.new_txs, cfg)
    return _tracked_affected(seen, cfg, now, newly, paid, sale_only=True)


def _buyers_rebuild(seen: Seen, cfg: AppConfig, now: DataFrame, days: DataFrame | None) -> DataFrame:
    logs = _tracked_days(seen, cfg, now, days)
    return B.daily_buyer_pairs(logs, _facts_of(seen.txs, logs, days), cfg).groupBy("tx_dt").agg(
        F.count(F.lit(1)).alias("num_active_users")
    )


DAILY_BUYERS_REPORT = Report("users", DAILY_BUYERS, "activity", _buyers_affected, _buyers_rebuild,
                             B.with_running_buyers)


def landing_cutoffs(tables: list[DataFrame], steps: int) -> list[dt.datetime]:
    """``steps`` evenly spaced cut-offs over the landing span, the last past every row."""
    span = None
    for df in tables:
        b = df.agg(F.min("_inserted_timestamp").alias("lo"), F.max("_inserted_timestamp").alias("hi"))
        span = b if span is None else span.unionByName(b)
    row = span.agg(
        F.unix_micros(F.min("lo")).alias("lo"), F.unix_micros(F.max("hi")).alias("hi")
    ).first()
    if row.lo is None:
        return []
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    width = (row.hi - row.lo) // steps
    cuts = [row.lo + width * (i + 1) for i in range(steps - 1)] + [row.hi + 1]
    return [epoch + dt.timedelta(microseconds=c) for c in cuts]

"""Gas groups that wait for their contract's role event.

Logs and transactions land before anyone knows that their contract belongs to
the application. The stream keeps them and says nothing until the role event
lands; then it emits the groups that were waiting, with what they held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainpulse.config import DEFAULT_CONFIG, AppConfig
from chainpulse.functions.numeric import eth_times_count
from chainpulse.operators.contracts import logs_of_keys, marked_contracts
from chainpulse.operators.sizing import materialize, materialize_small, temporary_tables
from chainpulse.plans.gas import GROUP_KEYS, transactions_after_start
from chainpulse.sources.schemas import ETH, TABLE_SCHEMAS
from chainpulse.sources.snapshots import complete_attempt
from chainpulse.streaming.batches import batch_folder, compact, read_batches, store_batch
from chainpulse.streaming.sources import merged_stream, rows_of

TABLES = ("event_logs", "chain_transactions")
_CONTRACTS = T.StructType([
    T.StructField("contract_address", T.StringType()),
    T.StructField("marker_landed", T.TimestampType()),
])
HELD_GAS = T.StructType([
    T.StructField("tx_dt", T.DateType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("waiting_since", T.TimestampType()),
    T.StructField("marker_landed", T.TimestampType()),
    T.StructField("tot_txs_count", T.LongType()),
    T.StructField("tot_eth_fee", ETH),
])
_VERSIONED = T.StructType([*HELD_GAS.fields, T.StructField("batch", T.LongType())])


def waiting_gas(logs: DataFrame, txs: DataFrame, contracts: DataFrame, cfg: AppConfig) -> DataFrame:
    """Daily gas groups over the log and transaction pairs that had landed before their contract's role event.

    ``contracts`` has ``contract_address`` and ``marker_landed``. A pair lands with the
    later of its two rows. Both sides are reduced per transaction before they meet.
    """
    waiting = logs_of_keys(logs, contracts, cfg).join(contracts, "contract_address").where(
        F.col("_inserted_timestamp") < F.col("marker_landed"))
    groups = waiting.withColumn("tx_dt", F.to_date("block_timestamp")).groupBy("tx_hash", *GROUP_KEYS, "marker_landed").agg(
        F.count(F.lit(1)).alias("logs"), F.min("_inserted_timestamp").alias("log_landed"))
    landed = transactions_after_start(txs, cfg).groupBy("tx_hash", F.col("_inserted_timestamp").alias("tx_landed")).agg(
        F.sum("tx_fee").alias("fee"))
    pairs = groups.join(landed, "tx_hash").where(F.col("tx_landed") < F.col("marker_landed")).groupBy(
        "tx_hash", *GROUP_KEYS, "marker_landed", "logs",
    ).agg(F.sum("fee").alias("fee"), F.min(F.greatest("log_landed", "tx_landed")).alias("landed"))
    return pairs.groupBy(*GROUP_KEYS, "marker_landed").agg(
        F.min("landed").alias("waiting_since"), F.count(F.lit(1)).alias("tot_txs_count"),
        F.sum(eth_times_count(F.col("fee"), F.col("logs"))).alias("tot_eth_fee"),
    ).select(*HELD_GAS.fieldNames())


def start_held_gas_stream(spark: SparkSession, landing: dict[str, str], out_root: str, checkpoint: str,
                          cfg: AppConfig = DEFAULT_CONFIG, available_now: bool = True,
                          compact_every: int = 50, files_per_batch: int = 1) -> StreamingQuery:
    """Emit a contract's waiting groups when its role event lands.

    ``landing`` names the folders of ``event_logs`` and ``chain_transactions``. A batch
    emits the groups of contracts whose role event is in it. If one table lands
    behind the other, rows from before a known role event can follow; then that
    contract's groups are emitted again and replace the earlier ones. Batches are
    stored under their number, so a stopped stream resumes without losing or
    repeating rows.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if complete_attempt(spark, batch_folder(f"{out_root}/out", batch_id)) is not None:
            return
        new = {t: store_batch(spark, f"{out_root}/bronze/{t}", batch_id, rows_of(batch, t)) for t in TABLES}
        seen = {t: read_batches(spark, f"{out_root}/bronze/{t}", TABLE_SCHEMAS[t], batch_id) for t in TABLES}
        with temporary_tables(spark):
            before = read_batches(spark, f"{out_root}/contracts", _CONTRACTS, batch_id - 1).groupBy("contract_address").agg(
                F.min("marker_landed").alias("known"))
            found = marked_contracts(new["event_logs"], cfg).join(before, "contract_address", "left").where(
                F.col("known").isNull() | (F.col("marker_landed") < F.col("known"))).drop("known")
            marked = store_batch(spark, f"{out_root}/contracts", batch_id, found)
            known = materialize_small(before.withColumnRenamed("known", "marker_landed").unionByName(marked).groupBy(
                "contract_address").agg(F.min("marker_landed").alias("marker_landed")))
            changed = marked.select("contract_address").union(_with_late_rows(new, seen["event_logs"], known)).distinct()
            contracts = materialize_small(known.join(materialize(changed), "contract_address", "left_semi"))
            rows = waiting_gas(seen["event_logs"], seen["chain_transactions"], contracts, cfg)
            store_batch(spark, f"{out_root}/out", batch_id, rows.withColumn("batch", F.lit(batch_id).cast("long")))
        for t in TABLES:
            compact(spark, f"{out_root}/bronze/{t}", TABLE_SCHEMAS[t], batch_id, compact_every)
        compact(spark, f"{out_root}/contracts", _CONTRACTS, batch_id, compact_every)
        compact(spark, f"{out_root}/out", _VERSIONED, batch_id, compact_every)

    stream = merged_stream(spark, {t: landing[t] for t in TABLES}, files_per_batch).writeStream.foreachBatch(process)
    stream = stream.option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")).start()


def _with_late_rows(new: dict[str, DataFrame], logs: DataFrame, known: DataFrame) -> DataFrame:
    """Known contracts that this batch brought rows from before their role event."""
    early = F.col("landed") < F.col("marker_landed")
    by_log = new["event_logs"].select("contract_address", F.col("_inserted_timestamp").alias("landed")).join(known, "contract_address").where(early)
    moved = new["chain_transactions"].groupBy("tx_hash").agg(F.min("_inserted_timestamp").alias("landed"))
    by_tx = logs.join(known, "contract_address").select("tx_hash", "contract_address", "marker_landed").distinct().join(
        moved, "tx_hash").where(early)
    return by_log.select("contract_address").union(by_tx.select("contract_address"))


def held_gas_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The groups that waited, as each contract's latest batch emitted them."""
    rows = read_batches(spark, f"{out_root}/out", _VERSIONED)
    latest = rows.groupBy("contract_address").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["contract_address", "batch"], "left_semi").select(*HELD_GAS.fieldNames())

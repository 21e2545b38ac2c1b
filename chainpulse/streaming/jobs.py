"""Streaming jobs: start a stream over landing folders, and read what it keeps.

``start_*`` functions return a running ``StreamingQuery``; ``available_now``
processes what has landed and stops, otherwise the stream polls every 30
seconds. ``*_result`` functions read the current result from the output
folder. Daily reports and tracked logs are refreshed per batch with the
incremental upsert of ``chainpulse.plans.incremental``; the sentiment series
keeps one row per day in Spark's state store; result pages and the quarantine
are stateless streams into Parquet sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainpulse.config import DEFAULT_CONFIG, AppConfig
from chainpulse.functions.payload import payload, raffle_key
from chainpulse.functions.time import epoch_text_to_timestamp, integer_text
from chainpulse.operators import contracts as C
from chainpulse.operators.quarantine import event_log_rejects
from chainpulse.operators.sizing import temporary_tables
from chainpulse.plans import incremental as INC
from chainpulse.sources import index_feed as IF
from chainpulse.sources import pages as PG
from chainpulse.sources.schemas import TABLE_SCHEMAS
from chainpulse.sources.snapshots import complete_attempt, list_children
from chainpulse.streaming.batches import compact, read_batches, store_batch
from chainpulse.streaming.sources import landing_stream, merged_stream, rows_of


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ----------------------------------------------------------------- daily reports

REPORT_TABLES = {
    "txs_and_gas": ("event_logs", "chain_transactions"),
    "tickets": ("event_logs", "eth_transfers"),
    "users": ("event_logs", "chain_transactions"),
}


def start_report_stream(spark: SparkSession, report: INC.Report, landing: dict[str, str],
                        out_root: str, checkpoint: str, prices: DataFrame | None = None,
                        cfg: AppConfig = DEFAULT_CONFIG, available_now: bool = True,
                        compact_every: int = 50, files_per_batch: int = 1) -> StreamingQuery:
    """Keep a daily report current as its source tables land.

    Every batch stores its raw rows per table (bronze) and then upserts the
    report days those rows change, as one incremental refresh run. It takes up to
    ``files_per_batch`` files of each table, which are read side by side. Every
    ``compact_every`` batches their rows are stored together.
    """
    tables = REPORT_TABLES[report.name]
    store = INC.UpsertStore(spark, f"{out_root}/table", report.schema)
    price_table = prices if prices is not None else spark.createDataFrame([], TABLE_SCHEMAS["token_prices"])

    def rows(t: str, upto: int, since: int = 0) -> DataFrame:
        if t not in tables:
            return spark.createDataFrame([], TABLE_SCHEMAS[t])
        return read_batches(spark, f"{out_root}/bronze/{t}", TABLE_SCHEMAS[t], upto, since)

    def process(batch: DataFrame, batch_id: int) -> None:
        last = store.last_run()
        if last is not None and last[0] >= batch_id + 1:
            return
        for t in tables:
            store_batch(spark, f"{out_root}/bronze/{t}", batch_id, rows_of(batch, t))
        seen = INC.Seen(
            logs=rows("event_logs", upto=batch_id),
            txs=rows("chain_transactions", upto=batch_id),
            transfers=rows("eth_transfers", upto=batch_id),
            prices=price_table,
            new_logs=rows("event_logs", upto=batch_id, since=batch_id),
            new_txs=rows("chain_transactions", upto=batch_id, since=batch_id),
            new_transfers=rows("eth_transfers", upto=batch_id, since=batch_id),
            first=last is None,
        )
        INC.apply_run(store, report, cfg, seen, batch_id + 1, batch_id)
        for t in tables:
            compact(spark, f"{out_root}/bronze/{t}", TABLE_SCHEMAS[t], batch_id, compact_every)

    stream = merged_stream(spark, {t: landing[t] for t in tables}, files_per_batch)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def report_result(spark: SparkSession, report: INC.Report, out_root: str) -> DataFrame:
    return INC.UpsertStore(spark, f"{out_root}/table", report.schema).table()


# ----------------------------------------------------------------- tracked logs

TRACKED_LOGS_SCHEMA = T.StructType(TABLE_SCHEMAS["event_logs"].fields + [T.StructField("raffle_id", T.StringType())])


def start_tracked_logs_stream(spark: SparkSession, landing_logs: str, out_root: str, checkpoint: str,
                              cfg: AppConfig = DEFAULT_CONFIG, available_now: bool = True,
                              compact_every: int = 50, files_per_batch: int = 1) -> StreamingQuery:
    """Emit logs of the application's contracts as they land.

    A batch emits its new logs of contracts known so far, plus the earlier
    logs of contracts whose qualifying role event arrived in this batch; so
    every log is emitted once, also when it landed before its contract was
    discovered. The known contracts are stored per batch, so a batch looks for
    role events only in its own rows and reads earlier batches only when it
    discovers a contract. Raw and emitted rows of every ``compact_every``
    batches are stored together.
    """
    bronze = f"{out_root}/bronze/event_logs"
    known_root = f"{out_root}/contracts"
    schema = TABLE_SCHEMAS["event_logs"]
    contracts_schema = T.StructType([
        T.StructField("contract_address", T.StringType()),
        T.StructField("first_marker_ts", T.TimestampType()),
    ])

    def process(batch: DataFrame, batch_id: int) -> None:
        if complete_attempt(spark, f"{out_root}/out/batch={batch_id:012d}") is not None:
            return
        new = store_batch(spark, bronze, batch_id, batch.select(*schema.fieldNames()))
        before = _latest_batch(spark, known_root, contracts_schema, below=batch_id)
        found = C.discovered_contracts(new, cfg, cfg.activity_roles)
        now = store_batch(spark, known_root, batch_id, before.unionByName(found).groupBy("contract_address").agg(
            F.min("first_marker_ts").alias("first_marker_ts")))
        newly = now.join(before, "contract_address", "left_anti")
        with temporary_tables(spark):
            emitted = C.logs_of_contracts(new, now, cfg)
            if not newly.isEmpty():
                old = read_batches(spark, bronze, schema, upto=batch_id - 1)
                emitted = emitted.unionByName(C.logs_of_contracts(old, newly, cfg))
            out = emitted.select(*C.LOG_COLUMNS).withColumn(
                "raffle_id",
                raffle_key(F.col("contract_address"), payload(F.col("decoded_log")).getField("raffleId")),
            )
            store_batch(spark, f"{out_root}/out", batch_id, out)
        compact(spark, bronze, schema, batch_id, compact_every)
        compact(spark, f"{out_root}/out", TRACKED_LOGS_SCHEMA, batch_id, compact_every)

    stream = landing_stream(spark, landing_logs, "event_logs", files_per_batch)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def tracked_logs_result(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/out", TRACKED_LOGS_SCHEMA)


# ----------------------------------------------------------------- quarantine

def start_quarantine_stream(spark: SparkSession, landing_logs: str, out_path: str, checkpoint: str,
                            available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Divert unreadable logs to a Parquet quarantine table (exactly once via the sink's log)."""
    rejects = event_log_rejects(landing_stream(spark, landing_logs, "event_logs", files_per_batch))
    writer = rejects.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def quarantine_result(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)


# ----------------------------------------------------------------- keyed state

def _store_complete(spark: SparkSession, out_root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, f"{out_root}/out", batch_id, batch)

    return process


def _latest_batch(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """The rows of the latest completed batch under ``root`` (with id < ``below``)."""
    names = [n for n in list_children(spark, root) if n.startswith("batch=")]
    for name in sorted(names, reverse=True):
        if below is not None and int(name.split("=", 1)[1]) >= below:
            continue
        done = complete_attempt(spark, f"{root}/{name}")
        if done is not None:
            return spark.read.schema(schema).parquet(done)
    return spark.createDataFrame([], schema)


SETTLED_SCHEMA = "timestamp timestamp, value int, value_classification string"


def start_sentiment_stream(spark: SparkSession, landing_responses: str, out_root: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep one settled reading per day in the state store as feed responses land.

    The state holds one row per reading timestamp (a calendar-bounded key);
    a later-fetched response replaces a reading however late it lands.
    """
    elements = IF.feed_elements(landing_stream(spark, landing_responses, "index_responses", files_per_batch)).select(
        "response_id", "fetched_at", "pos",
        epoch_text_to_timestamp(F.col("timestamp_text")).alias("timestamp"),
        integer_text(F.col("value_text")).alias("value"),
        "value_classification",
    ).where(F.col("timestamp").isNotNull())
    settled = elements.groupBy("timestamp").agg(
        F.max_by(F.struct("value", "value_classification"),
                 F.struct("fetched_at", "response_id", "pos")).alias("r"),
    ).select("timestamp", F.col("r.value").alias("value"),
             F.col("r.value_classification").alias("value_classification"))
    writer = settled.writeStream.outputMode("complete").foreachBatch(_store_complete(spark, out_root))
    return _start(writer, checkpoint, available_now)


def sentiment_result(spark: SparkSession, out_root: str, n: int = 30) -> DataFrame:
    settled = _latest_batch(spark, f"{out_root}/out", SETTLED_SCHEMA)
    return settled.orderBy(F.col("timestamp").desc()).limit(n).select("timestamp", "value")


# ----------------------------------------------------------------- result pages

def start_pages_stream(spark: SparkSession, landing_pages: str, kind: str, out_root: str,
                       checkpoint: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append every landed page of one kind; ``pages_result`` picks the latest copy of each."""
    pages = landing_stream(spark, landing_pages, "result_pages", files_per_batch).where(F.col("query_kind") == F.lit(kind))
    writer = pages.writeStream.format("parquet").option("path", f"{out_root}/out").outputMode("append")
    return _start(writer, checkpoint, available_now)


def pages_result(spark: SparkSession, out_root: str, kind: str) -> DataFrame:
    return PG.ingest_pages(spark.read.schema(TABLE_SCHEMAS["result_pages"]).parquet(f"{out_root}/out"), kind)

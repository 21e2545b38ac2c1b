"""Loading the source tables and resolving the shared working folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chainpulse.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table (``<source_dir>/<name>.parquet``) with its declared schema."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Sources:
    """Lazily read source tables of one folder."""

    spark: SparkSession
    source_dir: str
    # Results shared by the reports of one run (e.g. discovered contracts).
    memo: dict = field(default_factory=dict, compare=False, hash=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def event_logs(self) -> DataFrame:
        return self.table("event_logs")

    @property
    def chain_transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @property
    def eth_transfers(self) -> DataFrame:
        return self.table("eth_transfers")

    @property
    def token_prices(self) -> DataFrame:
        return self.table("token_prices")

    @property
    def index_responses(self) -> DataFrame:
        return self.table("index_responses")

    @property
    def result_pages(self) -> DataFrame:
        return self.table("result_pages")

    @property
    def result_queries(self) -> DataFrame:
        return self.table("result_queries")


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Prepare a session for the reports and return its source tables.

    Reports bucket time by UTC day and hour, so the session time zone is
    pinned to UTC before any date is derived. Shuffle settings are sized to
    the inputs (see ``size_shuffles``).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    size_shuffles(spark, source_dir)
    return Sources(spark, source_dir)


TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Input bytes per initial shuffle partition: the reports shuffle pruned,
# filtered and partially aggregated rows, a fraction of what they scan.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 512 * 1024 * 1024


def table_fingerprint(spark: SparkSession, source_dir: str, name: str) -> str:
    """Size, file count and modification time of a table's files (metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(source_dir, f"{name}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "missing"
    summary = fs.getContentSummary(path)
    stamp = fs.getFileStatus(path).getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{stamp}"


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength()) if fs.exists(path) else 0


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def size_shuffles(spark: SparkSession, source_dir: str) -> None:
    """Turn on adaptive execution and size shuffles to the input.

    The initial number of shuffle partitions is raised (never lowered) to one
    per 512 MiB of the largest source table, so a partition of the largest shuffle
    fits an executor's memory without millions of shuffle blocks; adaptive
    execution then coalesces small partitions and splits skewed ones at run
    time. Scan splits are 256 MiB. Set ``chainpulse.sizeShuffles=false`` to keep
    the session's own settings.
    """
    if spark.conf.get("chainpulse.sizeShuffles", "true").lower() == "false":
        return
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(TARGET_PARTITION_BYTES))
    raise_shuffle_partitions(spark, source_dir, TABLE_SCHEMAS)


def raise_shuffle_partitions(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> None:
    """Have one initial shuffle partition per 512 MiB of the largest of ``tables``, or more if the session does.

    ``chainpulse.sizeShuffles=false`` keeps the session's number.
    """
    if spark.conf.get("chainpulse.sizeShuffles", "true").lower() == "false":
        return
    largest = max(input_bytes(spark, os.path.join(source_dir, f"{name}.parquet")) for name in tables)
    wanted = largest // INPUT_BYTES_PER_SHUFFLE_PARTITION
    current = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and stored tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_context_checkpoint(spark, conf_dir)
        return conf_dir
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session needs a shared folder"
        )
    local_dir = tempfile.mkdtemp(prefix="chainpulse-work-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(path)

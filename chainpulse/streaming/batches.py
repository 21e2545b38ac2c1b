"""Per-batch storage with exactly-once writes.

Each micro-batch's rows of a table are stored under ``batch=<id>`` with the
attempt scheme of the snapshots: a retried batch reuses a completed write
instead of adding its rows again, and an interrupted write is ignored.

A long history is read from few folders: every so many batches their rows are
stored together under ``compact=<first>-<last>``, and every so many of those
again. So a row is copied once per level, and levels grow with the logarithm of
the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainpulse.sources.snapshots import complete_attempt, list_children, store_once


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def store_batch(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> DataFrame:
    return store_once(spark, batch_folder(root, batch_id), lambda: rows, rows.schema)


def _span(name: str) -> tuple[int, int] | None:
    """First and last batch of a folder, or None if it holds no batches."""
    kind, _, ids = name.partition("=")
    if kind not in ("batch", "compact"):
        return None
    first, _, last = ids.partition("-")
    return int(first), int(last or first)


def batch_paths(spark: SparkSession, root: str, upto: int | None = None, since: int = 0) -> list[str]:
    """The fewest folders that hold the completed batches with ``since`` <= id <= ``upto``."""
    root = root.rstrip("/")
    spans = [(span, name) for name in list_children(spark, root) if (span := _span(name)) is not None]
    paths, following = [], since
    for (first, last), name in sorted(spans, key=lambda found: (found[0][0], -found[0][1])):
        if first < following or (upto is not None and last > upto):
            continue
        done = complete_attempt(spark, f"{root}/{name}")
        if done is not None:
            paths.append(done)
            following = last + 1
    return paths


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 upto: int | None = None, since: int = 0) -> DataFrame:
    """Rows of the completed batches with ``since`` <= id <= ``upto``."""
    paths = batch_paths(spark, root, upto, since)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, every: int) -> None:
    """Store the latest ``every`` batches together if ``batch_id`` completes them, and so on per level."""
    if every < 2:
        raise ValueError(f"a compaction takes 2 batches or more, not {every}")
    span = every
    while (batch_id + 1) % span == 0:
        first = batch_id + 1 - span
        rows = read_batches(spark, root, schema, batch_id, first)
        store_once(spark, f"{root.rstrip('/')}/compact={first:012d}-{batch_id:012d}", lambda: rows, schema)
        span *= every

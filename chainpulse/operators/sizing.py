"""Materializing intermediate results, and broadcasting a side only after checking its size.

A discovered contract list or an hourly price table is small in practice, but
nothing in the data bounds it. ``materialize_small`` writes such a side once
as a Parquet table in the shared working folder (so a lost executor does not
force a rescan of the fact table, and the lineage is cut), counts it, and marks
it for broadcast only when its rows and bytes are under their limits. Beyond them the
join is left to a shuffle, with adaptive execution free to re-plan it at run
time.

Writing a table computes its input once; ``DataFrame.checkpoint`` would
compute it twice (once to count, once to write) unless it were cached first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.sources.tables import delete_folder, work_dir

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_LIMIT_KEY = "chainpulse.broadcast.maxRows"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes in this block when it ends.

    For work that stores its result before the block ends; a DataFrame that
    still reads one of the tables can't be used afterwards.
    """
    paths: list[str] = []
    outer = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(outer)
        for path in paths:
            delete_folder(spark, path)


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_LIMIT_KEY, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared working folder and read it from there.

    Used where one result feeds several branches of a plan (rows and their
    running mean, say): without it each branch would recompute it from the
    fact tables.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/intermediate/{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame, max_rows: int | None = None, store: bool = True) -> DataFrame:
    """Materialize ``df`` and hint it for broadcast when its row count is under the limit.

    With ``store=False`` (for a cheap projection of an already stored table)
    only the count is taken.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    stored = materialize(df) if store else df
    rows = stored.count()
    size = int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(stored) if rows <= limit and size <= MAX_BROADCAST_BYTES else stored

"""Dated snapshots of report results.

A daily run stores each report once per run day and reuses it on rerun. A
snapshot lives at ``<root>/<dataset>/key=<digest>/as_of=<YYYY-MM-DD>/`` where
the digest covers the configuration and the inputs, so different settings or
sources never share one, and dates are ISO, so two days never collide.

Each build writes a new attempt folder; Spark's ``_SUCCESS`` marker, written
only when the job commits, marks a complete attempt. A rerun reads the first
complete attempt; an attempt without the marker (a run that stopped midway)
is ignored and a fresh attempt is built next to it. Nothing is deleted, so a
reader never sees a half-replaced snapshot.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def snapshot_dir(root: str, dataset: str, key: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{dataset}/key={key}/as_of={as_of.isoformat()}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt folder under ``folder`` that carries a completion marker."""
    for name in list_children(spark, folder):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def daily_snapshot(
    spark: SparkSession,
    root: str,
    dataset: str,
    key: str,
    as_of: dt.date,
    build: Callable[[], DataFrame],
    schema: T.StructType,
) -> DataFrame:
    """Read the complete snapshot of ``as_of``; build and store it first when there is none."""
    folder = snapshot_dir(root, dataset, key, as_of)
    return store_once(spark, folder, lambda: build().select(*schema.fieldNames()), schema)


def store_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read the first complete attempt under ``folder``, writing one from ``build()`` if needed."""
    done = complete_attempt(spark, folder)
    if done is None:
        df = build()
        schema = schema or df.schema
        attempt = f"{folder}/attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(attempt)
        done = complete_attempt(spark, folder)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(done)

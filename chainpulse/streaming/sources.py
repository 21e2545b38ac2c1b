"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.sources.schemas import TABLE_SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files landing under ``folder`` (searched recursively) as ``table`` rows."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def envelope_schema(tables: list[str]) -> list[T.StructField]:
    fields: dict[str, T.StructField] = {}
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            fields.setdefault(f.name, f)
    return list(fields.values())


def merged_stream(spark: SparkSession, landing: dict[str, str], files_per_batch: int = 1) -> DataFrame:
    """One stream of several landing tables, each row tagged with its table in ``_table``.

    A single stream gives one checkpoint and one batch id for all tables, so
    a batch's rows of every table are applied together.
    """
    out = None
    for table, folder in landing.items():
        s = landing_stream(spark, folder, table, files_per_batch).withColumn("_table", F.lit(table))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def rows_of(batch: DataFrame, table: str) -> DataFrame:
    """The rows of one table in a merged batch, with that table's columns."""
    return batch.where(F.col("_table") == F.lit(table)).select(*TABLE_SCHEMAS[table].fieldNames())

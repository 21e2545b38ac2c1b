"""Expanding a count into rows, spread over tasks.

``F.explode(F.sequence(...))`` on one row produces all its rows in one task.
``explode_range`` first produces one row per chunk, redistributes the chunks,
and only then expands each chunk, so a row asking for millions of positions is
spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def explode_range(df: DataFrame, count_col: str, out_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated with ``out_col`` = 0 .. count-1 (no rows when count <= 0)."""
    n = F.col(count_col).cast("long")
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    ).repartition("_chunk", *[c for c in df.columns if c != count_col][:1])
    lo = F.col("_chunk") * chunk
    hi = F.least(n, (F.col("_chunk") + 1) * chunk) - 1
    return chunks.withColumn(out_col, F.explode(F.sequence(lo, hi))).drop("_chunk")

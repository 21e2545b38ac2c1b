"""Cumulative means over days.

The reports attach to every row the mean of a value over all rows whose day
is on or before the row's day (rows of one day are peers and share it). A
window ordered over all rows would run in a single task; instead the value is
reduced to one (sum, count) pair per day, the cumulative sums run over that
per-day table (one row per calendar day, so its size is bounded by the date
span, not by the data), and the result is joined back by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize


def daily_cumulative_mean(df: DataFrame, day_col: str, value_col: str, out_col: str) -> DataFrame:
    """One row per day with the mean of ``value_col`` over all rows up to that day."""
    per_day = df.groupBy(day_col).agg(
        F.sum(value_col).alias("_s"), F.count(value_col).alias("_n")
    )
    upto = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        day_col,
        F.try_divide(F.sum("_s").over(upto), F.sum("_n").over(upto)).alias(out_col),
    )


def with_running_mean(df: DataFrame, day_col: str, value_col: str, out_col: str) -> DataFrame:
    """``df`` with ``out_col``: the cumulative mean of ``value_col`` by ``day_col``.

    ``df`` is computed once (written to the working folder) since both the rows and the per-day
    sums read it.
    """
    df = materialize(df)
    cum = daily_cumulative_mean(df, day_col, value_col, out_col)
    # One row per calendar day: bounded by the date span of the report.
    return df.join(F.broadcast(cum), day_col, "inner")

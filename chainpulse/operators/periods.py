"""Reporting periods of the dashboard.

A period keeps days strictly after a cut-off and has no upper bound:
'Last 7 days', 'Last month', 'Last 3 months' and 'Last year' keep days after
the run day minus 7, 30, 90 and 365 days; 'This year' keeps days after
January 1 of the run day's year (so January 1 itself is dropped); 'All time'
and any unknown label keep everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Period labels of the dashboard, in the order it offers them, and the
# trailing-day lengths of the fixed-length ones.
PERIOD_LABELS = ("Last 7 days", "Last month", "Last 3 months", "Last year", "This year", "All time")
TRAILING_DAYS = {"Last 7 days": 7, "Last month": 30, "Last 3 months": 90, "Last year": 365}


def period_cutoff(label: str, as_of: dt.date) -> dt.date | None:
    """The exclusive lower bound of a period, or None when it keeps everything."""
    if label in TRAILING_DAYS:
        return as_of - dt.timedelta(days=TRAILING_DAYS[label])
    if label == "This year":
        return as_of.replace(month=1, day=1)
    return None


def period_predicate(label: str, as_of: dt.date, day_col: str = "tx_dt") -> Column:
    cutoff = period_cutoff(label, as_of)
    if cutoff is None:
        return F.lit(True)
    return F.col(day_col) > F.lit(cutoff)


def filter_period(df: DataFrame, label: str, as_of: dt.date, day_col: str = "tx_dt") -> DataFrame:
    """Rows of ``df`` inside the period ``label`` for run day ``as_of``."""
    cutoff = period_cutoff(label, as_of)
    return df if cutoff is None else df.where(F.col(day_col) > F.lit(cutoff))


def each_period(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Each row once for every period that keeps it (at most six), named in ``period``."""
    tagged = F.array(*[F.when(period_predicate(label, as_of), F.lit(label)) for label in PERIOD_LABELS])
    return df.withColumn("period", F.explode(F.array_compact(tagged)))

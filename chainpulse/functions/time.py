"""Time buckets and reporting-period bounds, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainpulse.config import AppConfig


# Timestamps are microseconds in a 64-bit integer.
_MAX_SECONDS = (2**63 - 1) // 1_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp (the session is pinned to UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column | str) -> Column:
    """Start of the hour of a timestamp."""
    return F.date_trunc("hour", ts)


def start_instant(cfg: AppConfig) -> Column:
    """The reporting start as a timestamp literal, independent of any time zone."""
    return F.timestamp_seconds(F.lit(cfg.start_epoch))


def after_start(ts: Column | str, cfg: AppConfig) -> Column:
    """Strictly after the reporting start: a row exactly at the start is excluded."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c > start_instant(cfg)


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch seconds given as integer text; null for anything else, and for times no timestamp can hold."""
    cleaned = F.trim(text)
    seconds = F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("long"))
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds))


def integer_text(text: Column) -> Column:
    """An integer given as text (or as a JSON number's digits); null otherwise."""
    cleaned = F.trim(text)
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("int"))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)

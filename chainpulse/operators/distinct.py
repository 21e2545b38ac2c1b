"""Distinct counts by estimate, exact where the count is small.

For very large histories an exact distinct count per group shuffles every
(group, value) pair. ``estimated_distinct`` instead keeps a fixed-size
HyperLogLog sketch per group, which combines map-side, with a relative
standard error of 1% (so 5% is five standard errors). Small groups, where an
estimate would be visibly off, are counted exactly in a second pass that reads
only the rows of those groups: the groups whose estimate is at most
``exact_below`` (far above any count a 1% estimate could mistake for 100).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize, materialize_small


def estimated_distinct(
    df: DataFrame,
    keys: list[str],
    value: str,
    out: str,
    count_null: bool = False,
    rsd: float = 0.01,
    exact_below: int = 400,
) -> DataFrame:
    """Per group of ``keys``: ``out`` = distinct values of ``value`` (estimated for large groups).

    With ``count_null`` a null value counts as one value of its own.
    """
    hashed: Column = F.xxhash64(F.col(value)) if count_null else F.col(value)
    # One row per group: computed once, then read by both the key filter and the result.
    est = materialize(df.groupBy(*keys).agg(F.approx_count_distinct(hashed, rsd).alias("_est")))
    small = materialize_small(est.where(F.col("_est") <= exact_below).select(*keys), store=False)
    exact_count = F.count_distinct(F.col(value))
    if count_null:
        exact_count = exact_count + F.max(F.col(value).isNull().cast("int"))
    exact = (
        df.alias("d").join(small.alias("s"), _same_keys("d", "s", keys), "left_semi")
        .groupBy(*keys).agg(exact_count.alias("_exact"))
    )
    joined = est.alias("e").join(exact.alias("x"), _same_keys("e", "x", keys), "left")
    return joined.select(
        *[F.col(f"e.{k}").alias(k) for k in keys],
        F.coalesce(F.col("x._exact"), F.col("e._est")).cast("long").alias(out),
    )


def _same_keys(left: str, right: str, keys: list[str]) -> Column:
    """Null-safe equality on every key, so a null key is a group like any other."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond

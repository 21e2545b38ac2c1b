"""Mixtures of sources by temperature.

A source's weight is its share of all tokens to a power between 0 and 1: at 1
sources keep their shares, at 0 all weigh the same. The exponent is found by
narrowing an interval until the mixture has the wanted entropy, or until no
source is repeated more than allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

REPETITION_LIMIT = 2.0
BLOCK_TOKENS = 1_000_000
ROWS_PER_RUN = 20_000
_POINTS, _PASSES = 16, 5


def _tokens() -> Column:
    """Words of a text, as a measure of its tokens."""
    trimmed = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long")


def _place(digest: Column, copy: Column) -> Column:
    """Where a document stands in one copy's permutation of its source, from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(digest, copy.cast("long")), 11) / 2.0**53


def find_exponent(
    totals: DataFrame, repetition_limit: float = REPETITION_LIMIT, entropy: float | None = None, budget: float | None = None,
) -> float:
    """The smallest exponent that keeps to the repetition limit, or to the entropy (in nats) if one is given.

    ``totals`` has the ``tokens`` of each source. Both measures fall as the
    exponent grows, so each pass tries several exponents at once and goes on
    with the interval in which the target lies. One row a pass comes back.
    """
    totals = totals.filter("tokens > 0")
    whole = totals.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("largest")).first()
    if not whole["all"]:
        return 1.0
    share = F.col("tokens") / whole["all"]
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _POINTS for i in range(_POINTS + 1)]
        sums = totals.agg(*(column for i, x in enumerate(tried) for column in (
            F.sum(F.pow(share, F.lit(x))).alias(f"sum_{i}"),
            F.sum(F.pow(share, F.lit(x)) * F.log(share)).alias(f"logs_{i}"),
            F.max(F.pow(share, F.lit(x - 1))).alias(f"most_{i}")))).first()

        def fits(i: int, x: float) -> bool:
            total = sums[f"sum_{i}"]
            if entropy is not None:
                return math.log(total) - x * sums[f"logs_{i}"] / total <= entropy
            times = budget / (whole["all"] * total) if budget else (whole["largest"] / whole["all"]) ** (1 - x)
            return sums[f"most_{i}"] * times <= repetition_limit

        at = next((i for i, x in enumerate(tried) if fits(i, x)), _POINTS)
        if at == 0:
            return tried[0]
        low, high = tried[at - 1], tried[at]
    return high


def mix_sources(
    docs: DataFrame, repetition_limit: float = REPETITION_LIMIT, entropy: float | None = None, budget: float | None = None,
) -> DataFrame:
    """Repeat or thin out sources until their tokens have the weights of the temperature mixture.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``budget`` is the number of
    tokens (words) in the mixture. Without it, the source that is repeated
    least comes exactly once and so no document is left out. A source comes in
    whole copies, each in an order of its own, and the last one stops when the
    source has spent its part of the budget.

    Returns one row per document and copy: ``row`` (the whole input row),
    ``weight`` (of its source), ``copy`` (from 0) and ``block``. Blocks hold about a
    million tokens and every source at its weight, so reading them in turn
    keeps the mixture throughout. A missing source is a source of its own. A
    source without any words comes once. Repeated rows stand together in every
    order and are all kept or all left out.
    """
    keyed = docs.select(F.struct("*").alias("row"), "source", _tokens().alias("tokens"),
                        F.xxhash64("doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")))).alias("digest"))
    sizes = materialize(keyed.select("source", "tokens", "digest"))
    totals = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")))
    exponent = find_exponent(totals, repetition_limit, entropy, budget)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    whole = totals.agg(F.sum(power).alias("powers"), F.max("tokens").alias("largest")).first()
    powers, largest = whole["powers"] or 1.0, float(whole["largest"] or 0)
    spent = float(budget or largest ** (1 - exponent) * powers)
    # Rounded, so that powers don't turn one copy into almost one.
    times = F.when(F.col("tokens") > 0, F.round(power / powers * spent / F.col("tokens"), 9)).otherwise(1.0)
    sources = totals.select(
        F.col("source").alias("of"), (power / powers).alias("weight"), times.alias("times"), F.floor(times).alias("full"),
        ((times - F.floor(times)) * F.col("tokens")).alias("rest"), F.ceil(F.col("n") / ROWS_PER_RUN).alias("runs"))

    # Sums over runs of the last copy's order tell in which run it stops; only
    # that run is added up row by row.
    last = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "tokens", "rest", _place(F.col("digest"), F.col("full")).alias("place"), "runs").withColumn(
        "run", F.floor(F.col("place") * F.col("runs")))
    in_order = Window.partitionBy("of").orderBy("run")
    stops = materialize(
        last.groupBy("of", "run", "rest").agg(F.sum("tokens").alias("tokens")).withColumn("sum", F.sum("tokens").over(in_order))
        .filter((F.col("sum") >= F.col("rest")) & (F.col("sum") - F.col("tokens") < F.col("rest")))
        .select(F.col("of").alias("stop_of"), F.col("run").alias("stop_run"), (F.col("sum") - F.col("tokens")).alias("before")))
    inside = Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    limits = (
        last.join(stops, F.col("of").eqNullSafe(F.col("stop_of")) & (F.col("run") == F.col("stop_run")))
        .withColumn("sum", F.col("before") + F.sum("tokens").over(inside))
        .filter("sum <= rest").groupBy("of").agg(F.max("place").alias("limit")))
    first_of_run = stops.select(F.col("stop_of"), F.col("stop_run"))
    plan = materialize(
        sources.join(first_of_run, F.col("of").eqNullSafe(F.col("stop_of")), "left")
        .join(limits.withColumnRenamed("of", "limit_of"), F.col("of").eqNullSafe(F.col("limit_of")), "left")
        # Up to the start of the run in which it stops, if that run gives nothing.
        .select("of", "weight", "times", "full", F.coalesce("limit", F.col("stop_run") / F.col("runs") - 2.0**-53, F.lit(-1.0)).alias("limit")))

    taken = F.col("full") + (_place(F.col("digest"), F.col("full")) <= F.col("limit")).cast("long")
    blocks = max(1, math.ceil(spent / BLOCK_TOKENS))
    copies = keyed.join(plan, F.col("source").eqNullSafe(F.col("of"))).filter(taken > 0).select(
        "row", "weight", "times", "digest", F.explode(F.sequence(F.lit(0).cast("long"), taken - 1)).alias("copy"))
    along = (F.col("copy") + _place(F.col("digest"), F.col("copy"))) / F.greatest("times", F.lit(1e-9))
    return copies.select("row", "weight", "copy", F.least(F.floor(along * blocks), F.lit(blocks - 1)).alias("block"))

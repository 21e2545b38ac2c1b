"""Quality rules: fixed limits, then robust outliers per language and source.

Each document is a vector of transformed statistics. For every language and
source, the minimum covariance determinant estimates where ordinary documents
lie: it looks for the half of the documents with the tightest scatter, so junk
cannot pull the estimate towards itself as long as it is the smaller part. The
search starts from several places, as from a single one it can end in the junk.
Documents too far from the estimate, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE_SHARE = 0.5
STARTS = 8
REFINEMENTS = 3
# How often four normal statistics would lie beyond the cut. It is that seldom because
# real ones have heavier tails, and a short text varies more than a long one.
TAIL = 1e-16
_CHI2_MEDIAN = 3.357  # of four degrees of freedom


def _chi2_cut(tail: float) -> float:
    """The value that chi-squared with four degrees of freedom exceeds with probability ``tail``."""
    half = -math.log(tail)
    for _ in range(50):  # the tail is exp(-half) * (1 + half)
        half = math.log((1 + half) / tail)
    return 2 * half


MAX_DISTANCE = _chi2_cut(TAIL)  # squared

FEATURES = ("word_length", "symbols", "repeats", "dup_lines")
# Scatter that a group is always granted, per statistic, so that a group whose
# documents all agree does not reject the first that differs slightly. For symbols,
# ordinary texts have next to none: one in a hundred characters is still near, one in ten is far.
_FLOOR = {"word_length": 0.05, "symbols": 0.02, "repeats": 0.12, "dup_lines": 0.12}
_GROUP = ("lang", "source")
_SEARCH = (*_GROUP, "start")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated words of every whole text.

    Words are runs of characters other than white space. ``n_repeat_words``
    counts the words that lie in a window of three words found at least twice
    in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = docs.select(
        "doc_id", *_GROUP,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("words"),
        (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"))
    windows = split.select("*", F.size("words").alias("n"), F.expr("""
        CASE WHEN size(words) >= 3 THEN transform(
            slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))) END
    """).alias("windows"), F.expr("length(bin(size(words)))").alias("bits"))
    # A window's hash gives up its lowest bits to its place, so that one sort
    # of plain numbers brings equal windows together.
    placed = windows.select("*", F.expr("""
        CASE WHEN size(array_distinct(windows)) < size(windows) THEN sort_array(
            transform(windows, (h, i) -> shiftleft(shiftright(h, bits), bits) | CAST(i AS BIGINT))) END
    """).alias("placed"))
    repeated = placed.select("*", F.expr("""
        sort_array(transform(
            filter(placed, (x, i) -> shiftright(x, bits) = shiftright(get(placed, i - 1), bits)
                                  OR shiftright(x, bits) = shiftright(get(placed, i + 1), bits)),
            x -> x & (shiftleft(1L, bits) - 1)))
    """).alias("places"))
    covered = F.expr("""
        aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)
    """)
    return repeated.select(
        "doc_id", *_GROUP, F.col("n").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))


def _features() -> dict[str, Column]:
    """Statistics on scales where ordinary documents scatter evenly."""
    def share(part: str, whole: Column) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(whole, F.lit(1)))))

    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": share("n_symbols", F.col("word_chars")),
        "repeats": share("n_repeat_words", F.col("n_words")),
        "dup_lines": share("n_dup_lines", F.col("n_lines")),
    }


def _with_group(rows: DataFrame, groups: DataFrame, keys: tuple[str, ...] = _GROUP) -> DataFrame:
    """Attach a group's rows to each of its documents; a missing language or source is a value of its own."""
    named = groups.withColumnsRenamed({name: f"of_{name}" for name in keys})
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in keys]
    return rows.join(named, reduce(Column.__and__, same)).drop(*(f"of_{name}" for name in keys))


def _squared_distance() -> Column:
    """Squared Mahalanobis distance, from the inverse Cholesky factor of the scatter."""
    parts = [
        reduce(Column.__add__, [F.col(f"w_{i}_{j}") * (F.col(x) - F.col(f"mean_{x}")) for j, x in enumerate(FEATURES[: i + 1])])
        for i in range(len(FEATURES))]
    return reduce(Column.__add__, [part * part for part in parts])


def _starts(rows: DataFrame) -> DataFrame:
    """First centres of each group, with its quartile ranges as scatter: the medians, and documents drawn by a hash."""
    found = rows.groupBy(*_GROUP).agg(
        *(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(x) for x in FEATURES),
        *(F.min(F.struct(F.xxhash64("doc_id", F.lit(k)).alias("drawn"), *FEATURES)).alias(f"start_{k}") for k in range(1, STARTS)))
    centres = [F.struct(F.lit(0).alias("start"), *(F.col(x)[1].alias(f"mean_{x}") for x in FEATURES))] + [
        F.struct(F.lit(k).alias("start"), *(F.col(f"start_{k}")[x].alias(f"mean_{x}") for x in FEATURES)) for k in range(1, STARTS)]
    weights = [
        (1 / F.greatest(F.lit(_FLOOR[x]), 0.7413 * (F.col(x)[2] - F.col(x)[0])) if i == j else F.lit(0.0)).alias(f"w_{i}_{j}")
        for i, x in enumerate(FEATURES) for j in range(i + 1)]
    return found.select(*_GROUP, *weights, F.inline(F.array(*centres)))


def _estimate(core: DataFrame) -> DataFrame:
    """Mean, inverse Cholesky factor and log-determinant of the scatter of each core, one per group and start."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    found = core.groupBy(*_SEARCH).agg(
        *(F.avg(x).alias(f"mean_{x}") for x in FEATURES),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i, j in pairs))
    # Each step is a level of its own, as it uses the columns before it often.
    for i, j in pairs:
        rest = [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)]
        value = reduce(Column.__sub__, rest, F.col(f"c_{i}_{j}"))
        floor = _FLOOR[FEATURES[i]] ** 2
        found = found.withColumn(
            f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(0.0)) + floor) if i == j else value / F.col(f"l_{j}_{j}"))
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = [F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)]
            value = reduce(Column.__sub__, rest, F.lit(1.0 if i == j else 0.0))
            found = found.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    determinant = reduce(Column.__add__, [2 * F.log(f"l_{i}_{i}") for i in range(len(FEATURES))])
    return found.select(
        *_SEARCH, *(f"mean_{x}" for x in FEATURES), *(f"w_{i}_{j}" for i, j in pairs), determinant.alias("determinant"))


def _tightest(estimates: DataFrame) -> DataFrame:
    """Of each group's estimates, the one with the smallest determinant."""
    values = [name for name in estimates.columns if name not in (*_SEARCH, "determinant")]
    best = estimates.groupBy(*_GROUP).agg(F.min(F.struct("determinant", "start", *values)).alias("best"))
    return best.select(*_GROUP, *(f"best.{name}" for name in values))


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Judge every document by fixed limits and as an outlier of its language and source.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. The limits
    reject texts of fewer than 50 words and texts in which over half the words
    lie in repeated windows. The others give the robust estimates, and are
    rejected beyond ``max_distance`` (squared, in units of the group's scatter).

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``distance`` (null where the limits failed). A null text has no
    words and so fails; a null language or source is a group of its own; rows
    that repeat count each time; other columns are ignored.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(text_statistics(docs).withColumn("base_failed", base_failed).withColumns(_features()))
    passed = rows.filter(~F.col("base_failed")).select("doc_id", *_GROUP, *FEATURES)
    searches = materialize(_starts(passed))
    for _ in range(REFINEMENTS):
        measured = _with_group(passed, searches).withColumn("distance", _squared_distance()).select(*_SEARCH, *FEATURES, "distance")
        cut = measured.groupBy(*_SEARCH).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        searches = materialize(_estimate(_with_group(measured, materialize(cut), _SEARCH).filter("distance <= cut")))
    groups = materialize(_tightest(searches))
    typical = _with_group(passed, groups).groupBy(*_GROUP).agg(F.percentile_approx(_squared_distance(), 0.5, 1000).alias("typical"))
    scaled = materialize(_with_group(groups, typical))
    distance = _squared_distance() / F.greatest(F.lit(1.0), F.col("typical") / _CHI2_MEDIAN)
    same = [rows[name].eqNullSafe(scaled[name]) for name in _GROUP]
    return rows.join(scaled, reduce(Column.__and__, same), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (distance <= max_distance)).alias("kept"),
        F.when(~F.col("base_failed"), distance).alias("distance"))

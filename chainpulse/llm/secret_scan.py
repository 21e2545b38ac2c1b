"""Secrets in texts: known forms, and strings that look random for their length.

A long run of letters and digits is tested twice. Against chance, with a
chi-squared test of how evenly it uses its alphabet, a test of its runs of
character classes and a test of the correlation between neighbours: a secret
passes all three. And against ordinary writing, which repeats few letters often
and seldom changes between capitals, small letters and digits. The second gives
the probability that writing looks so random; from these, the false-discovery
rate is held per length band over the whole corpus, as short runs are many and
look random more easily.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Alphabets by size, smallest first: the first that holds a run is its encoding.
# With each, how many of its characters are of each class.
_ENCODINGS = (
    ((10, 6), re.compile(r"[0-9a-f]+|[0-9A-F]+")),
    ((6, 26), re.compile(r"[A-Z2-7]+|[a-z2-7]+")),
    ((10, 26), re.compile(r"[0-9a-z]+|[0-9A-Z]+")),
    ((10, 26, 26), re.compile(r"[A-Za-z0-9]+")),
    ((10, 26, 26, 2), re.compile(r"[A-Za-z0-9+/_-]+")),
)
# Of ordinary writing: the sum of squared and of cubed letter shares, and how
# often neighbours differ in class. Languages in Latin script lie close together.
_SQUARES, _CUBES, _CLASS_CHANGES = 0.07, 0.0065, 0.05
_CHANCE_LEVEL = 0.001
BANDS = (20, 28, 40, 64, 128)
_STEPS = 4  # bins of the p-value for each power of ten
FALSE_DISCOVERIES = 0.01


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (index in ``KINDS``) and end of every secret of a known form, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _at_least(k: int, n: int, rate: float) -> float:
    """Chance of ``k`` or more successes in ``n`` trials; the normal distribution serves for many trials."""
    if n > 200:
        return _normal_tail((k - 0.5 - n * rate) / math.sqrt(n * rate * (1 - rate)))
    return min(1.0, sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k, n + 1)))


def _class(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def looks_random(run: str) -> tuple[bool, float]:
    """Whether ``run`` passes the tests of chance, and how likely writing looks so random."""
    run = run.rstrip("=")
    of_class = next(of_class for of_class, alphabet in _ENCODINGS if alphabet.fullmatch(run))
    size = sum(of_class)
    n = len(run)
    squares = sum(count * count for count in Counter(run).values())
    uneven = size / n * squares - n
    even_p = _normal_tail((uneven - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))

    classes = [_class(char) for char in run]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    rate = 1 - sum((count / size) ** 2 for count in of_class)
    runs_p = 2 * _normal_tail(abs(changes - rate * (n - 1)) / math.sqrt((n - 1) * rate * (1 - rate)))

    codes = [ord(char) for char in run]
    mean = sum(codes) / n
    spread = sum((x - mean) ** 2 for x in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread if spread else 1.0
    serial_p = 2 * _normal_tail(abs(serial) * math.sqrt(n))
    chance = min(even_p, runs_p, serial_p) >= _CHANCE_LEVEL

    pairs = n * (n - 1)
    expected = n + pairs * _SQUARES
    deviation = math.sqrt(2 * pairs * (_SQUARES - _SQUARES**2) + 4 * pairs * (n - 2) * (_CUBES - _SQUARES**2))
    even_text = _normal_tail((expected - squares) / deviation)
    changes_text = _at_least(changes, n - 1, _CLASS_CHANGES)
    both = -2 * math.log(max(even_text * changes_text, 1e-300))
    return chance, math.exp(-both / 2) * (1 + both / 2)  # Fisher's method for two tests


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bases, runs = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = base_spans(text)
            tested = []
            for m in _RUN.finditer(text):
                if any(a < m.end() and m.start() < b for a, _, b in base):
                    continue
                chance, p = looks_random(m[0])
                band = sum(m.end() - m.start() >= least for least in BANDS)
                tested.append({"first": m.start(), "last": m.end(), "band": band, "chance": chance,
                               "bin": int(-math.log10(max(p, 1e-60)) * _STEPS)})
            bases.append([{"first": a, "kind": kind, "last": b} for a, kind, b in base])
            runs.append(tested)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array(bases, pa.list_(pa.struct([("first", pa.int32()), ("kind", pa.int32()), ("last", pa.int32())]))),
            pa.array(runs, pa.list_(pa.struct([
                ("first", pa.int32()), ("last", pa.int32()), ("band", pa.int32()), ("chance", pa.bool_()), ("bin", pa.int32())]))),
        ], ["doc_id", "base", "runs"])


def _least_bins(tested: DataFrame, rate: float) -> DataFrame:
    """Per length band, the least bin whose discoveries keep the false-discovery rate."""
    counts = tested.groupBy("band", "bin").count()
    band = Window.partitionBy("band")
    ranked = counts.select(
        "band", "bin", F.sum("count").over(band).alias("tests"),
        F.sum("count").over(band.orderBy(F.desc("bin"))).alias("found"))
    largest_p = F.pow(F.lit(10.0), -F.col("bin") / _STEPS)
    return ranked.filter(largest_p <= rate * F.col("found") / F.col("tests")).groupBy("band").agg(F.min("bin").alias("least"))


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Find secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``. Known forms are assignments to a
    name like ``password``, access key ids and long hexadecimal strings. Other
    runs of 20 or more letters and digits count when they look random.

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access`` and
    ``n_hex``; ``base_sha256``, the digest of the known forms' spans; and
    ``spans``, all spans as ``kind:start:end`` in code points, joined by commas
    in order of start. A null or empty text has no secrets; repeated rows and
    null ids come back as they are; other columns are ignored.
    """
    spans_type = "array<struct<first: int, kind: int, last: int>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs_type = "array<struct<first: int, last: int, band: int, chance: boolean, bin: int>>"
    scanned = materialize(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, base {spans_type}, runs {runs_type}"))
    tested = scanned.select(F.explode("runs").alias("run")).select("run.band", "run.bin")
    # At most one row per length band comes to the driver.
    least = {row["band"]: row["least"] for row in _least_bins(tested, false_discoveries).collect()}

    def is_secret(run: F.Column) -> F.Column:
        passed = F.lit(False)
        for band, lowest in least.items():
            passed = passed | ((run["band"] == band) & (run["bin"] >= lowest))
        return run["chance"] & passed

    def joined(spans: F.Column) -> F.Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["first"], s["last"])), ",")

    added = F.transform(F.filter("runs", is_secret), lambda r: F.struct(
        r["first"].alias("first"), F.lit(KINDS.index("random")).alias("kind"), r["last"].alias("last")))

    def count(kind: int) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", added))).alias("spans"))

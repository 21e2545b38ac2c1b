"""Near-duplicate groups from SimHash fingerprints, found with a Golay code.

The binary Golay code of length 23 is perfect: every 23-bit word lies within
three bits of exactly one codeword. If two words differ in at most one bit, the
codeword nearest to one of them is also nearest to some word within one bit of
the other. A segment thus has one codeword of its own and up to six of its
surroundings, and near segments meet in a plain equality join on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.components import connected_components
from chainpulse.operators.sizing import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_LENGTH, _CHECK_BITS = 23, 11
# First bit and width of the three segments of a fingerprint.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF = (1 << 10) - 1  # the lower half of the third
_PAIRS = tuple(permutations(range(3), 2))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if most shingle hashes set it."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = zip(starts[: max(1, len(found) - words + 1)].tolist(), ends[min(words, len(found)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, read as a polynomial, by the code's generator."""
    words = words.astype(np.int64)
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - _CHECK_BITS)), words)
    return words


@cache
def _errors() -> np.ndarray:
    """The error of at most three bits that leaves each remainder."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(_LENGTH), n)])
    errors = np.zeros(1 << _CHECK_BITS, np.int64)
    errors[_remainder(patterns)] = patterns
    return errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the one codeword within three bits of each 23-bit word."""
    return (words ^ _errors()[_remainder(words)]) >> _CHECK_BITS


def _join_keys(fingerprints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per fingerprint, the keys it is stored under and the keys it looks up.

    Of at most three differing bits, either each segment has one or some segment
    has none. With one in each, the first two segments are near and one half of
    the third is equal. With none in a segment, one of the other two has at most
    one. So a key has 33 bits or more, and a fingerprint meets about five of a
    billion unrelated ones.
    """
    segments = [(fingerprints >> first & (1 << width) - 1).astype(np.int64) for first, width in _SEGMENTS]
    own = [nearest_codeword(x) for x in segments]
    near = [
        nearest_codeword(x[:, None] ^ np.concatenate(([0], 1 << np.arange(width))))
        for x, (_, width) in zip(segments, _SEGMENTS)]

    def key(table: int, equal, codewords):
        return table << 48 | equal << 24 | codewords

    halves = (segments[2] & _HALF, segments[2] & ~_HALF)
    stored = [key(table, half, own[0] << 12 | own[1]) for table, half in enumerate(halves)]
    stored += [key(table, segments[i], own[j]) for table, (i, j) in enumerate(_PAIRS, 2)]
    looked_up = []
    for row in range(len(fingerprints)):
        around = [np.unique(x[row]) for x in near]
        both = (around[0][:, None] << 12 | around[1]).ravel()
        keys = [key(table, half[row], both) for table, half in enumerate(halves)]
        keys += [key(table, segments[i][row], around[j]) for table, (i, j) in enumerate(_PAIRS, 2)]
        looked_up.append(np.concatenate(keys))
    return list(np.stack(stored, axis=1)), looked_up


def _with_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fp").to_numpy(zero_copy_only=False)
        stored, looked_up = _join_keys(values.view(np.uint64))
        keys = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("fp"), pa.array(stored, keys), pa.array(looked_up, keys)], ["fp", "stored", "looked_up"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` (0 to 3) bits.

    ``docs`` needs ``doc_id`` and ``text``. Equal fingerprints are merged first,
    so copies cost one row, and what remains has a bounded number of neighbours
    within three bits. Links are verified bit by bit; none is left out.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that can be reached over
    links. Null, empty and blank texts have fingerprint zero and form one group;
    a null ``doc_id`` stays null and names no group unless all of it is null.
    Repeated rows come back as often as they occur; other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the code finds neighbours within 0 to {MAX_BITS} bits, not {max_bits}")

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_signed(fingerprint(text.as_py(), words)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {id_type}, fp long"))
    classes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    keyed = materialize(classes.select("fp").mapInArrow(_with_keys, "fp long, stored array<long>, looked_up array<long>"))
    stored = keyed.select(F.col("fp").alias("a"), F.explode("stored").alias("key"))
    looked_up = keyed.select(F.col("fp").alias("b"), F.explode("looked_up").alias("key"))
    links = stored.join(
        looked_up,
        (stored["key"] == looked_up["key"]) & (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    components = connected_components(links)
    grouped = classes.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(smallest, "component").select("fp", "component_id"))
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text's bytes; where both cut, a group of tokens on either
side ends, and all pairs of a group are linked. The groups of all different words
of a batch are found in lockstep: one NumPy state holds a pointer into either
token sequence for every word, each step moves the pointer that is behind, and
words that are through leave the state. A text's groups are those of its words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.llm.pieces import MARKER, read_model, shared_table, words_stand_alone
from chainpulse.llm.tokens import as_uint32, byte_characters, read_vocabulary, shared_encoder
from chainpulse.operators.sizing import broadcast_limit, materialize

BYTES_AT_ONCE = 1 << 20  # of text, or one document
WORDS_KEPT = 150_000
TOKENS_KEPT = 3_000_000
LANE_TOKENS = 256
LOOK_AHEAD = 16
LARGE_GROUP = 1 << 12  # links
COMMON_PAIRS = 1_000_000  # at most so many are broadcast
_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")


@dataclass(frozen=True)
class Side:
    """What one tokenizer's ids stand for."""

    spelled: list[bytes]
    lengths: np.ndarray

    @classmethod
    def of(cls, spelled: list[bytes]) -> Side:
        return cls(spelled, np.array([len(x) for x in spelled], np.int64))


@lru_cache(maxsize=1)
def byte_level_side(vocabulary: str) -> Side:
    """The bytes of each id of a byte-level vocabulary."""
    found = json.loads(vocabulary)
    byte_of = {character: byte for byte, character in byte_characters().items()}
    numbers = dict(found["model"]["vocab"])
    numbers.update({token["content"]: token["id"] for token in found.get("added_tokens", [])})
    spelled = [b""] * (max(numbers.values()) + 1)
    for piece, number in numbers.items():
        spelled[number] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return Side.of(spelled)


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """The bytes of each id of a SentencePiece model."""
    library = shared_table(model).library
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    return Side.of([
        bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace(MARKER, " ").encode()
        for i, piece in enumerate(pieces)])


@lru_cache(maxsize=1)
def _cut_at_blanks(model: bytes) -> bool:
    return words_stand_alone(model)


def lockstep_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray, a_to: np.ndarray) -> np.ndarray:
    """The groups of many token sequences at once.

    ``a_ends`` and ``b_ends`` are the byte positions where tokens end, rising over all
    sequences. Sequence ``i`` has the A tokens from ``a_from[i]`` to ``a_to[i]`` and the
    B tokens from ``b_from[i]`` on, and both end at the same byte. Returns one row
    per group, in order: first A token, A tokens, first B token, B tokens.
    """
    a, b, a_open, b_open = a_from.copy(), b_from.copy(), a_from, b_from
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        a += a_end <= b_end
        b += b_end <= a_end
        links.append(np.stack([x[cut] for x in (a_open, a, b_open, b)]))
        a_open, b_open = np.where(cut, a, a_open), np.where(cut, b, b_open)
        left = a < a_to
        if not left.all():
            a, b, a_open, b_open, a_to = (x[left] for x in (a, b, a_open, b_open, a_to))
    if not links:
        return np.empty((0, 4), np.int64)
    found = np.concatenate(links, axis=1)
    first_a, next_a, first_b, next_b = found[:, np.argsort(found[0])]
    return np.stack([first_a, next_a - first_a, first_b, next_b - first_b], axis=1)


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, tokens: int = LANE_TOKENS) -> tuple[np.ndarray, ...]:
    """Where to cut the sequences that start at ``a_starts``, so that a long one takes no more steps than others.

    A cut is made about every ``tokens`` A tokens, at the next place where a B token ends too.
    """
    tried = np.arange(tokens, len(a_ends) - LOOK_AHEAD, tokens)[:, None] + np.arange(LOOK_AHEAD)
    met = np.searchsorted(b_ends, a_ends[tried])
    hit = b_ends[np.minimum(met, len(b_ends) - 1)] == a_ends[tried]
    places = tried[np.arange(len(tried)), hit.argmax(axis=1)][hit.any(axis=1)] + 1
    a_from = np.unique(np.concatenate([a_starts, places]))
    a_to = np.append(a_from[1:], len(a_ends))
    b_from = np.append(0, np.searchsorted(b_ends, a_ends[a_to[:-1] - 1]) + 1)
    return a_from, b_from, a_to


def _group_pairs(groups: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The links of groups: number of the group, A id, B id and how often."""
    sizes = groups[:, 1] * groups[:, 3]
    small = np.flatnonzero(sizes <= LARGE_GROUP)
    of = np.repeat(small, sizes[small])
    at = np.arange(len(of)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
    b_tokens = groups[of, 3]
    parts = [(of, a_ids[groups[of, 0] + at // b_tokens], b_ids[groups[of, 2] + at % b_tokens], np.ones(len(of), np.int64))]
    for i in np.flatnonzero(sizes > LARGE_GROUP):
        # Few different ids repeat in such a group, so their counts are multiplied.
        a_from, a_count, b_from, b_count = groups[i]
        a, a_times = np.unique(a_ids[a_from : a_from + a_count], return_counts=True)
        b, b_times = np.unique(b_ids[b_from : b_from + b_count], return_counts=True)
        parts.append((np.full(len(a) * len(b), i), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(a_times, b_times).ravel()))
    return tuple(map(np.concatenate, zip(*parts)))


def _written(groups: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> list[str]:
    """The tokens of all groups in writing order, each with the mark that follows it: ``a1,a2|b1;``."""
    sizes = groups[:, 1] + groups[:, 3]
    first = np.cumsum(sizes) - sizes
    of_a, of_b = (np.repeat(np.arange(len(groups)), groups[:, k]) for k in (1, 3))
    ids, mark = np.empty(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.int64)
    ids[first[of_a] + np.arange(len(a_ids)) - groups[of_a, 0]] = a_ids
    ids[first[of_b] + groups[of_b, 1] + np.arange(len(b_ids)) - groups[of_b, 2]] = b_ids
    mark[first + groups[:, 1] - 1] = 1
    mark[first + sizes - 1] = 2
    table = _marked_numbers(int(ids.max(initial=0)) + 1 + 0x7FFF & ~0x7FFF)
    return list(map(table.__getitem__, (ids * 3 + mark).tolist()))


@lru_cache(maxsize=4)
def _marked_numbers(size: int) -> list[str]:
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def _portions(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
    first = 0
    while first < len(batch):
        end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size)))
        yield batch.slice(first, end - first)
        first = end


@dataclass(frozen=True)
class Words:
    """The alignments of different words: what a text adds up from those of its own words.

    ``counts`` has a row per word: A tokens, B tokens, groups, links. The linked id pairs of
    word ``i`` and how often it links them are at ``ends[i]`` to ``ends[i + 1]``.
    """

    known: np.ndarray
    counts: np.ndarray
    groups: list[str]
    ends: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Words) -> Words:
        return Words(
            np.append(self.known, other.known), np.concatenate([self.counts, other.counts]), self.groups + other.groups,
            np.append(self.ends, other.ends[1:] + self.ends[-1]), np.append(self.pairs, other.pairs), np.append(self.times, other.times))


class WordAlignments:
    """The alignments of the words that a Python worker has met, up to about ``tokens`` tokens.

    A batch that comes after that starts afresh, so a worker's memory does not grow with the corpus.
    """

    def __init__(self, vocabulary: str, model: bytes, tokens: int = TOKENS_KEPT):
        self._tokenizers, self._tokens = (vocabulary, model), tokens
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self.words = align_words([], *self._tokenizers)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Where each of these words is in ``self.words``; new ones are aligned together."""
        if self.words.counts[:, :2].sum() > self._tokens:
            self._clear()
        new = [word for word in words if word not in self._numbers]
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
        self.words += align_words(new, *self._tokenizers)
        return np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def shared_alignments(vocabulary: str, model: bytes) -> WordAlignments:
    """The alignments of this Python worker, which keeps them from task to task."""
    return WordAlignments(vocabulary, model)


def _summed(owners: np.ndarray, pairs: np.ndarray, times: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Each owner's different pairs, in order, with how often they come in all."""
    keys = owners * width + pairs
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return *np.divmod(keys[first], width), np.add.reduceat(times[order], first) if len(first) else times


def align_words(words: list[str], vocabulary: str, model: bytes) -> Words:
    """Align the tokens of each word, with a blank before it. ``known`` tells which ones both tokenizers give back."""
    encoder, library = shared_encoder(vocabulary, as_uint32, True, WORDS_KEPT), shared_table(model).library
    a_side, b_side = byte_level_side(vocabulary), piece_side(model)
    b_found = library.encode(words, num_threads=1)
    # A byte-level vocabulary always gives a text back.
    known = np.array([b"".join(map(b_side.spelled.__getitem__, b)) == (" " + word).encode() for word, b in zip(words, b_found)], bool)
    a_found = [encoder[word] if good else b"" for word, good in zip(words, known)]
    b_found = [b if good else [] for b, good in zip(b_found, known)]
    n_a, n_b = np.array(list(map(len, a_found)), np.int64) // 4, np.array(list(map(len, b_found)), np.int64)
    a_ids = np.frombuffer(b"".join(a_found), np.uint32).astype(np.int64)
    b_ids = np.fromiter(chain.from_iterable(b_found), np.int64, n_b.sum())
    a_ends, b_ends = np.cumsum(a_side.lengths[a_ids]), np.cumsum(b_side.lengths[b_ids])
    filled = np.flatnonzero(n_a)
    a_starts = (np.cumsum(n_a) - n_a)[filled]
    groups = lockstep_groups(a_ends, b_ends, *_lanes(a_ends, b_ends, a_starts)) if len(filled) else np.empty((0, 4), np.int64)
    owner = filled[np.searchsorted(a_starts, groups[:, 0], "right") - 1]
    of, a, b, times = _group_pairs(groups, a_ids, b_ids)
    width = len(b_side.lengths)
    linked, pairs, times = _summed(owner[of], a * width + b, times, len(a_side.lengths) * width)
    writing = _written(groups, a_ids, b_ids)
    tokens = np.append(0, np.cumsum(n_a + n_b)).tolist()
    n_links = np.bincount(owner, groups[:, 1] * groups[:, 3], len(words)).astype(np.int64)
    return Words(
        known, np.stack([n_a, n_b, np.bincount(owner, minlength=len(words)), n_links], axis=1),
        ["".join(writing[first:end]) for first, end in pairwise(tokens)],
        np.searchsorted(linked, np.arange(len(words) + 1)), pairs, times)


def align_batch(texts: list[str | None], vocabulary: str, model: bytes) -> list[dict]:
    """Per text: its numbers of tokens, groups and links, the groups in writing, and its linked id pairs.

    Both tokenizers cut before a blank between two words, so no group reaches from one
    word into the next, and each different word is aligned once.
    """
    split = _BETWEEN_WORDS.split if _cut_at_blanks(model) else lambda text: [text]
    found = [split(text) if text else [] for text in texts]
    text_of = np.repeat(np.arange(len(texts)), list(map(len, found)))
    coded = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
    met = shared_alignments(vocabulary, model)
    word_of = met.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    words = met.words
    # One word that can't be given back leaves the whole text without tokens.
    lost = np.bincount(text_of, ~words.known[word_of], len(texts)) > 0
    text_of, word_of = text_of[~lost[text_of]], word_of[~lost[text_of]]
    ends = np.searchsorted(text_of, np.arange(len(texts) + 1))
    counts = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(words.counts[word_of], axis=0)])[ends], axis=0)

    different, repeats = np.unique(text_of * len(words.known) + word_of, return_counts=True)
    owner, word = np.divmod(different, max(len(words.known), 1))
    sizes = np.diff(words.ends)[word]
    at = np.arange(sizes.sum()) + np.repeat(words.ends[word] - np.cumsum(sizes) + sizes, sizes)
    width = len(byte_level_side(vocabulary).lengths) * len(piece_side(model).lengths)
    linked, pairs, times = _summed(np.repeat(owner, sizes), words.pairs[at], words.times[at] * np.repeat(repeats, sizes), width)
    pair_ends = np.searchsorted(linked, np.arange(len(texts) + 1))
    word_of = word_of.tolist()
    return [
        dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers))
        | {"groups": "".join(map(words.groups.__getitem__, word_of[first:end]))[:-1], "pairs": pairs[low:high], "times": times[low:high]}
        for numbers, (first, end), (low, high) in zip(counts.tolist(), pairwise(ends.tolist()), pairwise(pair_ends.tolist()))]


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) in every text.

    ``docs`` needs ``doc_id`` and ``text``. Both tokenizers get the text behind one
    blank, with names of special tokens as plain text. Returns one row per input
    row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links
    whose id pair is linked in more documents than any other pair of its A id (ties
    included); ``count_sum``, the number of documents of its pair summed over all
    links; ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2``; and
    with ``with_groups`` that text itself as ``groups``.

    A null or empty text, and one that a tokenizer can't give back byte for byte,
    has zeros and an empty digest. Every row counts as a document, repeated ones
    as well; other columns are ignored.
    """
    vocabulary, model = read_vocabulary(vocabulary_path), read_model(model_path)
    width = len(piece_side(model).lengths)
    pair_type, pair_arrow = (
        ("int", pa.int32()) if len(byte_level_side(vocabulary).lengths) * width < 1 << 31 else ("long", pa.int64()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in _portions(batch):
                found = align_batch(part.column("text").to_pylist(), vocabulary, model)
                ends = np.cumsum([0, *(len(x["pairs"]) for x in found)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([x[name] for x in found]).astype(np.int64)).cast(kind))
                         for name, kind in (("pairs", pair_arrow), ("times", pa.int32()))]
                texts = [x["groups"] for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(found)), pa.int64()), part.column("doc_id"),
                     *(pa.array([x[name] for x in found], pa.int64()) for name in numbers),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in texts], pa.string()),
                     pa.array(texts if with_groups else [None] * len(texts), pa.string()), *lists],
                    ["row", "doc_id", *numbers, "groups_sha256", "groups", "pairs", "times"])
                row += len(found)

    aligned = materialize(docs.select("doc_id", "text").mapInArrow(
        align, f"row long, doc_id {id_type}, {', '.join(f'{x} long' for x in numbers)}, groups_sha256 string, groups string, "
               f"pairs array<{pair_type}>, times array<int>"))
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    # At most one row for each id of the first vocabulary.
    a_id = F.floor(F.col("pair") / width)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    judged = materialize(counts.join(F.broadcast(most), a_id == F.col("a_id")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")))

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))

    def summed(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    # Pairs of many documents are looked up in every task; a table of the others,
    # which has no bound, is joined by a shuffle. Few links need it.
    common = frequent(judged, min(COMMON_PAIRS, broadcast_limit(judged)))
    sums = summed(links.join(F.broadcast(judged.filter(F.col("documents") >= common)), "pair"))
    if common > 1:
        rare = judged.filter(F.col("documents") < common)
        others = links.join(F.broadcast(judged.filter(F.col("documents") >= common).select("pair")), "pair", "left_anti")
        sums = sums.union(summed(others.join(rare.hint("merge"), "pair"))).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", *numbers, *(F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("n_best", "count_sum")),
        "groups_sha256", *(["groups"] if with_groups else []))


def frequent(counts: DataFrame, rows: int) -> int:
    """The smallest power of two that at most ``rows`` values of ``documents`` reach."""
    # One row for each power of two.
    sizes = {row["power"]: row["n"] for row in counts.groupBy(
        F.floor(F.log2("documents")).alias("power")).agg(F.count("*").alias("n")).collect()}
    power = max(sizes, default=0) + 1
    while power > 0 and rows >= sizes.get(power - 1, 0):
        power -= 1
        rows -= sizes.get(power, 0)
    return 1 << power

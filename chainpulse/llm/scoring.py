"""Document scores from a small network that predicts each word from both sides.

The words that occur often enough have numbers of their own; the others share
one per ending, within which all are equally likely. From the two words before
and the two words after it, the network gives every number a probability. The
sum of the logarithms over a document is its pseudo-likelihood.

A softmax over all words at once would cost too much. So the numbers lie in groups
of similar frequency: the network predicts the group, and the number within it. Both
softmax sums are taken whole, and the probabilities of all numbers add up to one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

MIN_COUNT = 20
MAX_WORDS = 1 << 13  # so many fit the network; beyond them the least count rises
ENDINGS = 32
WINDOW = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 3
MINIBATCH = 8192
WORDS_PER_COPY = 2_500_000  # a copy of the network learns from about so many in all rounds
RATE = 0.05


@lru_cache(maxsize=100_000)
def _class_of(ending: str) -> int:
    return zlib.crc32(ending.encode("utf-8", "replace")) % ENDINGS


@dataclass(frozen=True)
class Vocabulary:
    """The numbered words, most frequent first, and how often each number occurs.

    Number 0 stands outside the text, words start at 1, and the last ``ENDINGS``
    numbers are the classes of all other words. ``within`` has the logarithm of a
    word's probability within its number.
    """

    words: tuple[str, ...]
    counts: np.ndarray
    within: np.ndarray


class _Numbers(dict):
    """Maps words to their numbers; words without one to the class of their ending."""

    def __init__(self, words: tuple[str, ...]):
        super().__init__((word, i) for i, word in enumerate(words, 1))
        self._first_class = len(words) + 1

    def __missing__(self, word: str) -> int:
        return self._first_class + _class_of(word[-2:])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (between white space) occurs in all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column("text"):
                words.update((text.as_py() or "").split())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, min_count: int = MIN_COUNT, size: int = MAX_WORDS) -> Vocabulary:
    """Number the words that occur ``min_count`` times or more; the rest is summed up by ending.

    If more than ``size`` words do, the count is doubled until no more are left. Only
    numbered words and one row per ending come to the driver.
    """
    doublings = F.greatest(F.floor(F.log2(F.col("n") / min_count)), F.lit(-1)).alias("doublings")
    sizes = {row["doublings"]: row["words"] for row in counts.groupBy(doublings).agg(F.count("*").alias("words")).collect()}
    times = 0
    while sum(words for at, words in sizes.items() if at >= times) > size:
        times += 1
    least = min_count << times
    kept = sorted(((row["n"], row["word"]) for row in counts.filter(F.col("n") >= least).collect()), key=lambda x: (-x[0], x[1]))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                total[_class_of(word[-2:])] += n
                distinct[_class_of(word[-2:])] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(ENDINGS)), pa.array(total), pa.array(distinct)], ["ending", "n", "words"])

    rest = counts.filter(F.col("n") < least).mapInArrow(sums, "ending long, n double, words double").groupBy("ending").agg(F.sum("n"), F.sum("words"))
    total, distinct = np.ones(ENDINGS), np.ones(ENDINGS)  # one unseen word each
    for ending, n, found in rest.collect():
        total[ending] += n
        distinct[ending] += found
    return Vocabulary(
        tuple(word for _, word in kept), np.array([0, *(n for n, _ in kept), *total], np.float64),
        np.concatenate([np.zeros(len(kept) + 1), -np.log(distinct)]))


class Network:
    """Predicts a word's number from those around it.

    Each number has a vector for where it comes before a word, one for after and
    one for being the word itself, and so has each group of numbers for holding
    the word. ``reach`` weighs the places around a word.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        n = len(counts)
        share = np.maximum(counts, 1) / max(counts.sum(), 1)
        # Frequent numbers lie in small groups, so that a word has few others to be compared with: this
        # is the cut with the least work. Number 0 is never predicted and in no group.
        group = np.cumsum(np.sqrt(share[1:])).astype(np.int64)
        starts = 1 + np.flatnonzero(np.diff(group, prepend=-1))
        self._bounds = [*starts.tolist(), n]
        self._group = np.repeat(np.arange(len(starts), dtype=np.uint16), np.diff(self._bounds))
        shapes = ((n, WIDTH), (n, WIDTH), (n, WIDTH), (n,), (len(starts), WIDTH), (len(starts),), (len(WINDOW), WIDTH), (WIDTH,))
        self._shapes, self._sizes = shapes, [int(np.prod(shape)) for shape in shapes]
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, sum(self._sizes))
            _, _, _, level, _, group_level, reach, bias = self._parts(weights)
            level[:], group_level[:] = np.log(share), np.log(np.add.reduceat(share, starts))
            reach[:], bias[:] = 1, 0
        self.weights = np.array(weights, np.float32)
        self.before, self.after, self.out, self.level, self.groups, self.group_level, self.reach, self.bias = self._parts(self.weights)

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        return [x.reshape(shape) for x, shape in zip(np.split(flat, np.cumsum(self._sizes)[:-1]), self._shapes)]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        found = np.tile(self.bias, (around.shape[1], 1))
        for place, by in enumerate(WINDOW):
            near = (self.before if by < 0 else self.after).take(around[place], axis=0)
            near *= self.reach[place]
            found += near
        return np.tanh(found, out=found)

    def _by_group(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """An order of the words by group, their groups in it, and each group's words and numbers."""
        group = self._group[numbers - 1]
        order = np.argsort(group, kind="stable")
        group = group[order]
        starts = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1))
        ends = np.append(starts[1:], len(group))
        return order, group, [(slice(start, end), slice(self._bounds[at], self._bounds[at + 1]))
                              for start, end, at in zip(starts.tolist(), ends.tolist(), group[starts].tolist())]

    def log_probabilities(self, around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The logarithm of each number's probability, given the four around it."""
        order, group, groups = self._by_group(numbers)
        hidden, numbers = self.hidden(around[:, order]), numbers[order]
        found = _log_share(self.groups, self.group_level, hidden, group)
        for words, members in groups:
            found[words] += _log_share(self.out[members], self.level[members], hidden[words], numbers[words] - members.start)
        back = np.empty_like(found)
        back[order] = found
        return back

    def gradient(self, around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The gradient of the mean negative logarithm."""
        n = np.float32(len(numbers))
        flat = np.zeros_like(self.weights)
        before, after, out, level, in_groups, group_level, reach, bias = self._parts(flat)
        order, group, groups = self._by_group(numbers)
        around, numbers = around[:, order], numbers[order]
        hidden = self.hidden(around)
        wrong = _excess(self.groups, self.group_level, hidden, group, n)
        in_groups[:], group_level[:] = wrong @ hidden, wrong.sum(axis=1)
        back = wrong.T @ self.groups
        for words, members in groups:
            wrong = _excess(self.out[members], self.level[members], hidden[words], numbers[words] - members.start, n)
            out[members], level[members] = wrong @ hidden[words], wrong.sum(axis=1)
            back[words] += wrong.T @ self.out[members]
        back *= 1 - hidden * hidden
        for place, by in enumerate(WINDOW):
            table, slope = (self.before, before) if by < 0 else (self.after, after)
            reach[place] = np.einsum("ij,ij->j", back, table[around[place]])
            _add_rows(slope, around[place], back * self.reach[place])
        bias += back.sum(axis=0)
        return flat


def _scores(vectors: np.ndarray, level: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """One row per vector and one column per word, at most 0."""
    scores = vectors @ hidden.T
    scores += level[:, None]
    scores -= scores.max(axis=0)
    return scores


def _log_share(vectors: np.ndarray, level: np.ndarray, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of each word's softmax over all ``vectors`` at the chosen one."""
    scores = _scores(vectors, level, hidden)
    own = scores[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(scores, out=scores).sum(axis=0))


def _excess(vectors: np.ndarray, level: np.ndarray, hidden: np.ndarray, chosen: np.ndarray, n: np.float32) -> np.ndarray:
    """Each word's softmax over all ``vectors``, less one at the chosen one, over ``n``."""
    scores = _scores(vectors, level, hidden)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0) * n
    scores[chosen, np.arange(len(chosen))] -= 1 / n
    return scores


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order].astype(np.int32), prepend=-1))
    table[rows[order[starts]]] += np.add.reduceat(values[order], starts)


def _numbered_texts(texts: Iterable[str | None], numbers: _Numbers):
    """Per text its words' numbers and the numbers around each word."""
    edge = max(map(abs, WINDOW))
    for text in texts:
        words = (text or "").split()
        padded = np.zeros(len(words) + 2 * edge, np.uint16)
        padded[edge : edge + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.uint16, len(words))
        yield padded[edge : edge + len(words)], np.stack([padded[edge + by : edge + by + len(words)] for by in WINDOW])


def _minibatches(
    texts: Iterable[str | None], numbers: _Numbers, lengths: list[int] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of all texts, ``MINIBATCH`` at a time, with those around them; each text's count goes to ``lengths``."""
    waiting, held = [], 0
    for found in _numbered_texts(texts, numbers):
        if lengths is not None:
            lengths.append(len(found[0]))
        waiting.append(found)
        held += len(found[0])
        if held >= MINIBATCH:
            words, around = (np.concatenate(x, axis=-1) for x in zip(*waiting))
            end = held // MINIBATCH * MINIBATCH
            for at in range(0, end, MINIBATCH):
                yield words[at : at + MINIBATCH], around[:, at : at + MINIBATCH]
            waiting, held = [(words[end:], around[:, end:])], held - end
    if held:
        yield tuple(np.concatenate(x, axis=-1) for x in zip(*waiting))


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on every document, each in one of ``rounds`` rounds.

    In a round, tasks train copies of the network on their own documents; the
    mean of the copies, by words seen, starts the next round. Spark sums the
    copies, so the driver gets one network however many tasks there are.
    """
    network = Network(vocabulary.counts)
    copies_wanted = max(1, int(vocabulary.counts.sum()) // WORDS_PER_COPY)
    for turn in range(rounds):
        start = network.weights

        def fit(batches: Iterable[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, seen = Network(vocabulary.counts, start), 0
            squares, step = np.full(len(start), 1e-6, np.float32), np.empty(len(start), np.float32)
            texts = (text.as_py() for batch in batches for text in batch.column("text"))
            for words, around in _minibatches(texts, _Numbers(vocabulary.words)):
                gradient = own.gradient(around, words)
                squares += np.multiply(gradient, gradient, out=step)
                gradient /= np.sqrt(squares, out=step)
                gradient *= np.float32(RATE)
                own.weights -= gradient
                seen += len(words)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.weights], pa.list_(pa.float32()))], ["seen", "weights"])

        part = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == turn).select("text").coalesce(copies_wanted)
        copies = materialize(part.mapInArrow(fit, "seen long, weights array<float>"))
        sums = copies.select("seen", F.posexplode("weights").alias("place", "weight")).groupBy("place").agg(
            (F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")).cast("float").alias("weight")).toArrow()
        if len(sums):
            weights = np.zeros(len(start), np.float32)
            weights[sums.column("place").to_numpy()] = sums.column("weight").to_numpy()
            network = Network(vocabulary.counts, weights)
    return network


def score(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """Sum the log-probabilities of every document's words, each given those around it."""
    weights = network.weights

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, numbers = Network(vocabulary.counts, weights), _Numbers(vocabulary.words)
        for batch in batches:
            lengths: list[int] = []
            texts = (text.as_py() for text in batch.column("text"))
            # Words of several documents are scored together, and each adds to its own document's sum.
            parts = [vocabulary.within[words] + own.log_probabilities(around, words)
                     for words, around in _minibatches(texts, numbers, lengths)]
            document = np.repeat(np.arange(len(lengths)), lengths)
            totals = np.bincount(document, np.concatenate(parts) if parts else None, len(lengths)).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(totals, pa.float64())],
                ["doc_id", "n_words", "log_likelihood"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sums, f"doc_id {id_type}, n_words long, log_likelihood double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Count words, train the network and score every document of the same corpus.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_words``, ``log_likelihood`` (natural logarithm, summed) and
    ``mean_log_likelihood`` per word, which is null if there are no words, as in
    a null or empty text. Repeated rows count and are scored each time; other
    columns are ignored.
    """
    vocabulary = build_vocabulary(materialize(count_words(docs)))
    scored = score(docs, vocabulary, train(docs, vocabulary))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))

"""The best documents for each query, from an index in layers of equal length.

A document's score falls with its length, but only through one whole number,
its normaliser. Documents that share it form a stratum, in which a term's
impact depends on its number of occurrences alone and is computed once for each
such number. A stratum's largest impacts bound what any of its documents can
score, so a query visits the strata from the highest bound down and stops when
no other can beat what it has found.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize

TOP = 10
QUERIES_AT_ONCE = 2_000
POSTINGS_AT_ONCE = 2_000_000
LEAST, SLOPE = 10, 90  # a document of mean length has the normaliser 100
PARTS = 64

# Terms are runs of ASCII letters and digits and of all other characters; A-Z count as a-z.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its terms with repeats, and which of the numbered ones it has how often."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                n.append(len(found))
                terms += held.keys()
                times += held.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, times array<int>")


class Strata:
    """Documents with their postings, ordered by stratum, term and occurrences."""

    def __init__(self, ids: list, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.ids = ids
        self.m, of = np.unique(m, return_inverse=True)
        document = np.repeat(np.arange(len(ids)), sizes)
        stratum = of[document]
        order = np.lexsort((times, terms, stratum))
        self.document, stratum, terms, times = document[order], stratum[order], terms[order].astype(np.int64), times[order].astype(np.int64)
        # One impact for each number of occurrences in a stratum.
        most = int(times.max(initial=0)) + 1
        pairs, at = np.unique(stratum * most + times, return_inverse=True)
        occurrences = pairs % most
        self.impact = (1_000_000_000 * occurrences // (1000 * occurrences + 8 * self.m[pairs // most]))[at]
        self.width = int(terms.max(initial=0)) + 1
        keys = stratum * self.width + terms
        self.first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys, self.end = keys[self.first], np.append(self.first[1:], len(keys))

    def best(self, terms: np.ndarray, weights: np.ndarray, found: list[tuple], top: int) -> list[tuple]:
        """``found`` or better: up to ``top`` pairs of score and document id, best first."""
        inside = terms < self.width
        terms, weights = terms[inside], weights[inside]
        if not len(self.keys) or not len(terms):
            return found
        wanted = np.arange(len(self.m))[:, None] * self.width + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = self.keys[at] == wanted
        # The last posting of a term in a stratum has its most occurrences.
        bounds = np.where(held, self.impact[self.end[at] - 1] * weights, 0).sum(axis=1)
        for stratum in np.argsort(-bounds, kind="stable"):
            least = found[-1][0] if len(found) == top else 1
            if bounds[stratum] < least:
                break
            lists = [(slice(self.first[i], self.end[i]), w) for i, w in zip(at[stratum][held[stratum]], weights[held[stratum]])]
            documents = np.concatenate([self.document[x] for x, _ in lists])
            scores = np.concatenate([self.impact[x] * w for x, w in lists])
            order = np.argsort(documents, kind="stable")
            first = np.flatnonzero(np.diff(documents[order], prepend=-1))
            scores, documents = np.add.reduceat(scores[order], first), documents[order][first]
            if len(scores) > top:
                least = max(least, np.partition(scores, -top)[-top])
            good = scores >= least
            new = zip(scores[good].tolist(), map(self.ids.__getitem__, documents[good].tolist()))
            found = heapq.nsmallest(top, [*found, *new], key=lambda x: (-x[0], x[1]))
        return found


def _search(batches: Iterable[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], top: int) -> Iterator[list[tuple]]:
    """The best documents of all batches for each query."""
    found: list[list[tuple]] = [[] for _ in queries]
    waiting: list[pa.RecordBatch] = []

    def visit() -> None:
        table = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        terms, times = (table.column(x).combine_chunks() for x in ("terms", "times"))
        strata = Strata(
            table.column("doc_id").to_pylist(), table.column("m").to_numpy(), np.diff(terms.offsets.to_numpy()),
            terms.flatten().to_numpy(), times.flatten().to_numpy())
        for i, (numbers, weights) in enumerate(queries):
            found[i] = strata.best(numbers, weights, found[i], top)

    held = 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch.column("terms").flatten())
        if held >= POSTINGS_AT_ONCE:
            visit()
            held = 0
    if waiting:
        visit()
    yield from found


def _rank_block(docs: DataFrame, items: list, item_type: str, top: int) -> DataFrame:
    """The best documents for a bounded number of queries, rows of ``item_id`` and ``terms``."""
    vocabulary = sorted({bytes(term) for item in items for term in item["terms"]})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    index = materialize(_index(docs, numbers).filter("n > 0"))
    total = index.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    rarity = F.floor(1000 * F.log((2 * F.lit(total["documents"]) + 2) / (2 * F.count("*") + 1)))
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries.
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").agg(rarity.alias("weight")).collect():
        weights[row["term"]] = row["weight"]
    terms = [np.array(sorted(numbers[bytes(term)] for term in item["terms"]), np.int64) for item in items]
    queries = [(x, weights[x]) for x in terms]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches), None)
        if first is None:
            return
        found = _search(chain([first], batches), queries, top)
        rows = [(i, *pair) for i, pairs in enumerate(found) for pair in pairs]
        item, score, doc_id = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(score, pa.int64()), pa.array(doc_id, first.column("doc_id").type)],
            ["item", "score", "doc_id"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    m = F.expr(f"{LEAST} + CAST(n AS DECIMAL(10, 0)) * CAST({SLOPE * total['documents']} AS DECIMAL(28, 0)) DIV {total['terms']}")
    strata = (
        index.filter("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", m.alias("m"), "terms", "times")
        .repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m"))
    found = strata.mapInArrow(search, f"item int, score long, doc_id {id_type}")
    # Every task finds up to ``top`` documents for every query; parts of these meet first.
    best_first = [F.col("score").desc(), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for keys in (["item", part], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).filter(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], f"item int, item_id {item_type}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Find the ``top`` documents with the highest scores for every query.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``. A term
    counts more the fewer documents hold it and the more often it occurs, and
    less in a longer document; a score is the sum over the query's different
    terms, in whole numbers, so it doesn't depend on the order of work.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores are
    ranked by ``doc_id``, and only scores above 0 are returned. Null and empty
    texts have no terms and are never found, nor do they count as documents.
    Rows without a ``doc_id`` count but can't be returned. Repeated documents
    have a rank each. Queries that share an ``item_id`` (null included) are one
    query with the terms of all. Other columns are ignored.

    Queries are taken ``QUERIES_AT_ONCE`` at a time, each time against all documents.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(set(terms_of(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    item_type = queries.schema["item_id"].dataType.simpleString()
    items = materialize(
        queries.select("item_id", "text").mapInArrow(split, f"item_id {item_type}, terms array<binary>")
        .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    blocks = max(1, -(-items.count() // QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionAll, (
        _rank_block(docs, items.filter(block == i).collect(), item_type, top) for i in range(blocks)))

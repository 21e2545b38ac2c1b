import math
import re
from collections import Counter

import pytest

from chainpulse.llm import ranking
from chainpulse.llm.ranking import rank_documents
from tests.llm.rows import documents, odd_texts, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def every_score(texts, items, top=10):
    """The ranking from every document's score for every item."""
    counts = {i: Counter(terms(text)) for i, text in texts if terms(text)}
    n, length = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("postings, at_once", [(2_000_000, 2_000), (300, 3)])
def test_ranking_equals_every_score(spark, monkeypatch, postings, at_once):
    monkeypatch.setattr(ranking, "POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", at_once)
    texts = odd_texts() + [prose(i, 20 + 7 * i) for i in range(40)] + [prose(2, 34)] * 15 + ["Naïve CAFÉ 漢字 a1-b2", "naÏve café"]
    items = [(i, prose(i, 25)) for i in range(6)] + [(6, "CAFÉ naïve"), (7, None), (8, "!!"), (9, "unheard of"), (10, prose(2, 34))]
    docs = documents(spark, texts).repartition(5)
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == every_score(list(enumerate(texts)), items)


def test_tables_without_rows_and_without_ids(spark):
    docs = documents(spark, ["one two", "two", None])
    items = spark.createDataFrame([(None, "one"), (1, "two"), (1, "one")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    found = rank_documents(docs.selectExpr("nullif(doc_id, 1) AS doc_id", "text"), items).collect()
    assert {(row["item_id"], row["doc_id"]) for row in found} == {(None, 0), (1, 0)}

import math
from collections import Counter, defaultdict

import pytest

from chainpulse.llm.mixing import find_exponent, mix_sources
from tests.llm.rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    parts = [documents(spark, [prose(i, 50) for i in range(n)], first=first, source=name)
             for first, n, name in ((0, 400, "web"), (1000, 100, "books"), (2000, 25, None))]
    return parts[0].union(parts[1]).union(parts[2])


def test_exponent(spark):
    totals = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50), ("d", 0)], "source string, tokens long")
    exponent = find_exponent(totals, repetition_limit=2.0)
    assert 16 ** (1 - exponent) == pytest.approx(2.0, abs=0.001)
    exponent = find_exponent(totals, entropy=0.9)
    weights = [(x / 1000) ** exponent for x in (800, 150, 50)]
    weights = [w / sum(weights) for w in weights]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=0.001)
    assert find_exponent(totals, repetition_limit=1.0) == pytest.approx(1.0)
    assert find_exponent(totals, repetition_limit=1000.0) == 0.0


def test_small_sources_are_repeated_and_none_is_dropped(docs):
    rows = mix_sources(docs, repetition_limit=2.5).collect()
    copies, tokens = Counter(r["row"]["doc_id"] for r in rows), defaultdict(int)
    for r in rows:
        tokens[r["row"]["source"]] += len(r["row"]["text"].split())
    assert len(copies) == 525 and max(copies.values()) == 3
    assert all(copies[i] == 1 for i in range(400))
    total = sum(tokens.values())
    for r in rows:
        assert tokens[r["row"]["source"]] / total == pytest.approx(r["weight"], abs=0.005)
    assert rows[0]["row"].asDict().keys() == set(docs.columns)


def test_budget_thins_out(docs):
    rows = mix_sources(docs, repetition_limit=1.5, budget=10_000).collect()
    spent = sum(len(r["row"]["text"].split()) for r in rows)
    assert 9_800 <= spent <= 10_000
    assert max(Counter(r["row"]["doc_id"] for r in rows).values()) <= 2


def test_odd_and_no_rows(spark):
    docs = documents(spark, odd_texts()).union(documents(spark, [None, ""], first=50, source="empty"))
    rows = mix_sources(docs.union(docs.limit(1))).collect()
    assert Counter(r["row"]["doc_id"] for r in rows) == Counter([*range(10), 0, 50, 51])
    assert mix_sources(docs.limit(0)).count() == 0

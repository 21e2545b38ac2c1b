import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainpulse.llm.sharding import hilbert_index, shard_by_curve
from tests.llm.rows import documents, odd_texts, prose


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_the_curve_visits_neighbours(spark, dims, bits):
    side = 1 << bits
    grid = spark.range(side**dims).select(*(F.floor(F.col("id") / side**i % side).alias(f"d{i}") for i in range(dims)))
    rows = grid.select("*", hilbert_index([F.col(f"d{i}") for i in range(dims)], bits).alias("at")).orderBy("at").collect()
    assert [row["at"] for row in rows] == list(range(side**dims))
    for a, b in zip(rows, rows[1:]):
        assert sum(abs(a[i] - b[i]) for i in range(dims)) == 1


def test_shards(spark):
    texts = odd_texts() + [prose(i, 20 + i) for i in range(150)]
    docs = documents(spark, texts).union(documents(spark, texts[:45], first=500, lang=None, source=None))
    for language in ("de", "fr"):
        docs = docs.union(documents(spark, texts[:90], first=1000 * ord(language[0]), lang=language, source=f"{language}-news"))
    rows = shard_by_curve(docs.union(docs.limit(4)), shards=8).collect()
    by_id = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    shards = defaultdict(list)
    for row in rows:
        data = by_id[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        shards[row["shard"]].append(row["slot"])
    assert len(rows) == len(by_id) + 4 and sorted(shards) == list(range(8))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    sizes = [len(slots) for slots in shards.values()]
    assert max(sizes) - min(sizes) <= 1
    languages = {row["doc_id"]: row["lang"] for row in docs.collect()}
    per_shard = defaultdict(set)
    for row in rows:
        per_shard[row["shard"]].add(languages[row["doc_id"]])
    assert sum(map(len, per_shard.values())) <= 16, "most shards hold one language or two"


def test_few_and_no_rows(spark):
    docs = documents(spark, ["a", "b", None])
    assert sorted(row["slot"] for row in shard_by_curve(docs).collect()) == [0, 0, 0]
    assert shard_by_curve(docs.limit(0)).count() == 0


def test_sources_that_begin_alike_stay_apart(spark):
    docs = documents(spark, [prose(i, 30) for i in range(160)]).withColumn(
        "source", F.concat(F.lit("common_crawl_"), F.col("doc_id") % 8)).withColumn("lang", F.lit("en"))
    sources = defaultdict(set)
    for row in shard_by_curve(docs, dims=("source",), shards=8).collect():
        sources[row["shard"]].add(row["doc_id"] % 8)
    assert sorted(map(sorted, sources.values())) == [[i] for i in range(8)]
    mixed = defaultdict(set)
    for row in shard_by_curve(docs, shards=16).collect():
        mixed[row["shard"]].add(row["doc_id"] % 8)
    assert sum(map(len, mixed.values())) <= 48, "a shard holds about three of eight sources, as it is cut by size as well"

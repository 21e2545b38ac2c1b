"""The stages of the corpus pipeline one by one, and all in a row, on documents made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose

ITEM = prose(77, 30)
COPY = prose(5, 150)
TEXTS = [*odd_texts(), *(prose(i, 150) for i in range(20, 60)), COPY, COPY, prose(6, 80) + " " + ITEM + " " + prose(8, 80)]
LEAK = len(TEXTS) - 1
FIRST_COPY = LEAK - 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, TEXTS)
    nameless = docs.filter(F.col("doc_id") == 30).withColumn("doc_id", F.lit(None).cast("long"))
    docs.union(docs.filter("doc_id = 31")).union(nameless).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, ITEM), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(docs):
    return sorted((row["doc_id"] for row in docs.select("doc_id").collect()), key=lambda x: (x is not None, x))


def test_each_stage_acts_on_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = _ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stage(spark, docs, folder) for name, stage in stages.items()}
    for name in list(stages)[:4]:
        assert kept[name].columns == docs.columns, name
    good = _ids(kept["quality rules"])
    assert not {0, 1, 2, 3, 4, 5} & set(good) and set(range(20, 40)) <= set(good), "texts without words go"
    assert None in good and good.count(31) == 2, "rows without an id and repeated rows stay"
    single = _ids(kept["near-duplicates"])
    assert FIRST_COPY in single and FIRST_COPY + 1 not in single and single.count(31) == 2
    assert _ids(kept["benchmark decontamination"]) == [x for x in everything if x != LEAK]
    assert set(_ids(kept["source mixture"])) == set(everything)
    assert _ids(kept["token files"]) == everything


def test_the_stages_in_a_row(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ids = [row["doc_id"] for row in rows]
    assert LEAK not in ids and FIRST_COPY + 1 not in ids and FIRST_COPY in ids and 0 not in ids
    assert rows[0]["start"] == 0 and all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(rows, rows[1:]))


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name

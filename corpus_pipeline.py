"""From raw documents to training sequences: judge, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before kept and returns them with
their own columns; the last one returns where each document lies in the
written token files.

All stages treat odd rows alike. Rows without a ``doc_id`` can't be named in a
verdict, so the first three stages let them pass. Rows that share a ``doc_id`` are
judged together: if one is dropped, all are. A missing or empty text has no
words, which the quality rules reject; later stages keep it, the last one as an
end mark alone. An empty table gives an empty result, and other columns of the
documents come through the first four stages as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainpulse.llm.decontamination import find_benchmark_leaks
from chainpulse.llm.mixing import mix_sources
from chainpulse.llm.quality import judge_quality
from chainpulse.llm.sequences import read_documents, write_sequences
from chainpulse.llm.simhash import MAX_BITS, SHINGLE_WORDS, near_duplicates
from chainpulse.llm.tokens import default_vocabulary_path
from chainpulse.sources.tables import raise_shuffle_partitions, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    rejected = judge_quality(docs).filter("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark`` table."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(find_benchmark_leaks(docs, items).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice the largest source's rate."""
    return mix_sources(docs).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write all documents as Arrow files of token sequences and read each one back."""
    folder = f"{work_dir(spark).rstrip('/')}/runs/{uuid.uuid4().hex}/sequences"
    return read_documents(write_sequences(docs, default_vocabulary_path(), folder), docs.schema["doc_id"].dataType.simpleString())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_by_temperature),
    ("token files", write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is stored before the next stage reads it."""
    raise_shuffle_partitions(spark, source_dir, ["documents"])
    folder = f"{work_dir(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs

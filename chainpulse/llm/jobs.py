"""Entry points: each applies one operator to a folder's ``documents`` or ``pages``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainpulse.llm.alignment import align_tokens
from chainpulse.llm.decontamination import find_benchmark_leaks
from chainpulse.llm.extraction import extract_main_text
from chainpulse.llm.mixing import mix_sources
from chainpulse.llm.pieces import default_model_path, piece_digests
from chainpulse.llm.quality import judge_quality
from chainpulse.llm.ranking import rank_documents
from chainpulse.llm.scoring import score_documents
from chainpulse.llm.secret_scan import find_secrets
from chainpulse.llm.sequences import read_documents, write_sequences
from chainpulse.llm.sharding import shard_by_curve
from chainpulse.llm.simhash import near_duplicates
from chainpulse.llm.token_counts import count_tokens
from chainpulse.llm.tokens import default_vocabulary_path
from chainpulse.sources.tables import raise_shuffle_partitions, work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    raise_shuffle_partitions(spark, source_dir, [name])
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _new_dir(spark: SparkSession) -> str:
    """A folder of this run's own in the shared working folder."""
    return f"{work_dir(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is under a model of the whole corpus."""
    return score_documents(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, source_dir, "pages"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def document_token_counts(
    spark: SparkSession, source_dir: str, vocabulary_path: str | None = None, cache_dir: str | None = None,
) -> DataFrame:
    """Token counts of every document; name a ``cache_dir`` to keep the counts for later runs."""
    return count_tokens(
        _table(spark, source_dir, "documents"), vocabulary_path or default_vocabulary_path(),
        cache_dir or f"{_new_dir(spark)}/token_counts")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return judge_quality(_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a temperature mixture, with their copies and blocks."""
    mixed = mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "weight", "copy", "block")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return find_benchmark_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place along a Hilbert curve."""
    return shard_by_curve(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(_table(spark, source_dir, "documents"))


def document_sequences(
    spark: SparkSession, source_dir: str, vocabulary_path: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow files of token sequences and read each one back."""
    docs = _table(spark, source_dir, "documents")
    files = write_sequences(docs, vocabulary_path or default_vocabulary_path(), out_dir or f"{_new_dir(spark)}/sequences")
    return read_documents(files, docs.schema["doc_id"].dataType.simpleString())


def document_alignment(
    spark: SparkSession, source_dir: str, vocabulary_path: str | None = None, model_path: str | None = None,
) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(
        _table(spark, source_dir, "documents"), vocabulary_path or default_vocabulary_path(), model_path or default_model_path())


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(_table(spark, source_dir, "documents"), model_path or default_model_path())


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))

"""Token counts of texts, from a cache keyed by content and vocabulary."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.llm.tokens import count, read_vocabulary, shared_encoder
from chainpulse.operators.sizing import materialize

CACHE_SCHEMA = T.StructType([
    T.StructField("digest", T.BinaryType()),
    T.StructField("n_tokens", T.LongType()),
])


def _content() -> F.Column:
    """The text that counts: a missing one is empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def _digest() -> F.Column:
    return F.unhex(F.sha2(_content(), 256))


def _cached(spark, cache: str) -> DataFrame | None:
    """The counts stored so far, or None before the first run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache)


def count_tokens(docs: DataFrame, vocabulary_path: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text, encoding only texts the cache doesn't hold.

    ``docs`` needs ``doc_id`` and ``text``. Counts are stored under
    ``cache_dir`` in one folder per vocabulary (named by the digest of its
    file) and keyed by the SHA-256 of the text, so equal texts are encoded
    once, now and in later runs. New counts are appended as a folder of their
    own; a run that stops leaves none.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text
    counts as empty: 0 bytes and 0 tokens. Repeated rows and null ids come back
    as they are; other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    version = hashlib.sha256(vocabulary.encode()).hexdigest()
    cache = f"{cache_dir.rstrip('/')}/{version}"

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared_encoder(vocabulary, count)
        for batch in batches:
            counts = [sum(lengths.parts(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    texts = docs.select(_digest().alias("digest"), _content().alias("text"))
    known = _cached(spark, cache)
    if known is not None:
        texts = texts.join(known.select("digest"), "digest", "left_anti")
    misses = texts.groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(encode, CACHE_SCHEMA).write.parquet(f"{cache}/{uuid.uuid4().hex}")

    # Two runs at a time may store one text twice; as a table of its own, the
    # joined side leaves Spark free to split a text with very many copies.
    counts = materialize(_cached(spark, cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (
        docs.select("doc_id", F.octet_length(_content()).cast("long").alias("n_bytes"), _digest().alias("digest"))
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainpulse.llm.sequences import SequenceReader, SequenceWriter, read_documents, write_sequences
from chainpulse.llm.token_counts import count_tokens
from chainpulse.llm.tokens import WordEncoder, default_vocabulary_path, read_vocabulary
from tests.llm.rows import documents, odd_texts, prose

PATH = default_vocabulary_path()
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(read_vocabulary(PATH), list, words=50)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1é漢, .'!\n\t\xa0 <|>s", max_size=25))
def test_words_give_the_ids_of_the_whole_text(text):
    assert sum(ENCODER.parts(text), []) == library_ids(text)


@pytest.mark.parametrize("text", [t for t in odd_texts() if t is not None] + ["it's we'll. 'tis", "a<|endoftext|> b", " a", "a \n ", "\n \n b"])
def test_odd_texts_give_the_ids_of_the_library(text):
    assert sum(ENCODER.parts(text), []) == library_ids(text)


def test_counts_and_cache(spark, tmp_path):
    texts = odd_texts() + [prose(1), prose(2), prose(1)]
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(3))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        rows = count_tokens(docs, PATH, cache).collect()
        assert len(rows) == len(texts) + 3
        for row in rows:
            ids = library_ids(texts[row["doc_id"]])
            assert (row["n_tokens"], row["over_limit"]) == (len(ids), len(ids) > 1024)
            assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())
    stored = spark.read.option("recursiveFileLookup", "true").parquet(cache)
    assert stored.count() == len({text or "" for text in texts}), "each text is encoded once over both runs"
    more = count_tokens(documents(spark, [prose(1), prose(9)]), PATH, cache)
    assert more.count() == 2 and spark.read.option("recursiveFileLookup", "true").parquet(cache).count() == stored.count() + 1
    assert count_tokens(docs.limit(0), PATH, cache).count() == 0


def test_sequences_come_back(spark, tmp_path):
    texts = odd_texts() + [prose(i) for i in range(20)]
    docs = documents(spark, texts).repartition(4)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    files = write_sequences(docs, PATH, str(tmp_path), length=64)
    spark.conf.unset(merging)
    assert read_documents(files).rdd.getNumPartitions() == files.count() > 1, "files are read back side by side"
    rows = read_documents(files).orderBy("doc_id").collect()
    start = 0
    assert [row["doc_id"] for row in rows] == list(range(len(texts)))
    for row in rows:
        ids = library_ids(texts[row["doc_id"]]) + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for file in files.collect():
        table = pa.ipc.open_file(pa.memory_map(file["path"])).read_all()
        assert table.schema.field("ids").type.list_size == 64
        mask = table.column("mask").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        assert mask.sum() == file["n_ids"] and mask[: file["n_ids"]].all()
    assert read_documents(write_sequences(docs.limit(0), PATH, str(tmp_path))).count() == 0


def test_null_and_repeated_ids_in_sequences(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (2, "b"), (2, "b c"), (1, None)], "doc_id long, text string")
    rows = read_documents(write_sequences(docs, PATH, str(tmp_path))).orderBy("start").collect()
    assert [row["doc_id"] for row in rows] == [None, 1, 2, 2]


def test_reading_across_batches():
    sink = pa.BufferOutputStream()
    writer = SequenceWriter(sink, "<u2", length=4, sequences=2)
    writer.append(np.arange(21, dtype="<u2").tobytes())
    writer.close()
    reader = SequenceReader(sink.getvalue())
    for start in range(21):
        for count in range(1, 22 - start):
            assert np.concatenate(list(reader.ids(start, count))).tolist() == list(range(start, start + count))

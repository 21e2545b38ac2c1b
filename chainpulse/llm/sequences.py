"""Token ids of a corpus as Arrow files of equal-length sequences.

A file holds record batches of two fixed-size-list columns, ``ids`` and
``mask`` (false where the last sequence is filled up), so any sequence can be
read in place from a memory map. The documents of a file follow each other
without a gap; a second Arrow file beside it says where each one starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainpulse.llm.tokens import as_uint16, as_uint32, read_vocabulary, shared_encoder
from chainpulse.operators.sizing import materialize

END_ID = 0
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64


class SequenceWriter:
    """Appends ids to an Arrow file, ``length`` to a sequence."""

    def __init__(self, sink, dtype: str, length: int = SEQUENCE_LENGTH, sequences: int = BATCH_SEQUENCES):
        self._dtype, self._length, self._batch = np.dtype(dtype), length, length * sequences
        self._waiting = bytearray()
        self._schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(self._dtype), length)), ("mask", pa.list_(pa.bool_(), length))],
            metadata={"batch_ids": str(self._batch)})
        self._writer = pa.ipc.new_file(sink, self._schema)
        self.count = 0

    def append(self, ids: bytes) -> None:
        self._waiting += ids
        self.count += len(ids) // self._dtype.itemsize
        size = self._batch * self._dtype.itemsize
        while len(self._waiting) >= size:
            self._write(bytes(self._waiting[:size]))
            del self._waiting[:size]

    def _write(self, ids: bytes) -> None:
        values = np.frombuffer(ids, self._dtype)
        filled = np.zeros(-(-len(values) // self._length) * self._length, self._dtype)
        filled[: len(values)] = values
        columns = [filled, np.arange(len(filled)) < len(values)]
        self._writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in columns], schema=self._schema))

    def close(self) -> None:
        if self._waiting:
            self._write(bytes(self._waiting))
        self._writer.close()


class SequenceReader:
    """Random access to the ids of a file that ``SequenceWriter`` wrote."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._batch = int(self._file.schema.metadata[b"batch_ids"])
        self._open: tuple[int, np.ndarray] = (-1, np.empty(0))

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Views of the ``count`` ids from ``start`` on, one for each record batch."""
        while count > 0:
            number, offset = divmod(start, self._batch)
            if self._open[0] != number:
                self._open = number, self._file.get_batch(number).column("ids").values.to_numpy()
            part = self._open[1][offset : offset + count]
            yield part
            start, count = start + len(part), count - len(part)


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def write_sequences(
    docs: DataFrame, vocabulary_path: str, out_dir: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
) -> DataFrame:
    """Encode every text and write the ids under ``out_dir`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; ``out_dir`` must be a folder that all
    executors share. Each document is its ids followed by ``end_id``; a null or
    empty text is ``end_id`` alone. Null ids come first, rows that share an id
    stand next to each other, and other columns are ignored. Ids take 16 bits
    where the vocabulary allows it.

    Returns the list of files, one row each: ``part`` (their order), ``path``,
    ``docs_path``, ``n_docs``, ``n_ids`` and ``start`` (ids in all files
    before). A task that runs twice writes twice, and the list names the files
    of the run that counted. An empty table gives an empty list.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    id_type = docs.schema["doc_id"].dataType
    largest = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id)
    dtype, as_ids = ("<u2", as_uint16) if largest <= 1 << 16 else ("<u4", as_uint32)
    folder = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, end = shared_encoder(vocabulary, as_ids), as_ids([end_id])
        writer, part = None, TaskContext.get().partitionId()
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
                docs_path = path.replace(".arrow", "-docs.arrow")
                store, name = _filesystem(path)
                store.create_dir(name.rpartition("/")[0], recursive=True)
                sink, docs_sink = store.open_output_stream(name), store.open_output_stream(_filesystem(docs_path)[1])
                writer = SequenceWriter(sink, dtype, length)
                schema = pa.schema([("doc_id", batch.column("doc_id").type), ("first", pa.int64()), ("n_tokens", pa.int64())])
                index, n_docs = pa.ipc.new_file(docs_sink, schema), 0
            firsts = []
            for text in batch.column("text"):
                firsts.append(writer.count)
                writer.append(b"".join(encoded.parts(text.as_py() or "")) + end)
            counts = np.diff(firsts + [writer.count])
            index.write_batch(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())], schema=schema))
            n_docs += len(firsts)
        if writer is not None:
            for closing in (writer, index, sink, docs_sink):
                closing.close()
            yield pa.RecordBatch.from_pylist([
                {"part": part, "path": path, "docs_path": docs_path, "n_docs": n_docs, "n_ids": writer.count}])

    files = materialize(
        docs.select(F.col("doc_id").cast(id_type), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "part long, path string, docs_path string, n_docs long, n_ids long"))
    # One row per file, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read every document of ``write_sequences`` back from its files.

    ``id_type`` is the type of the documents' ``doc_id``.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. Each file is one unit of work.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = _filesystem(row["path"])
            with store.open_input_file(name) as source, store.open_input_file(_filesystem(row["docs_path"])[1]) as docs:
                ids, index = SequenceReader(source), pa.ipc.open_file(docs)
                for i in range(index.num_record_batches):
                    found = index.get_batch(i)
                    sums = []
                    for first, count in zip(found.column("first").to_pylist(), found.column("n_tokens").to_pylist()):
                        crc = 0
                        for part in ids.ids(first, count):
                            crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    starts = pa.array(found.column("first").to_numpy() + row["start"], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [found.column("doc_id"), starts, found.column("n_tokens"), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # With a number of its own the shuffle isn't merged, however small the list of files is.
    spread = files.select("path", "docs_path", "start").repartitionByRange(max(1, files.count()), "path")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")

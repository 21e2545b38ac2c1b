"""SentencePiece ids of many texts, segmenting each different word once.

SentencePiece writes a marker for every blank. Where none of a model's pieces
holds a marker after another character, no piece reaches from one word into the
next, so a text's ids are those of its marked words one after another. A task
keeps a table of the words it has met: the new ones of a batch of documents are
segmented together, and each document joins their ids by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

DEFAULT_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
ROWS_AT_ONCE = 1000
_MARKED = re.compile(" ( *[^ ]*)")


def default_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def words_stand_alone(model: bytes) -> bool:
    """Whether a text's ids are those of its marked words one after another.

    That takes a BPE model that leaves texts as they are but for a marker at the
    start, knows the marker, spells unknown characters in bytes and has markers
    only at the start of its pieces.
    """
    found = sentencepiece_model_pb2.ModelProto.FromString(model)
    text, trained = found.normalizer_spec, found.trainer_spec
    pieces = {piece.piece for piece in found.pieces}
    return bool(
        trained.model_type == trained.BPE and trained.byte_fallback and not trained.treat_whitespace_as_suffix
        and text.add_dummy_prefix and text.escape_whitespaces and not text.remove_extra_whitespaces
        and not text.precompiled_charsmap and MARKER in pieces
        and not any(piece.type == piece.USER_DEFINED for piece in found.pieces)
        and not any(MARKER in piece.lstrip(MARKER) for piece in pieces))


class WordTable(dict):
    """Maps a word, without the marker before it, to its ids as 32-bit integers.

    ``words`` bounds the table; a batch that would pass it starts a new one, so
    a worker's memory does not grow with the corpus.
    """

    def __init__(self, model: bytes, words: int = 300_000):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._alone = words_stand_alone(model)
        self._words = words if self._alone else 0  # whole texts aren't worth remembering

    def split(self, text: str) -> list[str]:
        """The marked words of a text, each without its first marker."""
        if not text or not self._alone:
            return [text] if text else []
        text = text.replace(MARKER, " ")
        if text[0] != " " and "  " not in text:
            return text.split(" ")
        return _MARKED.findall(" " + text)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; its words are segmented if the table lacks them."""
        split = list(map(self.split, texts))
        wanted = set().union(*split)
        new = [word for word in wanted if word not in self]
        if len(self) + len(new) > self._words:
            self.clear()
            new = list(wanted)
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self[word] = np.array(ids, np.uint32).tobytes()
        if self._alone:
            # A word of no letters is a marker alone, which the library leaves out of an empty text.
            self[""] = np.array([self.library.piece_to_id(MARKER)], np.uint32).tobytes()
        for words in split:
            yield b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def shared_table(model: bytes, words: int = 300_000) -> WordTable:
    """The table of this Python worker, which keeps its words from task to task."""
    return WordTable(model, words)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """The SentencePiece ids of every text, without begin or end ids.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``
    and ``ids``. A null or empty text has no ids. Repeated rows and null ids come
    back as they are; other columns are ignored.
    """
    model = read_model(model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_table(model)
        for rows in _slices(batches):
            found = list(table.ids([text or "" for text in rows.column("text").to_pylist()]))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The text that the library makes of every row's ids.

    ``encoded`` needs ``doc_id`` and ``ids``, and both come back with ``text``, which is
    empty for null or no ids.
    """
    model = read_model(model_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = shared_table(model).library
        for rows in _slices(batches):
            texts = [library.decode(ids) if ids else "" for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them, to compare runs or machines.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``, one row per input row.
    """
    decoded = decode_pieces(encode_pieces(docs, model_path), model_path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))

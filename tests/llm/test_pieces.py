import hashlib

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from chainpulse.llm.pieces import WordTable, default_model_path, encode_pieces, piece_digests, read_model, words_stand_alone
from tests.llm.rows import documents, odd_texts, prose

MODEL = read_model(default_model_path())
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
TABLE = WordTable(MODEL, words=40)


def ids_of(table, text):
    return list(memoryview(next(iter(table.ids([text])))).cast("I"))


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="ab1é漢😀▁, .'!\n\t\xa0\0<s>0x", max_size=25))
def test_words_give_the_ids_of_the_whole_text(text):
    assert ids_of(TABLE, text) == LIBRARY.encode(text)


def test_models_whose_pieces_cross_words_get_whole_texts():
    model = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(MODEL)
    assert words_stand_alone(MODEL)
    model.pieces[3000].piece = "of▁the"
    crossing = WordTable(model.SerializeToString())
    text = "one  of the words"
    assert not words_stand_alone(model.SerializeToString()) and crossing.split(text) == [text]
    assert ids_of(crossing, text) == crossing.library.encode(text)


@pytest.mark.parametrize("rows", [odd_texts() + [prose(i) for i in range(5)] + [" ", "  ", "a ", " a", "▁", "a▁ b"], []])
def test_ids_and_decoded_texts(spark, rows):
    docs = documents(spark, rows)
    found = piece_digests(docs.union(docs), default_model_path()).collect()
    assert len(found) == 2 * len(rows)
    for row in found:
        ids = LIBRARY.encode(rows[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((LIBRARY.decode(ids) if ids else "").encode()).hexdigest()


def test_null_ids_come_back(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert {(row["doc_id"], len(row["ids"])) for row in encode_pieces(docs, default_model_path()).collect()} == {(None, 2), (1, 0)}

import hashlib
import json
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainpulse.llm import alignment
from chainpulse.llm.alignment import align_batch, align_tokens, lockstep_groups
from chainpulse.llm.pieces import default_model_path, read_model
from chainpulse.llm.tokens import default_vocabulary_path, read_vocabulary
from tests.llm.rows import documents, odd_texts, prose

PATHS = default_vocabulary_path(), default_model_path()


def brute_force(texts):
    """Every document's groups, found by comparing all ends of tokens."""
    a_library = Tokenizer.from_file(PATHS[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    pieces = {number: piece for piece, number in json.load(open(PATHS[0]))["model"]["vocab"].items()}
    out = []
    for text in texts:
        if not text or "▁" in text:
            out.append([])
            continue
        a, b = a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)
        a_ends = np.cumsum([len(pieces[x]) for x in a]).tolist()
        b_ends = np.cumsum([1 if b_library.is_byte(x) else len(b_library.id_to_piece(x).replace("▁", " ").encode()) for x in b]).tolist()
        assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
        groups, before = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append(tuple([x for x, at in zip(ids, ends) if before < at <= end] for ids, ends in ((a, a_ends), (b, b_ends))))
            before = end
        out.append(groups)
    return out


def expected(texts):
    documents_with = Counter()
    groups_of = brute_force(texts)
    for groups in groups_of:
        documents_with.update({(x, y) for a, b in groups for x in a for y in b})
    most = Counter()
    for (x, _), n in documents_with.items():
        most[x] = max(most[x], n)
    for groups in groups_of:
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(documents_with[x] == most[x[0]] for x in links), sum(documents_with[x] for x in links), written)


@pytest.mark.parametrize("common", [10**6, 50])
def test_alignment_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 4)
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for t in odd_texts()] + [prose(i) for i in range(8)] + [
        prose(1), "a▁b", "<|endoftext|> x", "Grüße, 漢字漢字 und\n\n  mehr " * 3, "=" * 700, "3.14159265358979 0xdeadbeef"]
    rows = align_tokens(documents(spark, texts), *PATHS, with_groups=True).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, (n_a, n_b, n_groups, n_links, n_best, count_sum, written) in zip(rows, expected(texts)):
        assert row["groups"] == written
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["n_best"], row["count_sum"]) == (
            n_a, n_b, n_groups, n_links, n_best, count_sum)
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_no_rows_and_null_ids(spark):
    docs = documents(spark, ["a b", None])
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
    nameless = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(row["n_a"] for row in align_tokens(nameless, *PATHS).collect()) == [0, 2, 2]


def test_a_repeated_word_is_aligned_once(monkeypatch):
    aligned = []

    def groups(a_ends, *others):
        aligned.append(len(a_ends))
        return lockstep_groups(a_ends, *others)

    monkeypatch.setattr(alignment, "lockstep_groups", groups)
    found = align_batch(["red blue green"] * 50 + ["a▁b red"], read_vocabulary(PATHS[0]), read_model(PATHS[1]))
    assert sum(aligned) < 50
    assert all(row["n_groups"] == 3 and sum(row["times"]) == row["n_links"] for row in found[:50])
    assert found[50]["n_a"] == found[50]["n_b"] == found[50]["n_links"] == 0


def test_lockstep_with_sequences_of_unequal_length():
    a_ends, b_ends = np.array([2, 3, 5, 6, 9]), np.array([3, 4, 5, 6, 7, 8, 9])
    found = lockstep_groups(a_ends, b_ends, np.array([0, 3]), np.array([0, 3]), np.array([3, 5]))
    assert found.tolist() == [[0, 2, 0, 1], [2, 1, 1, 2], [3, 1, 3, 1], [4, 1, 4, 3]]

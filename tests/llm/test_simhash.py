import numpy as np
import pytest
import xxhash

from chainpulse.operators.components import connected_components
from chainpulse.llm.simhash import _join_keys, _remainder, fingerprint, near_duplicates, nearest_codeword
from tests.llm.rows import documents, odd_texts, prose


def groups_by_brute_force(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in odd_texts() + [prose(i, n) for i in range(5) for n in (1, 2, 3, 4, 50)] + ["ÄB C\x0bd e"]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 20_000)
    found = nearest_codeword(words)
    codewords = found << 11 | _remainder(found << 11)
    assert not _remainder(codewords).any() and np.bitwise_count(words ^ codewords).max() == 3
    assert len(np.unique(found)) > 4000


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(2)
    left = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) << np.uint64(1)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, i % 4, replace=False):
            right[i] ^= np.uint64(1 << int(bit))
    stored, _ = _join_keys(left)
    _, looked_up = _join_keys(right)
    assert all(set(a) & set(b) for a, b in zip(stored, looked_up))
    # Unrelated fingerprints hardly ever meet: 9 million pairs here.
    held = np.unique(np.concatenate(stored))
    others = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    assert np.isin(np.concatenate(_join_keys(others)[1]), held).sum() < 5


@pytest.mark.parametrize("bits", [0, 3])
def test_groups_equal_brute_force(spark, bits):
    base = [prose(i, 300) for i in range(8)]
    edited = [t.replace(" ", " new ", 1) for t in base] + [t + " end." for t in base] + [t + " end. More." for t in base]
    texts = odd_texts() + base + edited + base[:3]
    docs = documents(spark, texts, first=10)
    prints = {10 + i: fingerprint(text) for i, text in enumerate(texts)}
    expected = groups_by_brute_force(prints, bits)
    rows = near_duplicates(docs.union(docs.limit(2)), max_bits=bits).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}" and row["component_id"] == expected[row["doc_id"]]
    assert len(set(expected.values())) < len(texts) - 5


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "z")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 4), (4, 4)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (301, 300), (301, 300)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {row["node"]: row["component"] for row in rows}
    assert len(rows) == len(found) == 61 + 60 + 2
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1
    assert len(set(found.values())) == 3

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from chainpulse.llm.secret_scan import BANDS, base_spans, find_secrets, looks_random
from tests.llm.rows import documents, odd_texts, prose

# Made-up secrets, drawn at random for the tests.
DRAW = random.Random(7)
MIXED = ["".join(DRAW.choices(string.ascii_letters + string.digits, k=32)) for _ in range(30)]
HEXADECIMAL = ["".join(DRAW.choices("0123456789abcdef", k=40)) for _ in range(5)]
KEY_ID = "AKIA" + "".join(DRAW.choices(string.ascii_uppercase + string.digits, k=16))
KEY_ALPHABETS = [string.digits + letters for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters)]


def slow_spans(text):
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_forms():
    texts = [f'é token = "{HEXADECIMAL[0]}" x', f"PassWd:abc api_key='{MIXED[0]}'", f"x{KEY_ID}y AKIA123", "secret=short secret= longer.value",
             "ſecret=abcdefgh toKen:abcdefgh", f"{HEXADECIMAL[1]}{HEXADECIMAL[2]}g", *(t or "" for t in odd_texts())]
    for text in texts:
        assert base_spans(text) == slow_spans(text)


def test_randomness():
    assert sum(all((looks_random(s)[0], looks_random(s)[1] < 1e-6)) for s in MIXED) >= 28
    for text in ("internationalisation-of-words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789" * 3, "a" * 40, "path/to/some/long/folder/name"):
        chance, p = looks_random(text)
        assert not chance or p > 0.01


@pytest.mark.parametrize("alphabet", [*KEY_ALPHABETS, "234567" + string.ascii_lowercase])
@pytest.mark.parametrize("length", [*BANDS, 300])
def test_random_keys_pass_the_tests_of_chance(alphabet, length):
    draw = random.Random(length)
    assert sum(looks_random("".join(draw.choices(alphabet, k=length)))[0] for _ in range(400)) >= 380


def test_random_keys_of_every_length_reach_the_spans(spark):
    draw = random.Random(11)
    keys = [(a, n, "".join(draw.choices(a, k=n))) for a in KEY_ALPHABETS for n in BANDS for _ in range(20)]
    texts = [f"{prose(i, 20)} {key} end" for i, (_, _, key) in enumerate(keys)]
    found = {row["doc_id"] for row in find_secrets(documents(spark, texts)).filter("spans LIKE '%random%'").collect()}
    counts = Counter(keys[i][:2] for i in found)
    assert all(counts[a, n] >= 17 for a in KEY_ALPHABETS for n in BANDS)


def test_spans(spark):
    texts = odd_texts() + [prose(i) for i in range(40)] + [f"{prose(i, 20)} {s} end" for i, s in enumerate(MIXED)]
    texts += [f"Wort{'verbindungs' * 3}teil", f"token: {MIXED[0]} and {HEXADECIMAL[3]}"]
    docs = documents(spark, texts)
    rows = {row["doc_id"]: row for row in find_secrets(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = slow_spans(text or "")
        joined = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in base)
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [rows[i][x] for x in ("n_assign", "n_access", "n_hex")] == [sum(k == n for _, k, _ in base) for n in range(3)]
        assert set(filter(None, joined.split(","))) <= set(rows[i]["spans"].split(","))
    added = [i for i in rows if "random" in rows[i]["spans"]]
    assert set(added) <= set(range(50, 80)) and len(added) >= 28
    at = texts[50].index(MIXED[0])
    assert rows[50]["spans"] == f"random:{at}:{at + 32}"
    assert find_secrets(docs.limit(0)).count() == 0

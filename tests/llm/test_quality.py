import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from chainpulse.llm.quality import judge_quality, text_statistics
from tests.llm.rows import documents, odd_texts, prose


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def check(spark, texts):
    rows = text_statistics(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = tuple(row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == expected(texts[row["doc_id"]])


def test_statistics_of_odd_texts(spark):
    check(spark, odd_texts() + [prose(i) for i in range(10)] + ["a b c a b c", "a a a a", "x\ny\nx\n\n \nx", "#a|b <c>", prose(2) * 3])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\t#", max_size=60), min_size=30, max_size=60))
def test_statistics_of_random_texts(spark, texts):
    check(spark, texts)


def test_verdicts(spark):
    clean = [prose(i, 60 + i) for i in range(300)]
    junk = [re.sub(r"(\w+)", r"\1$$$%%%", prose(1000 + i)) for i in range(60)]
    failed = ["too short", None, "again and again " * 40]
    docs = documents(spark, clean + junk + failed).union(documents(spark, [prose(5)], first=900, lang=None, source=None))
    kept = {row["doc_id"]: row for row in judge_quality(docs).collect()}
    assert len(kept) == len(clean + junk + failed) + 1
    assert all(kept[i]["kept"] for i in range(300)) and kept[900]["kept"]
    assert not any(kept[i]["kept"] or kept[i]["base_failed"] for i in range(300, 360)), "a sixth of junk doesn't hide itself"
    assert all(kept[i]["base_failed"] and not kept[i]["kept"] for i in range(360, 363))
    assert judge_quality(docs.limit(0)).count() == 0


def test_junk_of_two_fifths_is_rejected(spark):
    clean = [prose(i, 60 + i) for i in range(180)]
    # Made-up junk: every word is followed by symbols.
    junk = [re.sub(r"(\w+)", r"\1$$$%%%", prose(1000 + i)) for i in range(120)]
    kept = {row["doc_id"] for row in judge_quality(documents(spark, clean + junk)).filter("kept").collect()}
    assert kept == set(range(180))


def test_fragments_go_and_clean_texts_stay(spark, data_root):
    folder = data_root / "sf0.01"
    labels = spark.read.parquet(str(folder / "labels.parquet")).select("doc_id", "quality")
    judged = judge_quality(spark.read.parquet(str(folder / "documents.parquet"))).filter("NOT base_failed").join(labels, "doc_id")
    rows = judged.select("quality", "kept", (judged["n_symbols"] > 0.05 * judged["word_chars"]).alias("symbols")).collect()
    junk = [row["kept"] for row in rows if row["quality"] == 0 and row["symbols"]]
    clean = [row["kept"] for row in rows if row["quality"] == 1]
    assert len(junk) > 20 and not any(junk)
    assert len(clean) > 300 and all(clean)

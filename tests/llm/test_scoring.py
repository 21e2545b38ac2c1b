import numpy as np
import pytest

from chainpulse.llm.scoring import WINDOW, Network, _Numbers, _numbered_texts, build_vocabulary, count_words, score, score_documents, train
from tests.llm.rows import WORDS, documents, odd_texts


def chained(seed: int, words: int = 400) -> str:
    """Text in which a word mostly decides the next one."""
    draw = np.random.default_rng(seed)
    at, found = 0, []
    for _ in range(words):
        at = (at * 7 + 3) % 29 if draw.random() < 0.9 else int(draw.integers(0, 29))
        found.append(WORDS[at])
    return " ".join(found)


def test_gradient():
    draw = np.random.default_rng(0)
    counts = draw.integers(1, 50, 60).astype(float)
    around, numbers = draw.integers(0, 60, (len(WINDOW), 50)).astype(np.uint16), draw.integers(1, 60, 50).astype(np.uint16)
    network = Network(counts)
    gradient = network.gradient(around, numbers)

    def loss(weights):
        return -Network(counts, weights).log_probabilities(around, numbers).astype(np.float64).mean()

    for at in [*draw.integers(0, len(gradient), 60), *range(len(gradient) - 80, len(gradient))]:
        step = np.zeros(len(gradient), np.float32)
        step[at] = 0.05
        slope = (loss(network.weights + step) - loss(network.weights - step)) / 0.1
        assert slope == pytest.approx(gradient[at], abs=2e-3)


def test_held_out_text_is_predicted_from_both_sides(spark):
    docs = documents(spark, [chained(i) for i in range(200)]).repartition(4)
    vocabulary = build_vocabulary(count_words(docs))
    network = train(docs, vocabulary)
    held_out = [chained(1000 + i) for i in range(20)]
    right = words = 0
    for numbers, around in _numbered_texts(held_out, _Numbers(vocabulary.words)):
        scores = np.stack([network.log_probabilities(around, np.full(len(numbers), i, np.uint16)) for i in range(1, len(vocabulary.counts))])
        right, words = right + int((scores.argmax(axis=0) + 1 == numbers).sum()), words + len(numbers)
    assert right / words > 0.6, "one of 29 words by chance"
    shuffled = [" ".join(np.random.default_rng(i).permutation(text.split())) for i, text in enumerate(held_out)]
    rows = score(documents(spark, held_out + shuffled), vocabulary, network).orderBy("doc_id").collect()
    assert min(r["log_likelihood"] for r in rows[:20]) > max(r["log_likelihood"] for r in rows[20:])


def test_words_of_one_ending_are_told_apart(spark):
    # "red" is always followed by "aaxx" and "blue" by "bbxx".
    texts = [" ".join("red aaxx end" if draw else "blue bbxx end" for draw in np.random.default_rng(i).integers(0, 2, 1000)) for i in range(200)]
    docs = documents(spark, texts)
    vocabulary = build_vocabulary(count_words(docs))
    asked = documents(spark, ["end red aaxx end blue", "end red bbxx end blue"])
    right, wrong = (r["log_likelihood"] for r in score(asked, vocabulary, train(docs, vocabulary)).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_probabilities_add_up():
    draw = np.random.default_rng(1)
    around = draw.integers(0, 60, (len(WINDOW), 20)).astype(np.uint16)
    network = Network(draw.integers(1, 50, 60).astype(float))
    total = sum(np.exp(network.log_probabilities(around, np.full(20, number, np.uint16))) for number in range(1, 60))
    assert total == pytest.approx(np.ones(20), abs=1e-4)
    # So do those of thousands of words.
    counts = np.sort(draw.zipf(1.3, 3000).clip(1, 10**6))[::-1].astype(float)
    around = draw.integers(0, 3000, (len(WINDOW), 20)).astype(np.uint16)
    total = sum(np.exp(Network(counts).log_probabilities(around, np.full(20, number, np.uint16))) for number in range(1, 3000))
    assert total == pytest.approx(np.ones(20), abs=1e-4)


def test_the_vocabulary_grows_with_the_corpus(spark):
    words = spark.createDataFrame([(f"w{i}", 1 + i) for i in range(100)], "word string, n long")
    found = build_vocabulary(words, min_count=20)
    assert found.words[0] == "w99" and len(found.words) == 81 and found.counts.sum() == 5050 + 32
    assert len(build_vocabulary(words, min_count=20, size=70).words) == 61, "those with 40 or more"
    assert np.exp(found.within[-32:]).max() <= 1


def test_odd_and_no_rows(spark):
    docs = documents(spark, odd_texts())
    rows = {r["doc_id"]: r for r in score_documents(docs.union(docs.limit(1))).collect()}
    assert len(rows) == len(odd_texts())
    for i, text in enumerate(odd_texts()):
        assert rows[i]["n_words"] == len((text or "").split()) and np.isfinite(rows[i]["log_likelihood"])
        assert (rows[i]["mean_log_likelihood"] is None) == (rows[i]["n_words"] == 0)
    assert score_documents(docs.limit(0)).count() == 0

from chainpulse.llm.decontamination import find_benchmark_leaks
from tests.llm.rows import documents, odd_texts, prose

QUESTION = ("A train leaves the station with 120 passengers and 45 bags. After the first stop 45 bags are taken off, "
            "and the guard tells Martha that 120 passengers still sit in their places.")


def items(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "item_id long, text string, covered string")


def test_exact_and_changed_items(spark):
    changed = QUESTION.replace("120", "77").replace("45", "9").replace("Martha", "Ingrid")
    inconsistent = QUESTION.replace("120", "77", 1).replace("45", "9", 1)
    texts = [prose(1) + " " + QUESTION + " " + prose(2), prose(3) + "\n" + changed, inconsistent, prose(4), QUESTION[:60],
             prose(7, 40), *odd_texts()]
    benchmark = [QUESTION, prose(7, 40), None, "", "tiny item"]
    rows = find_benchmark_leaks(documents(spark, texts).union(documents(spark, texts[:1])), items(spark, benchmark)).collect()
    assert {(r["doc_id"], r["item_id"]): r["changed"] for r in rows} == {(0, 0): False, (1, 0): True, (5, 1): False}
    assert len(rows) == 3


def test_parts_of_changed_items(spark):
    changed = QUESTION.replace("120", "77").replace("45", "9").replace("Martha", "Ingrid").split()
    texts = [" ".join(changed[6:]) + " " + prose(1), prose(2) + " " + " ".join(changed[:24]) + " 3 of 4 people saw 5 or 6 more."]
    rows = find_benchmark_leaks(documents(spark, texts), items(spark, [QUESTION])).collect()
    assert {r["doc_id"]: r["changed"] for r in rows} == {0: True, 1: True}
    assert all(0.5 <= r["covered"] < 1 for r in rows)


def test_longer_names_moved_words_and_equal_values(spark):
    item = ("every morning the baker counts 3 trays of bread and 5 trays of cake before his neighbour Bob "
            "carries all of them over the old bridge to the market on the other side")
    texts = [item.replace("Bob", "Mary Ann"), item.replace("his neighbour", "his very kind neighbour"), item.replace("before his", "before"),
             item.replace("3", "4").replace("5", "4")]
    texts = [f"{prose(i, 30)} {text} {prose(i + 50, 30)}" for i, text in enumerate(texts)]
    rows = find_benchmark_leaks(documents(spark, texts), items(spark, [item])).collect()
    assert {r["doc_id"]: r["changed"] for r in rows} == {0: True, 1: False, 2: False, 3: True}


def test_long_lists_of_numbers_and_names(spark):
    # Made-up lists.
    numbers, names = ",".join(str(i * 7919) for i in range(30_000)), " ".join("Anna" if i % 3 else "Ottokar" for i in range(30_000))
    texts = [f"{QUESTION} We count {numbers} in all.", f"{QUESTION} We met {names} today."]
    rows = find_benchmark_leaks(documents(spark, texts), items(spark, [QUESTION])).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in rows) == [(0, 0, False), (1, 0, False)]


def test_planted_items_are_found_and_nothing_else(spark):
    benchmark = [prose(500 + i, 15 + i) for i in range(20)]
    texts = [prose(i, 200) + (" " + benchmark[i % 20] + " " + prose(i + 300, 30) if i % 3 == 0 else "") for i in range(90)]
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_leaks(documents(spark, texts), items(spark, benchmark)).collect()}
    assert found == {(i, i % 20) for i in range(0, 90, 3)}


def test_all_texts_of_a_repeated_item_are_found(spark):
    benchmark = [prose(500, 20), prose(501, 20), "who wrote hamlet"]
    repeated = items(spark, benchmark).selectExpr("1L AS item_id", "text")
    texts = [f"{prose(i, 40)} {text} {prose(i + 50, 40)}" for i, text in enumerate(benchmark)]
    rows = find_benchmark_leaks(documents(spark, [*texts, " ".join(texts), prose(9)]), repeated.union(repeated)).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in rows) == [(i, 1, False) for i in range(4)]


def test_empty_tables(spark):
    docs, benchmark = documents(spark, [QUESTION]), items(spark, [QUESTION])
    assert find_benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_and_arithmetic_items_equal_brute_force(spark):
    benchmark = ["12 + 30 = 42", "Who wrote Hamlet?", "yes", "7 8 9 10 11 12 13 14", "3 km in 5 min", "...", QUESTION]
    texts = ["12 + 30 = 42", "who wrote hamlet", f"{prose(1)} who wrote Hamlet? {prose(2)}", "We know that 12 + 30 = 42.", "12 + 31 = 43",
             "6 7 8 9 10 11 12 13 14 15", "7 8 9 10 11 12 13 15", "Yes, 3 km in 5 min!", "who wrote it, hamlet", *odd_texts()]

    def words(text):
        found = [word.strip(".,;:!?()[]{}\"'«»„“”’") for word in (text or "").lower().split()]
        return [word for word in found if word]

    def holds(text, item):
        own, sought = words(text), words(item)
        return bool(sought) and any(own[i : i + len(sought)] == sought for i in range(len(own)))

    docs = documents(spark, texts)
    rows = find_benchmark_leaks(docs.union(docs), items(spark, benchmark)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [
        (i, j) for i, text in enumerate(texts) for j, item in enumerate(benchmark) if holds(text, item)]
    assert not any(r["changed"] for r in rows)

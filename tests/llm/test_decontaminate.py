"""Benchmark questions are found with other values too, and nothing else is."""

from __future__ import annotations

import random

from shiftplan.llm import decontaminate

QUESTION = "A train leaves Boston at 9 and travels 120 km before Alice boards it. How far is Boston when Alice sits down after 9 more minutes?"
OTHER = QUESTION.replace("Boston", "Berlin").replace("Alice", "Omar").replace("120 km", "75 miles").replace("9", "4")
MIXED = QUESTION.replace("Boston", "Berlin", 1).replace("Alice", "Omar", 1).replace("at 9", "at 8")


def test_questions_with_the_same_or_other_values_are_found(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    texts = {0: f"{filler(30)}. {QUESTION} {filler(9)}", 1: f"{filler(3)}\n{OTHER.upper()}",
             2: f"{filler(20)} {OTHER}", 3: f"{filler(5)} {MIXED} {filler(5)}",
             4: filler(80), 5: None, 6: "", 7: QUESTION[:60], 8: "only four words here", 9: "five words are not four"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(0, texts[0], 1), (None, QUESTION, 1)],
                                 "doc_id long, text string, hash int")
    bench = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, "only four words here"), (3, None), (4, ""),
                                   (5, "12 13 14 15 16 17")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(docs, bench).collect()}
    assert set(got) == {(0, 1), (2, 1), (None, 1), (8, 2)}
    assert not got[0, 1].changed and got[2, 1].changed and got[0, 1].share == 1
    left = decontaminate.drop_contaminated(docs, bench)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 6, 7, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.contaminated(docs.limit(0), bench).count() == 0
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def found(spark, text, question):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return decontaminate.contaminated(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()


def test_a_copy_in_lower_case_is_found(spark):
    (row,) = found(spark, f"so they ask: {QUESTION.lower()}", QUESTION)
    assert row.share == 1 and not row.changed


def test_a_repeated_phrase_of_a_question_counts_once(spark):
    page = " ".join(f"Which of the following is {end}?" for end in ("a prime", "not a mammal", "an acid", "made of tin", "a verb",
                                                                  "the oldest", "in Peru", "a fungus", "true"))
    assert found(spark, page, "Which of the following is the largest planet in our solar system?") == []


def test_one_inconsistent_value_discounts_only_its_own_windows(spark):
    question = ("a farmer keeps 12 hens in the old barn behind the mill and feeds them twice before noon while the other 12 hens "
                "stay outside near the river until someone brings them home for the night so how many hens are there")
    (row,) = found(spark, question.replace("other 12", "other 13"), question)
    assert 0.8 <= row.share < 1 and row.changed


def test_short_and_numeric_questions_are_found_word_for_word(spark):
    questions = ["What is 12 + 15?", "Name Paris Rome 7 8 9 Oslo", "Why?", "1 2 3 4 5 6 7", "", None]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = ["We ask: what is 12 + 15? Easy.", "so name Paris, Rome 7 8 9 Oslo now", "Why?\nBecause.", "1 2 3 4 5 6 7",
             "why not", "What is 12 + 16?", "2 3 4 5 6 7", None, ""]
    docs = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], "doc_id long, text string, its_id int, its_key int")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7, 8] and left.columns == docs.columns
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_a_question_needs_one_of_its_rarest_windows(spark):
    """Forty questions begin alike; a page with their common words only holds none of them."""
    start = "Which of the following is the best description of"
    ends = ["red green blue", "a long winter night", "the quiet village road"] + [f"thing{chr(97 + i)} with corners" for i in range(26)]
    benchmark = spark.createDataFrame([(i, f"{start} {end}?") for i, end in enumerate(ends)], "item_id long, text string")
    asked = decontaminate.question_windows(benchmark)
    rare = decontaminate.rarest_windows(asked)
    assert rare.groupBy("hash").count().agg({"count": "max"}).first()[0] <= 2
    docs = spark.createDataFrame([(0, f"{start} {start} {start}"), (1, f"{start} a long winter night")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).select("doc_id", "item_id").distinct().collect()] == [(1, 1)]

"""Boilerplate lines with variable fields go; other lines stay as they are."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shiftplan.llm import line_templates


def test_recurring_templates_leave_all_documents_but_the_first(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    own = {i: " ".join(word() for _ in range(9)) for i in range(30)}
    rows = [(i, f"{own[i]}\nPage {i} of 99 printed for user {word()}\n\nshort line", "x") for i in range(30)]
    rows += [(100, None, None), (101, "", None), (102, own[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_lines string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(got) == len(rows)
    assert got[0].text == rows[0][1] and got[0].dropped_lines == 0
    for i in range(1, 30):
        assert got[i].text == f"{own[i]}\n\nshort line" and got[i].dropped_lines == 1
    assert (got[100].text, got[101].text, got[102].text) == (None, "", own[3])


def test_few_documents_repeated_rows_and_an_empty_table_lose_nothing(spark):
    line = "this notice stands in a handful of documents only"
    docs = spark.createDataFrame([(i, line) for i in range(9)] + [(0, line)] * 20 + [(None, line)],
                                 "doc_id long, text string")
    got = line_templates.drop_recurring_lines(docs)
    assert got.filter("text = '' ").count() == 29 - 1 - 20 + 1
    few = docs.filter("doc_id < 5")
    assert line_templates.drop_recurring_lines(few).filter("dropped_lines > 0").count() == 0
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [600, 10_000])
def test_variable_fields_are_told_from_fixed_words_in_a_corpus_of_any_size(spark, n):
    rng = random.Random(5)
    values = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"This page was written by {rng.choice(values[:100])} for readers in {rng.choice(values[100:])}")
                                  for i in range(n)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(docs).filter("dropped_lines = 1").count() == n - 1


def test_long_lines_go_from_the_second_document_on_and_short_ones_if_many_have_them(spark):
    rng = random.Random(7)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(50))
    rows = [(0, passage), (1, f"{passage}\n{' 12.5' * 20}"), (2, ' 31.7' * 20)]
    rows += [(i, "All rights reserved.\n17\n---") for i in range(10, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[0] == passage and got[1] == " 12.5" * 20 and got[2] == rows[2][1]
    assert got[10] == rows[3][1] and all(got[i] == "17\n---" for i in range(11, 110))


def test_different_lines_that_begin_alike_stay(spark):
    """Lines of one length with the same leading words are in one leaf, but have no template in common."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    docs = spark.createDataFrame([(i, "It is a " + " ".join(word() for _ in range(9)), i, "mine", f"row {i}") for i in range(30)],
                                 "doc_id long, text string, dropped int, its_row string, key string")
    got = line_templates.drop_recurring_lines(docs)
    assert got.filter("dropped_lines > 0").count() == 0
    assert got.drop("dropped_lines").exceptAll(docs).count() == 0 and got.columns == docs.columns + ["dropped_lines"]


def plain_dropped(docs):
    """Places of the lines to drop, straight from the definition. ``docs`` maps ids to texts."""
    lines = []
    for i, text in docs.items():
        for at, line in enumerate(text.split("\n")):
            words = re.sub("[0-9]+", "0", line).split()
            if re.search("[a-z]", line):
                lines.append((i, at, words, (len(words), *words[:3])))
    leaves = Counter((leaf, at, w) for *_, words, leaf in lines for at, w in enumerate(words))
    found = defaultdict(list)
    for i, at, words, leaf in lines:
        counts = [leaves[leaf, k, w] for k, w in enumerate(words)]
        n = len(words)
        least = sorted(counts, reverse=True)[(n if n < 5 else math.ceil(0.7 * n)) - 1]
        if least > 1:
            fixed = tuple((k, w) for k, w in enumerate(words) if counts[k] >= least)
            found[leaf, fixed].append((i, at, n, len(fixed) - n + sum(bool(re.search("[a-z]", w)) for w in words)))
    dropped = set()
    for places in found.values():
        n, telling = places[0][2], max(p[3] for p in places)
        ids = {p[0] for p in places}
        if len(ids) >= (math.ceil(80 / n) if n < 5 else 2 if telling >= 10 else 10):
            dropped |= {p[:2] for p in places if p[0] != min(ids)}
    return dropped


def test_dropped_lines_equal_the_definition(spark):
    rng = random.Random(9)
    starts = ["the ward is", "a b c", "page 7 of", "note"]
    docs = {i: "\n".join(" ".join([rng.choice(starts), *(rng.choice("xyz1") for _ in range(rng.choice([0, 1, 4, 9, 12])))])
                         for _ in range(rng.randrange(1, 5))) for i in range(300)}
    want = Counter(i for i, _ in plain_dropped(docs))
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(table).collect() if r.dropped_lines}
    assert got == dict(want) and len(got) > 50

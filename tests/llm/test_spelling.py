"""Spelling variants against a comparison of all words with all. The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shiftplan.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("filter_bytes", [spelling.MAX_FILTER_BYTES, 64])
def test_variants_equal_a_comparison_of_all_words(spark, filter_bytes):
    """Filters of 64 bytes need many passes and split single lengths."""
    rng = random.Random(1)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 3, 30, 40, 500, 6000]) for _ in range(220)}
    counts |= {"x" * 900: 50, "x" * 899: 2, "x" * 450 + "y" + "x" * 449: 5}
    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 3, None), ("", 5, None)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, near string"), filter_bytes)
    assert {tuple(r) for r in got.collect()} == plain_variants(counts)


def test_words_of_texts(spark):
    texts = ["Hospital hospital, HOSPITAL7hospitals", "Élévation élévation (Élévation)", None, "", "hospitals ward ward", "ünïversitÿ" * 2000]
    docs = spark.createDataFrame([(None, t, 1) for t in texts + texts[:1]], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"hospital": 6, "hospitals": 3, "Élévation": 2}
    assert {r.word: r.form for r in spelling.group_spellings(docs).collect()} == dict.fromkeys(got)
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_common_words_take_in_their_misspellings(spark):
    counts = Counter({"ambulance": 1000, "ambulence": 20, "ambulense": 2, "ambulances": 300})
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got["ambulense"].form == "ambulence" and got["ambulense"].root == "ambulance"
    assert got["ambulances"].form is None and got["ambulance"].n_near == 2

"""Text statistics against their plain definitions, and the two learned quality models."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shiftplan.llm import boosting, quality_rules, ranking, textstats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = (text or "").split("\n")
    dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


@pytest.mark.parametrize("seed", range(30))
def test_counts_equal_their_definitions(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["a", "b", "É", "#", " ", "\n", "\x0b", " ", "a b c a b ", "\x1c"])
                   for _ in range(rng.randrange(120)))
    assert textstats.text_counts(text)[:5] == plain_counts(text)
    assert textstats.text_counts(None)[:5] == (0, 0, 0, 0, 0)


def test_trees_learn_and_keep_the_constraints():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 3))
    labels = ((rows[:, 0] - np.sin(3 * rows[:, 1]) + 0.2 * rng.normal(size=3000)) > 0).astype(float)
    model = boosting.fit_trees(rows[:2000], labels[:2000], [1, 0, -1])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    for feature, sign in ((0, 1), (2, -1)):
        grid = np.repeat(rows[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(-4, 4, 40), 50)
        steps = sign * np.diff(model.score(grid).reshape(50, 40), axis=1)
        assert steps.min() >= -1e-12
    assert len(set(boosting.fit_trees(rows, np.ones(3000), [0, 0, 0]).score(rows))) == 1
    assert len(boosting.fit_trees(rows[:0], labels[:0], [0, 0, 0]).score(rows[:0])) == 0


def made_up_documents(spark, n=300):
    """Plain sentences are good; shouting, repetition and symbols are bad. All invented for the test."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
                 for _ in range(rng.randrange(20, 90))]
        bad = i % 3 == 0
        if bad:
            words = rng.choice([[w.upper() + "!!" for w in words], [words[0]] * len(words),
                                [w + "$$$" for w in words]])
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, None if i % 17 == 0 else int(not bad), 0))
    rows += [(1000, None, None), (1001, "", None), (None, "one two three", None), (1, rows[1][1], None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int"))


def test_rules_keep_good_documents(spark):
    docs, labels = made_up_documents(spark)
    model = quality_rules.fit_rules(docs, labels)
    got = quality_rules.apply_rules(docs, model).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None and r.doc_id < 1000:
            assert r.kept == bool(r.doc_id % 3)
        else:
            assert r.base_failed and not r.kept
    kept = quality_rules.keep_good_documents(docs, model)
    assert kept.schema == docs.schema and kept.count() == 201
    empty = docs.limit(0)
    assert quality_rules.apply_rules(empty, quality_rules.fit_rules(empty, labels)).count() == 0


def test_an_id_with_several_texts_counts_once_in_any_order(spark):
    rows = [(1, "one two three"), (1, "one one one one # #"), (2, "a b")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    both = [textstats.labelled_measures(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), labels, 10)
            for order in (rows, rows[::-1])]
    assert both[0][0].tolist() == both[1][0].tolist() and both[0][1].tolist() == both[1][1].tolist() == [1, 0]


def test_preferences_rank_documents_they_have_not_seen(spark):
    docs, labels = made_up_documents(spark)
    seen = labels.filter("doc_id < 150")
    model = ranking.fit_preference(*ranking.labelled_features(docs, seen, 1000))
    every = ranking.score_documents(docs, seen, model).collect()
    got = [r for r in every if r.doc_id is not None and 150 <= r.doc_id < 300]
    assert np.mean([r.predicted == bool(r.doc_id % 3) for r in got]) > 0.95
    assert len(every) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in every)
    none = labels.limit(0)
    alone = ranking.fit_preference(*ranking.labelled_features(docs, none, 1000))
    assert {r.predicted for r in ranking.score_documents(docs, none, alone).collect()} == {1}
    assert ranking.score_documents(docs.limit(0), seen, model).count() == 0


def test_preferences_know_the_order_of_words():
    # Made-up sentences, and the same words shuffled: no statistic of the text tells them apart.
    rng = random.Random(5)
    parts = [["the", "a", "one"], ["old", "red", "small"], ["dog", "ship", "tree"], ["sees", "likes", "moves"], ["every", "no", "some"], ["day", "house", "road"]]
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice(p) for _ in range(8) for p in parts]
        if i % 2:
            rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(1 - i % 2)
    rows, labels = ranking.features(pa.array(texts)), np.array(labels)
    strength = ranking.fit_preference(rows[:400], labels[:400]).strength(rows[400:])
    good, bad = strength[labels[400:] == 1], strength[labels[400:] == 0]
    assert (good[:, None] > bad[None, :]).mean() > 0.98


def test_threshold_counts_every_labelled_document(spark):
    strengths = spark.createDataFrame([(i, float(i * i)) for i in range(1000)], "doc_id long, strength double")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(1000)] * 2, "doc_id long, quality int")
    assert ranking.good_from(strengths.repartition(7), labels) == (299 ** 2 + 300 ** 2) / 2
    assert ranking.good_from(strengths, labels.filter("quality = 1")) == 0

"""Toxicity learned from labels of whole documents. All texts and words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shiftplan.llm import toxicity

INSULTS = ["zorbling", "plonkish", "grubbity"]


def made_up_documents(spark, n=600):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghi") for _ in range(rng.randrange(3, 9))) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randrange(3, 12))]
        if i % 4 == 0:
            for at in rng.sample(range(len(sentences)), 2):
                sentences[at] += " " + rng.choice(INSULTS) + rng.choice(["", "es", "EN"])
        docs.append((i, ". ".join(sentences), "clash"))
        labels.append((i, None, None if i % 19 == 0 else int(i % 4 == 0)))
    docs += [(n, None, None), (n + 1, "", None), (None, f"You {INSULTS[0]} {INSULTS[1]}! Fine day.", None), (4, docs[4][1], None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + labels[:9], "doc_id long, quality int, toxic int"))


def test_finds_toxic_documents_and_their_sentences(spark):
    docs, labels = made_up_documents(spark)
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id < 400"))
    got = toxicity.score_documents(docs, model).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    wrong = [r.doc_id for r in got if r.doc_id is not None and r.predicted != (r.doc_id < 600 and r.doc_id % 4 == 0)]
    assert len(wrong) <= 6
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and bool(r.sentences) == (r.predicted == 1)
        for s in r.sentences:
            assert any(word in texts[r.doc_id][s.start:s.end].lower() for word in INSULTS) or r.doc_id in wrong
    unnamed, = (r for r in got if r.doc_id is None)
    assert unnamed.predicted == 1 and unnamed.sentences[0].start == 0 and not unnamed.held_out


def test_noisy_or_learns_which_sentences_matter():
    """A document is toxic if one sentence has a high second feature; the third only adds noise."""
    rng = np.random.default_rng(2)
    bags = [np.column_stack([np.ones(k), rng.normal(size=(k, 3))]) for k in rng.integers(1, 6, 1500)]
    labels = np.array([b[:, 1].max() > 1 for b in bags]).astype(float)
    weights = toxicity.fit_noisy_or(bags[:1000], labels[:1000], leak=0.01)
    model = toxicity.Toxicity({}, weights, 0.01)
    scores = np.array([model.document_score(model.sentence_scores(b)) for b in bags[1000:]])
    assert ((scores >= 0.5) == labels[1000:]).mean() > 0.95
    assert weights[1] > 10 * abs(weights[2])
    assert model.document_score(np.zeros(0)) == pytest.approx(0.01)


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs, labels = made_up_documents(spark, 40)
    for some in (labels.limit(0), labels.filter("toxic = 0")):
        got = toxicity.score_documents(docs, toxicity.fit_toxicity(docs, some)).collect()
        assert len(got) == docs.count() and not any(r.predicted for r in got)
    model = toxicity.fit_toxicity(docs.limit(0), labels)
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, mid_dir):
    got = toxicity.toxicity_scores(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").filter("held_out")
    assert got.filter("toxic = predicted").count() > 0.93 * got.count()

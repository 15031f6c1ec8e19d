"""Repeated strings against a search of every window of every text."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shiftplan.llm import repeats


def plain_kept(texts, length, keep_first):
    """Bytes of each text that no repeated window covers."""
    places = defaultdict(list)
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for s in range(len(b) - length + 1):
            places[b[s:s + length]].append((i, s))
    gone = [set() for _ in data]
    for found in places.values():
        for i, s in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i].update(range(s, s + length))
    runs = [sum(j - 1 not in g for j in g) for g in gone]
    return [(bytes(c for j, c in enumerate(b) if j not in g), len(b), n) for b, g, n in zip(data, gone, runs)]


def made_up_texts(seed):
    rng = random.Random(seed)
    piece = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [piece(n) for n in (180, 199, 210, 260, 420, 900)]
    texts = [piece(rng.randrange(400))
             + "".join(rng.choice(shared) + piece(rng.randrange(60)) for _ in range(rng.randrange(4)))
             for _ in range(40)]
    return texts + [None, "", "a" * 500, "ab" * 150, texts[0], texts[3][:-1], texts[5]]


@pytest.mark.parametrize(("seed", "keep_first", "crowd"),
                         [(1, False, 5000), (2, True, 5000), (3, False, 1), (4, True, 1)])
def test_kept_bytes_equal_those_of_a_full_search(spark, monkeypatch, seed, keep_first, crowd):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_GRAM", crowd)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_spans)
           for r in repeats.without_repeats(docs, keep_first).collect()}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, repeats.LENGTH, keep_first)


def test_segments_do_not_depend_on_how_texts_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STARTS_AT_ONCE", 97)
    texts = made_up_texts(6)
    import numpy as np
    import pyarrow as pa
    for text, start, n, gram, context in repeats._segments(*repeats._flat(pa.array(texts))):
        assert (n > 0).all() and (start >= 0).all()
        assert all(s + c + repeats.LENGTH - 1 <= len((texts[t] or "").encode()) for t, s, c in zip(text, start, n))
    covered = np.concatenate([n for _, _, n, _, _ in repeats._segments(*repeats._flat(pa.array(texts)))]).sum()
    assert covered == sum(max(0, len((t or "").encode()) - repeats.LENGTH + 1) for t in texts)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:150])], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.without_repeats(docs).collect()) == [0, 0, 150]
    docs = spark.createDataFrame([(None, text), (5, "x" + text)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in repeats.without_repeats(docs).collect()} == {None: 0, 5: 1}
    assert repeats.without_repeats(docs.limit(0)).count() == 0

"""A small corpus through all stages. All texts are made up for the test."""

from __future__ import annotations

import random

from shiftplan.llm import bpe

import corpus_pipeline


def test_a_small_corpus_passes_all_stages(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    prose = lambda n=60: ". ".join(" ".join(rng.choices(words, k=10)) for _ in range(n // 10)) + "."
    question = "Which river runs through the old town of Marlow and past the two stone mills before it meets the sea?"
    notice = "This notice was printed for the readers of the town library and must stay with the book"
    docs = {i: prose() for i in range(120)}
    bad = {i: " ".join([rng.choice(words)] * 40) for i in range(200, 240)}
    copies = {300: docs[3], 301: docs[3], 302: docs[4].upper()}
    rest = {400: f"{prose()} {question} {prose()}", 401: f"{prose()}\n{notice}", 402: f"{prose()}\n{notice}", 500: None, 501: "", 502: "too short"}
    texts = docs | bad | copies | rest
    rows = [(i, t, "en", "made", len(t or ""), "x", 1) for i, t in texts.items()]
    rows += [rows[5], (None, prose(), None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, dropped string, its_id int").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 200), 0) for i in [*range(0, 120, 2), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # A row that repeats another is the same document and stays beside it.
    assert sorted(r.doc_id or -1 for r in got) == sorted([*(i or -1 for i in docs), 5, 401, 402, -1])
    tokens = spark.createDataFrame(got, "doc_id long, ids array<int>")
    texts_of = {r.doc_id: r.decoded for r in bpe.decode_ids(tokens, bpe.rank_file()).collect()}
    assert bytes(texts_of[7]).decode() == docs[7]
    assert bytes(texts_of[401]).decode() == texts[401] and bytes(texts_of[402]).decode() == texts[402].split("\n")[0]

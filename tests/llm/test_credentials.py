"""Secrets found as plain patterns find them, and judged by their owners. All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re

from shiftplan.llm import credentials

PLAIN = [re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == 0 else m[0]) >= (6, 20, 24)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_base_spans_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "apikey", "api_key", ":", "=", " ", '"', "'", "abc123",
             "deadbeef" * 3, "AKIA", "ABCDEFGH12345678", "x", "é", "ſ", "\n", "-", "0" * 30]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert [s[:3] for s in credentials.scan(text) if s[1] < 3] == plain_spans(text), text


def test_random_strings_count_unless_several_owners_have_them(spark, tmp_path):
    own, copied = "xK9fQ2mZ7pLw4RtY8vBn", "Ab1Cd2Ef3Gh4Ij5Kl6Mn7"
    texts = [f"é {own} password = hunter22", f"{copied} and {own}", copied, f"token: {copied}", None, "",
             "clean words only"]
    rows = [(i, t, f"owner{i // 2 if i < 2 else i}", 1)
            for i, t in enumerate(texts)] + [(0, texts[0], "owner0", 1), (None, copied, None, 1)]
    spark.createDataFrame(rows,
                          "doc_id long, text string, source string, findings int").write.parquet(str(tmp_path / "documents.parquet"))
    got = credentials.secret_findings(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].spans == "random:2:22,assign:23:42" and by_id[0].n_live == 2
    assert by_id[1].spans == f"random:{len(copied) + 5}:{len(copied) + 25}"
    assert by_id[2].spans == by_id[4].spans == by_id[5].spans == by_id[6].spans == ""
    assert by_id[3].spans == "assign:0:28" and by_id[3].n_examples == 1 and by_id[3].n_live == 0
    assert by_id[0].base_sha256 == hashlib.sha256(b"assign:23:42").hexdigest()
    assert by_id[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_strings_stay_findings_until_three_owners_have_them_in_different_texts(spark):
    shared, copied = "xK9fQ2mZ7pLw4RtY8vBn", "Ab1Cd2Ef3Gh4Ij5Kl6Mn7"
    rows = [(1, "a", f"first {shared}"), (2, "b", f"second {shared}")] + [(i, f"owner{i}", f"{copied} in one text") for i in range(3, 7)]
    docs = spark.createDataFrame([(i, i, owner, text) for i, owner, text in rows], "doc_id long, repository long, owner string, text string")
    got = {r.doc_id: [(f.owners, f.repositories, f.live) for f in r.findings] for r in credentials.find_secrets(docs).collect()}
    assert got == {1: [(2, 2, False)], 2: [(2, 2, False)]} | {i: [(4, 4, False)] for i in range(3, 7)}


def test_a_value_of_several_owners_is_never_live_whatever_their_names(spark):
    value = "xK9fQ2mZ7pLw4RtY8vBn"
    for names in ("abcd", "dcba"):
        rows = [(i, i, names[i], f"text {min(i, 2)} {value}") for i in range(4)]
        docs = spark.createDataFrame(rows, "doc_id long, repository long, owner string, text string")
        assert not any(r.findings for r in credentials.find_secrets(docs).collect())
        two = credentials.find_secrets(docs.filter("doc_id < 2")).collect()
        assert [[(f.owners, f.live, f.example) for f in r.findings] for r in two] == [[(2, False, False)]] * 2


def test_each_kind_is_counted_for_itself(spark, tmp_path):
    access, long_hex = "AKIA" + "ABCDEFGH12345678", "deadbeef" * 3
    texts = [f"{access} {access}", f"{long_hex}\ntoken=abc123", f"password: hunter22 {access} secret: hunter33 {long_hex}", "none"]
    spark.createDataFrame([(i, t, "owner") for i, t in enumerate(texts)],
                          "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in credentials.secret_findings(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 2, 0), 1: (1, 0, 1), 2: (2, 1, 1), 3: (0, 0, 0)}


def test_an_empty_table_has_no_findings(spark):
    assert credentials.find_secrets(spark.createDataFrame([],
                                                          "doc_id long, repository long, owner string, text string")).count() == 0

"""Near-duplicate groups against a comparison of all pairs, and the odd rows."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from shiftplan.llm import simhash
from shiftplan.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text
                    or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over pairs of at most two differing bits."""
    ids = list(prints)
    low = {i: i for i in ids}
    pairs = [(a, b) for a, b in itertools.combinations(ids, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 80]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\t".join(copy).upper())
    texts += [None, "", "  \n", texts[0], "É é É", "x"]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == want
    assert all(len(r.fingerprint) == 16 for r in got.values())
    groups = plain_groups(want)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_edges_connect_fingerprints_that_differ_in_one_or_two_bits(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
               for p in prints[:20]] + [0, 1 << 63, (1 << 64) - 1]
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    roots = {r.node % (1 << 64): r.root for r in connected_components(simhash.linked_fingerprints(df)).collect()}
    groups = plain_groups({p: p for p in prints})
    for a, b in itertools.combinations(prints, 2):
        together = groups[a] == groups[b]
        assert (a in roots and b in roots and roots[a] == roots[b]) == together


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "a b c d")]
    docs = spark.createDataFrame(rows, schema)
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).collect()] == [4] * 4
    assert [r.doc_id for r in simhash.drop_near_duplicates(docs).sort("doc_id").collect()] == [None, 4, 4]


@pytest.mark.parametrize("length", [1, 2, 7, 40])
def test_components_of_chains_and_loops(spark, length):
    edges = [(i, i + 1) for i in range(length)] + [(3, 3), (None, 2), (100, 90), (90, 100)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(length + 1)} | {90: 90, 100: 90}

"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random
import sys

import tiktoken

from shiftplan.llm import bpe

RANKS = bpe.rank_file()


def plain_encoding():
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(RANKS),
                             special_tokens={})


def test_words_split_as_the_library_splits_them_for_every_character():
    words, plain = bpe.Words(RANKS), plain_encoding()
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(chars), 4000):
        text = "".join(f"a{c}{c} 1{c} " for c in chars[start:start + 4000])
        assert words.encode(text).tolist() == plain.encode_ordinary(text)


def test_texts_encode_as_the_library_does_and_decode_to_themselves(spark):
    rng = random.Random(2)
    parts = ["the ", "don't", "  ", "\n\n", " \t", "É", "日本語", "🙂", "<|endoftext|>", "1234", "!!!", "x" * 300, " ",
             "abc"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(60)] + [None, "", "y" * 50_000]
    docs = spark.createDataFrame([(i % 50 or None, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids int")
    tokens = bpe.encode_texts(docs, RANKS)
    got = bpe.decode_ids(tokens, RANKS).collect()
    plain = plain_encoding()
    assert sorted(map(tuple, (r.ids for r in got))) == sorted(tuple(plain.encode_ordinary(t or "")) for t in texts)
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for t in texts)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
    again = bpe.decode_ids(bpe.decode_ids(tokens, RANKS), RANKS)
    assert again.columns == ["doc_id", "ids", "decoded"] and again.count() == len(texts)


def test_forgetting_words_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    text = "one two three four five six one two three"
    words = bpe.Words(RANKS)
    assert words.encode(text).tolist() == words.encode(text).tolist() == plain_encoding().encode_ordinary(text)
    assert len(words) <= 3

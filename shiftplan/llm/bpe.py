"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words, each a match of the split pattern. Every word is a run of bytes
whose neighbouring pieces are merged in the order of their ranks; the rank of a piece is its token
id. Each task keeps the ids of the distinct words it has met, so a word is merged once and
looked up from then on. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from .staging import read_table

#: Contractions, letters, digits, other signs, and white space; a space goes with the word after it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers, and the longest of them in characters. Others are merged anew.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64
ROWS_AT_ONCE = 500
IDS_AT_ONCE = 1 << 20
NO_IDS = np.array([], np.int32)


def rank_file(folder: str | None = None) -> bytes:
    """The ranks of the 50k byte-level vocabulary, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Pieces and their ranks; a line holds a piece in base 64 and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


class Words(dict):
    """Token ids by word, as the bytes of 32-bit numbers, merged when a word is first met."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merge(word), np.int32).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text or ""))), np.int32)


class Pieces:
    """The bytes of every id, one after another, with the place and length of each."""

    def __init__(self, ranks: bytes):
        pieces = [piece for piece, _ in sorted(parse_ranks(ranks).items(), key=lambda item: item[1])]
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(piece) for piece in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids; an id outside the vocabulary raises an error."""
        if len(ids) and ids.min() < 0:
            raise IndexError("a token id is negative")
        parts = []
        for some in np.array_split(ids, len(ids) // IDS_AT_ONCE + 1):
            sizes = self.sizes[some]
            shift = self.starts[some] - (np.cumsum(sizes) - sizes)
            parts.append(self.data[np.arange(sizes.sum()) + np.repeat(shift, sizes)])
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def words_of(ranks: bytes) -> Words:
    """The words that this Python worker has met, kept between its tasks."""
    return Words(ranks)


@lru_cache(maxsize=1)
def pieces_of(ranks: bytes) -> Pieces:
    """The bytes of every id, kept between the tasks of a Python worker."""
    return Pieces(ranks)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Strings that look like special tokens
    are ordinary text. Null and empty texts have no ids. Repeated rows and null ids each return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(ranks)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                ids = [words.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                      ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with the bytes of their ``ids`` in a column ``decoded``, which replaces one of that name.

    Null ids give no bytes; an id that is not in the vocabulary fails the job.
    """
    tokens = tokens.drop("decoded")
    at = tokens.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(ranks)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                decoded = [pieces.decode(ids.values.to_numpy() if ids.is_valid else NO_IDS).tobytes()
                           for ids in part.column(at)]
                yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    return tokens.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema) + ", decoded binary")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes that they decode to."""
    ranks = rank_file()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

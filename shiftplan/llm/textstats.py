"""Counts that describe a whole text: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: ASCII white space separates words.
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper_words", "n_distinct_words", "n_exclaims"]
#: Shares and averages that models read, in the order of :func:`measures`.
MEASURES = ["log_words", "chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share",
            "upper_share", "exclaims_per_word", "distinct_share"]


def repeated_phrase_words(words: list[bytes]) -> int:
    """Words that lie in a phrase of five words found at least twice, its first place included."""
    phrases = list(zip(*(words[i:] for i in range(PHRASE_WORDS))))
    if len(set(phrases)) == len(phrases):
        return 0
    found = Counter(phrases)
    total = end = 0
    for i, phrase in enumerate(phrases):
        if found[phrase] > 1:
            total += i + PHRASE_WORDS - max(i, end)
            end = i + PHRASE_WORDS
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text; a null text counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_phrase_words(words),
            len(lines), sum(map(bytes.isupper, words)), len(set(words)), text.count("!"))


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    return np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))


def measures(counts: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` for each row of counts; a text without words gets zeros."""
    n, chars, symbols, dup_lines, repeats, lines, upper, distinct, exclaims = counts.T.astype(float)
    some = np.maximum(n, 1)
    return np.stack([np.log1p(n), chars / some, symbols / some, dup_lines / np.maximum(lines, 1),
                     repeats / some, upper / some, exclaims / some, distinct / some], axis=1)


def labelled_measures(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Measures and 0/1 quality labels of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. The sample is the rows with the smallest hash of
    ``doc_id``, so that it is random with respect to the texts and the same on every run. An id that has
    several texts counts once, with the text of the least counts. Only this bounded sample comes to the driver.
    """
    chosen = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches):
        for batch in batches:
            counts = count_texts(batch.column(1))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts.tolist(), pa.list_(pa.int64()))],
                                  ["doc_id", "quality", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int"))
            .mapInArrow(run, f"doc_id {kind}, quality int, counts array<bigint>")
            .groupBy("doc_id", "quality").agg(F.min("counts").alias("counts")).orderBy("doc_id").collect())
    counts = np.array([r.counts for r in rows], np.int64).reshape(-1, len(COUNTS))
    return measures(counts), np.array([r.quality for r in rows], float)

"""Spelling variants: words that differ by one letter, and the form that each rare one probably stands for.

Every word could be compared with all others only at a cost that grows with the square of the vocabulary.
Instead, a word's neighbourhood is generated: what it becomes when one letter is deleted or replaced. Nearly all of
these strings are no words. A Bloom filter of the vocabulary, small enough to broadcast, tells them apart at once;
it lets every word through, and few others. Only what passes is shuffled, to an exact join with the vocabulary.

The filter is split by word length. A neighbourhood has just two lengths, so lengths are settled in passes, each
with filters of bounded size. A length with too many words for one filter is split further, by hash. The hash of a
string with one letter changed follows from that of the word, so neighbours are only written out if they pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .staging import staged

#: Words are maximal runs of these letters.
LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A word stands for a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 10
#: Words counted before a task hands its counts on, and letters whose changes it tries at once.
MAX_COUNTED = 300_000
BLOCK_LETTERS = 400_000
#: Bytes of all filters of one pass. A word takes half a block of 64 bits, in which it sets up to five.
MAX_FILTER_BYTES = 1 << 25
WORDS_PER_BLOCK = 2
STEP = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs in all texts. Only A-Z are lower-cased; a null text has no words."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches):
        found = Counter()

        def taken():
            batch = pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(found) > MAX_COUNTED:
                    yield taken()
        yield taken()

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values(letters: np.ndarray) -> np.ndarray:
    return _mixed((letters.astype(np.uint64) + np.uint64(1)) * STEP)


def _place_values(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, STEP))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of the words of each length, a bounded number at a time."""
    words = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in words], int)
    for length in np.unique(lengths):
        rows, many = np.flatnonzero(lengths == length), max(BLOCK_LETTERS // length, 1)
        for at in range(0, len(rows), many):
            some = rows[at:at + many]
            yield some, np.frombuffer("".join(words[some]).encode("utf-32-le"), np.uint32).reshape(-1, length)


@dataclass(frozen=True)
class Shard:
    """One filter: words of one length whose hash falls in one part of several, in so many blocks of 64 bits."""

    length: int
    part: int
    parts: int
    blocks: int

    def placed(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether strings of this length belong here, the block of each, and the bits that it sets in it."""
        hashes = _mixed(hashes)
        here = hashes % np.uint64(self.parts) == self.part if self.parts > 1 else np.ones(hashes.shape, bool)
        block = ((hashes >> np.uint64(32)) * np.uint64(self.blocks)) >> np.uint64(32)
        bits = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18, 24):
            bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return here, block, bits


def filter_passes(vocabulary: DataFrame, max_bytes: int) -> list[list[Shard]]:
    """Filters for all lengths, grouped so that those of a group take at most ``max_bytes``."""
    passes, used = [], max_bytes
    counts = vocabulary.groupBy(F.char_length("word").alias("length")).count().orderBy("length").collect()
    for length, count in counts:
        parts = -(-count * 8 // WORDS_PER_BLOCK // max_bytes)
        blocks = count // parts // WORDS_PER_BLOCK + 1
        for part in range(parts):
            if used + 8 * blocks > max_bytes:
                passes.append([])
                used = 0
            passes[-1].append(Shard(length, part, parts, blocks))
            used += 8 * blocks
    return passes


def build_filters(vocabulary: DataFrame, shards: list[Shard]) -> list[np.ndarray]:
    """The filter of each shard. Tasks set bits, and Spark combines those of the same block."""
    def run(batches):
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                hashes = _letter_values(letters) @ _place_values(letters.shape[1])
                for at, shard in enumerate(shards):
                    if shard.length == letters.shape[1]:
                        here, block, bits = shard.placed(hashes)
                        yield pa.record_batch([np.full(here.sum(), at), block[here].astype(np.int64), bits[here].view(np.int64)],
                                              ["shard", "block", "bits"])

    lengths = sorted({s.length for s in shards})
    found = (vocabulary.select("word").filter(F.char_length("word").between(lengths[0], lengths[-1]))
             .mapInArrow(run, "shard long, block long, bits long").groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    shard, block, bits = (found.column(c).to_numpy() for c in ("shard", "block", "bits"))
    filters = [np.zeros(s.blocks, np.uint64) for s in shards]
    for at, its in enumerate(filters):
        its[block[shard == at]] = bits[shard == at].view(np.uint64)
    return filters


def _passing(letters: np.ndarray, alphabet: np.ndarray, shards: list[tuple[Shard, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of the changed words that a filter lets through.

    A letter is deleted only where no equal one stands before it, and replaced only by later letters of the
    alphabet. So each pair of near words is found once, from one side.
    """
    length = letters.shape[1]
    values, places = _letter_values(letters), _place_values(length)
    terms = values * places

    def through(hashes, tried):
        for shard, its in shards:
            if shard.length == wanted:
                here, block, bits = shard.placed(hashes[tried])
                hit = np.flatnonzero(here & (its[block] & bits == bits))
                yield tuple(x[hit] for x in np.nonzero(tried))

    wanted = length - 1
    if any(shard.length == wanted for shard, _ in shards):
        moved = np.cumsum((values[:, 1:] * places[:-1])[:, ::-1], axis=1)[:, ::-1]
        none = np.zeros((len(letters), 1), np.uint64)
        hashes = np.concatenate([none, np.cumsum(terms, axis=1)[:, :-1]], axis=1) + np.concatenate([moved, none], axis=1)
        tried = np.concatenate([np.ones((len(letters), 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1)
        for row, at in through(hashes, tried):
            kept = np.arange(length)[None, :] != at[:, None]
            yield row, letters[row][kept].reshape(-1, wanted)
    wanted = length
    if any(shard.length == wanted for shard, _ in shards):
        others = terms.sum(axis=1)[:, None] - terms
        for letter, value in zip(alphabet, _letter_values(alphabet)):
            for row, at in through(others + value * places, letters < letter):
                changed = letters[row]
                changed[np.arange(len(row)), at] = letter
                yield row, changed


def near_candidates(vocabulary: DataFrame, alphabet: np.ndarray, shards: list[Shard]) -> DataFrame:
    """``word, n, near``: changed words that pass the filters of ``shards``; a few of them are no words."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary, shards))
    lengths = sorted({s.length for s in shards} | {s.length + 1 for s in shards})

    def run(batches):
        for batch in batches:
            for rows, letters in _by_length(batch.column(0)):
                for row, near in _passing(letters, alphabet, list(zip(shards, filters.value))):
                    if len(row):
                        at = pa.array(rows[row])
                        text = np.ascontiguousarray(near).view(f"<U{near.shape[1]}").ravel()
                        yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(text, pa.string())],
                                              ["word", "n", "near"])

    return (vocabulary.select("word", "n").filter(F.char_length("word").between(lengths[0], lengths[-1]))
            .mapInArrow(run, "word string, n long, near string"))


def near_words(vocabulary: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``word, n, near, near_n``: each pair of words one inserted, deleted or replaced letter apart, once."""
    def run(batches):
        for batch in batches:
            letters = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), np.uint32)
            yield pa.record_batch([np.unique(letters).astype(np.int64)], ["letter"])

    letters = vocabulary.select("word").mapInArrow(run, "letter long").distinct().orderBy("letter").collect()
    alphabet = np.array([r.letter for r in letters], np.uint32)
    pairs = None
    for shards in filter_passes(vocabulary, max_filter_bytes):
        found = near_candidates(vocabulary, alphabet, shards)
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form reached from each word. Each round doubles the steps taken.

    A form is many times as frequent as its word, so there are no circles, and few steps.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(vocabulary: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Each word with the near word that it probably stands for.

    ``vocabulary`` has ``word`` and its count ``n``, each word once; other columns are ignored, as are rows with a
    null and empty words. Returns ``word, form, root, n, n_near, form_n``. ``n_near`` counts the words one letter
    away. ``form`` is the most frequent of them, at a tie the first in code-point order, if it is at least
    ``TIMES_AS_FREQUENT`` as frequent as the word, else null. ``root`` is the last form reached from form to
    form, or the word itself. No words give no rows.
    """
    vocabulary = staged(vocabulary.select("word", F.col("n").cast("bigint").alias("n")).filter("word <> '' AND n IS NOT NULL"), "vocabulary")
    pairs = staged(near_words(vocabulary, max_filter_bytes), "near-words")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    words = staged(vocabulary.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    return (words.join(_roots(words.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """:func:`spelling_variants` of all words of seven letters or more that occur at least twice in ``docs``.

    Reads ``text`` only. Null and empty texts have no words; repeated rows count each time.
    """
    return spelling_variants(count_words(docs))

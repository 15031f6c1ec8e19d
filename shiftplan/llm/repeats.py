"""Removal of long byte strings that occur more than once in a corpus.

Of two texts that share a string of ``LENGTH`` bytes, the places where it starts are neighbours in the order of
all suffixes. The array of longest previous factors says for each place how much of its suffix has occurred
earlier; the nearest earlier and later places in suffix order give it. Only factors of at least ``LENGTH`` bytes
matter here, so suffixes are compared by their first ``LENGTH`` bytes.

Sorting every suffix of a corpus would take many times its size. So each window of ``LENGTH`` bytes gets an
anchor, the place of its least gram hash, which depends on the window's bytes alone: equal windows have equal
anchors at equal distances. Neighbouring windows with one anchor are a segment, and only segments whose anchor gram
occurs again can hold a repeat. If all segments of a gram are alike, they repeat as a whole. Otherwise the suffixes
that start in them are put in order, gram by gram. A gram with more different segments than a task should
hold has its suffixes counted by a grouped count instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import broadcast_if_small
from .staging import read_table, row_key, staged

LENGTH = 200
GRAM = 32
STARTS_AT_ONCE = 1 << 20
#: Different segments of one gram that a task puts in order, and segments that it takes at once.
SEGMENTS_PER_GRAM = 5_000
SEGMENTS_AT_ONCE = 10_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEPS = [np.uint64(m) for m in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                                 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)]
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, built up from runs of 1, 2, 4 ... bytes."""
    runs, size = _BYTES[data], 1
    whole, done = None, 0
    for step in _STEPS:
        if length & size:
            rest = runs[done:]
            whole = rest if whole is None else whole[:len(rest)] * _MIX + rest[:len(whole)]
            done += size
        if done == length:
            break
        runs, size = runs[:-size] * step + runs[size:], 2 * size
    whole = (whole ^ whole >> np.uint64(29)) * _MIX
    return whole ^ whole >> np.uint64(32)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:])


def _segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first start, number of starts, gram and context hash of the segments of texts that lie in ``data``."""
    view = memoryview(data)
    for t in range(0, len(data) - LENGTH + 1, STARTS_AT_ONCE):
        size = min(STARTS_AT_ONCE, len(data) - LENGTH + 1 - t)
        grams = run_hashes(data[t:t + size + LENGTH - 1], GRAM)
        by_hash = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_least(by_hash, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first, last = (np.clip(o - t, 0, size) for o in (offsets[:-1], offsets[1:] - LENGTH + 1))
        some = last > first
        edges = np.zeros(size + 1, np.int8)
        edges[first[some]] += 1
        edges[last[some]] -= 1
        inside = np.cumsum(edges[:size], dtype=np.int8).astype(bool)
        begins = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (edges[1:size] != 0)))
        counts = np.diff(np.append(begins, size))
        begins, counts = begins[inside[begins]], counts[inside[begins]]
        contexts = [xxhash.xxh3_64_intdigest(view[b:b + n])
                    for b, n in zip((begins + t).tolist(), (counts + LENGTH - 1).tolist())]
        text = np.searchsorted(offsets, begins + t, "right") - 1
        yield text, begins + t - offsets[text], counts, grams[anchors[begins]].view(np.int64), np.array(contexts, np.uint64).view(np.int64)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text starts and ends."""
    texts = column.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def segments(texts: DataFrame) -> DataFrame:
    """``doc_id, key, start, n, gram, context`` of every segment of ``texts``."""
    names = ["doc_id", "key", "start", "n", "gram", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for text, *found in _segments(*_flat(batch.column(2))):
                    yield pa.record_batch([*(batch.column(i).take(pa.array(text)) for i in (0, 1)), *found], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, key bigint, start bigint, n bigint, gram bigint, context bigint")


def _with_bytes(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` segments with their bytes in ``string``."""
    fields = [f for f in asked.columns if f not in ("doc_id", "key")]
    by_text = asked.groupBy("doc_id", "key").agg(F.collect_list(F.struct(*fields)).alias("asked")).withColumnsRenamed({"doc_id": "its_id", "key": "its_key"})
    once = texts.join(by_text, _same_text()).select("doc_id", "key", F.encode("text", "UTF-8").alias("bytes"),
                                                    F.explode("asked").alias("s"))
    return once.select("doc_id", "key", "s.*", F.substring("bytes", F.col("s.start").cast("int") + 1, F.col("s.n").cast("int") + LENGTH - 1).alias("string"))


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key"))


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, start in its text, and hash of the first ``LENGTH`` bytes of each suffix that starts in a segment."""
    data, offsets = _flat(batch.column("string"))
    counts = batch.column("n").to_numpy()
    segment = np.repeat(np.arange(len(batch)), counts)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = run_hashes(data, LENGTH)[offsets[:-1][segment] + within] + batch.column("gram").to_numpy().view(np.uint64)[segment] * _MIX
    return segment, batch.column("start").to_numpy()[segment] + within, hashes


def _stretches(batch: pa.RecordBatch, segment: np.ndarray, start: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """Bytes covered by repeated strings, one row for each run of repeated starts."""
    segment, start = segment[repeated], start[repeated]
    new = np.append(True, (segment[1:] != segment[:-1]) | (start[1:] != start[:-1] + 1))[:len(start)]
    at = np.flatnonzero(new)
    ends = start[np.append(at[1:], len(start)) - 1] + LENGTH if len(at) else start
    return pa.record_batch([*(batch.column(c).take(pa.array(segment[at])) for c in ("doc_id", "key")), start[at],
                            ends], ["doc_id", "key", "start", "end"])


def _order_suffixes(batch: pa.RecordBatch, keep_first: bool) -> pa.RecordBatch:
    """Stretches that have an earlier match or, unless the first is kept, a later one."""
    segment, start, hashes = _suffixes(batch)
    place, key = (batch.column(c).to_numpy()[segment] for c in ("place", "key"))
    order = np.lexsort((start, key, place, hashes))
    alike = hashes[order][1:] == hashes[order][:-1]
    earlier, later = np.append(False, alike)[:len(order)], np.append(alike, False)[:len(order)]
    repeated = np.empty(len(order), bool)
    repeated[order] = earlier if keep_first else earlier | later
    return _stretches(batch, segment, start, repeated)


def _ordered(held: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated stretches of segments, put in order gram by gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SEGMENTS_AT_ONCE:
                rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                grams = rows.column("gram").to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield _order_suffixes(rows.slice(0, whole), keep_first)
                waiting = [rows.slice(whole)]
        if sum(map(len, waiting)):
            yield _order_suffixes(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], keep_first)

    kind = held.schema["doc_id"].dataType.simpleString()
    return held.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, f"doc_id {kind}, key bigint, start bigint, end bigint")


def _counted(held: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated stretches of segments whose gram has too many for one task: equal suffixes are counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, SEGMENTS_AT_ONCE) for i in range(0, len(batch), SEGMENTS_AT_ONCE)):
                segment, start, hashes = _suffixes(part)
                yield pa.record_batch([*(part.column(c).take(pa.array(segment)) for c in ("doc_id", "key", "place")),
                                       start, hashes.view(np.int64)],
                                      ["doc_id", "key", "place", "start", "hash"])

    kind = held.schema["doc_id"].dataType.simpleString()
    suffixes = held.mapInArrow(run, f"doc_id {kind}, key bigint, place bigint, start bigint, hash bigint")
    shared = suffixes.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("place", "key", "start")).alias("first")).filter("n > 1")
    found = suffixes.join(shared, "hash")
    if keep_first:
        found = found.filter(F.struct("place", "key", "start") != F.col("first"))
    return found.select("doc_id", "key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_stretches(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``doc_id, key, start, end`` of byte ranges that repeated strings cover; ranges may overlap.

    With ``keep_first`` the first place of each string is left out: the one in the document with the
    smallest numeric ``doc_id``, and there the earliest.
    """
    texts = docs.select("doc_id", row_key().alias("key"), "text")
    number = F.coalesce(F.expr("try_cast(doc_id AS bigint)"), F.lit((1 << 63) - 1))
    every = segments(texts).withColumn("place", number)
    spot = F.struct("place", "key", "start")
    first = [F.min(spot).alias("first")] if keep_first else []
    grams = every.groupBy("gram").agg(F.count("*").alias("times"), F.min("context").alias("low"),
                                      F.max("context").alias("high"), *first)
    again = grams.filter("times > 1").select("gram", (F.col("low") == F.col("high")).alias("alike"),
                                             *(["first"] if keep_first else []))
    again = staged(again, "grams-found-again")  # read back, so that the join can split a gram that very many segments have
    found = staged(every.join(again, "gram"), "repeated-grams")
    mixed = found.filter("NOT alike").drop("first")
    kinds = staged(mixed.groupBy("gram", "context").agg(F.count("*").alias("times"), F.min(F.struct("place", "key", "start", "n", "doc_id")).alias("one")), "segment-kinds")
    copied = kinds.filter("times > 1").select("gram", "context",
                                              F.struct("one.place", "one.key", "one.start").alias("first"))
    # A small table goes to the segments, so that those of one very frequent context stay spread over tasks.
    whole = found.filter("alike").unionByName(mixed.join(broadcast_if_small(copied), ["gram", "context"]), allowMissingColumns=True)
    if keep_first:
        whole = whole.filter(spot != F.col("first"))
    crowds = kinds.groupBy("gram").agg((F.count("*") > SEGMENTS_PER_GRAM).alias("crowd"))
    held = staged(_with_bytes(texts, kinds.select("gram", "one.*").join(crowds, "gram")), "segment-bytes")
    return (whole.select("doc_id", "key", "start", (F.col("start") + F.col("n") + (LENGTH - 1)).alias("end"))
            .union(_ordered(held.filter("NOT crowd"), keep_first)).union(_counted(held.filter("crowd"), keep_first)))


def _cut(data: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``data`` without the ranges, and the number of separate stretches removed."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    new = np.append(True, ranges[1:, 0] > reach[:-1])
    starts, ends = ranges[new, 0].tolist(), reach[np.append(new[1:], True)].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])), len(starts)


def without_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """The bytes of every text that no repeated string covers.

    A string of ``LENGTH`` bytes is repeated if it starts at another place too, in the same text or any
    other. Overlapping places count, and the texts are judged as they were given. With ``keep_first`` its
    first place stays. Strings do not cross texts, and texts are taken as UTF-8.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``kept``, ``n_bytes`` of the
    text, and ``n_spans``, the number of stretches removed. Null and empty texts keep nothing and lose nothing.
    Repeated rows each return; as copies of each other they repeat all their strings. No rows give no rows.
    """
    removed = (repeated_stretches(docs, keep_first).groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "end")).alias("removed"))
               .withColumnsRenamed({"doc_id": "its_id", "key": "its_key"}))
    texts = docs.select("doc_id", row_key().alias("key"), "text").join(removed, _same_text(), "left").select("doc_id", "text", "removed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            data, at = _flat(batch.column(1))
            ranges = batch.column(2)
            bounds = np.stack([ranges.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
            of = np.append(0, np.cumsum(ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            texts = (data[a:b].tobytes() for a, b in zip(at[:-1], at[1:]))
            cut = [_cut(text, bounds[a:b]) if b > a else (text, 0) for text, a, b in zip(texts, of[:-1], of[1:])]
            yield pa.record_batch([batch.column(0), pa.array([c[0] for c in cut], pa.binary()), np.diff(at),
                                   pa.array([c[1] for c in cut], pa.int64())],
                                  ["doc_id", "kept", "n_bytes", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, kept binary, n_bytes bigint, n_spans bigint")


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose if every place of a repeated string goes, with a digest of the rest."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))

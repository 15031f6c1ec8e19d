"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds one bit per position: set if it is set in over half of the hashes of
the document's word shingles. Documents whose fingerprints differ in at most two bits are
linked, and linked documents form groups.

Pairs are found through a table of distances to reference fingerprints, never by comparing
all with all. The references are zero and 22 masks of three bits (the last has one). Changing
one bit of a fingerprint changes its distances to them by one, so two fingerprints within two
bits have distance rows that meet one step away from each. A fingerprint that meets no other in
this way has no partner and is discarded. For the survivors the exact test follows in the same
manner: two fingerprints are within two bits if and only if a 64-bit value exists that is at most
one bit from both. Each fingerprint has 65 such values and a value has at most 65 fingerprints,
so the work grows with the number of distinct fingerprints, however large a group of
similar ones is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import broadcast_if_small
from .components import connected_components
from .staging import read_table, staged

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Bits that a reference covers, and bits that hold how many of them are set.
REFERENCE_BITS = 3
FIELD_BITS = 2
REFERENCES = [(0b111 << at) % (1 << 64) for at in range(0, 64, REFERENCE_BITS)]
HASHES_AT_ONCE = 1 << 16
#: Fingerprints whose rows and neighbours, some fifty each, one task lists.
PRINTS_A_TASK = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size,
                                                            8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def distance_row(fp: Column) -> Column:
    """A fingerprint's distances to all references, packed into one number.

    The distances to zero and to a mask give the number of set bits under the mask, which is
    what the number holds for each mask.
    """
    to_zero = F.bit_count(fp)
    ones = [(to_zero - F.bit_count(fp.bitwiseXOR(F.lit(_signed(r)))) + r.bit_count()) / 2 for r in REFERENCES]
    return sum((n.cast("long") * (1 << FIELD_BITS * j) for j, n in enumerate(ones)), F.lit(0))


def meeting_rows(own: Column) -> Column:
    """A packed distance row and all rows that one changed bit can lead to."""
    near = [own]
    for j, r in enumerate(REFERENCES):
        ones, step = F.shiftright(own, FIELD_BITS * j).bitwiseAND(F.lit((1 << FIELD_BITS) - 1)), 1 << FIELD_BITS * j
        near += [F.when(ones < r.bit_count(), own + step), F.when(ones > 0, own - step)]
    return F.array(*near)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within two bits of each other.

    ``prints`` has one column of distinct fingerprints. Not every close pair gets an edge
    of its own, but all of them are connected.
    """
    rows = staged(prints.select("fp", distance_row(F.col("fp")).alias("own")), "reference-distances")
    # The table is small but each of its rows becomes many, so it is dealt to more tasks than its size asks for.
    tasks = rows.count() // PRINTS_A_TASK + 1
    near = rows.repartition(tasks, "fp").select("fp", F.explode(meeting_rows(F.col("own"))).alias("row")).filter("row IS NOT NULL")
    shared = near.groupBy("row").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).filter("low < high")
    survivors = near.join(shared.select("row"), "row", "left_semi").select("fp").distinct().repartition(tasks, "fp")
    points = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    meets = survivors.select("fp", F.explode(points).alias("point")).groupBy("point").agg(F.collect_list("fp").alias("fps"))
    edges = meets.filter(F.size("fps") > 1).select(F.explode("fps").alias("a"), F.array_min("fps").alias("b"))
    return edges.filter("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and group.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id``
    that the row reaches through links. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows each return. A null ``doc_id`` is grouped by its text
    and never names a group that has another id. No rows give no rows.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    known = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(known.select("fp"))).withColumnRenamed("node", "fp")
    members = known.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = members.join(groups, "root").select("fp", "component_id")
    return prints.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller ``doc_id``.

    The columns stay as they are. Rows without a ``doc_id`` stay. Copies of the kept row that
    repeat its ``doc_id`` are the same document and stay too.
    """
    groups = staged(near_duplicate_groups(docs), "near-duplicates")
    later = groups.filter("doc_id > component_id").select("doc_id").distinct()
    kept = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(broadcast_if_small(later.join(kept, "doc_id",
                                                   "left_anti")), "doc_id", "left_anti").select(*docs.columns)

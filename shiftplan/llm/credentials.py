"""Credentials in texts, told apart from examples by who else has them.

Each text is scanned for assignments to names such as ``password``, for cloud access keys and for long
hexadecimal strings. It is also scanned for other strings that look random. Hashes of all values found are
aggregated over the corpus by distinct repositories, owners and texts. A value that belongs to one owner looks
live. One that several owners have in several different texts is a widely copied example; copies of one document
do not make an example of what it holds. Random-looking strings count as findings unless they are examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from .staging import read_table, staged

#: Kinds in their order at the same place. The last one is a finding unless it is an example.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
MIN_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
RANDOM_NEEDS = [re.compile(part) for part in ("[a-z]", "[A-Z]", "[0-9]")]
#: A value that so many owners have, in as many different texts, is an example that people copy.
EXAMPLE_OWNERS = 3

Span = tuple[int, int, int, int]


def scan(text: str | None) -> list[Span]:
    """Start, kind, end and hash of the value of each candidate, in order; places count code points."""
    text = text or ""
    found = []
    lower = text.lower() if ":" in text or "=" in text else ""
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    for m in RANDOM.finditer(text):
        found += [(m.start() + h.start(), 2, m.start() + h.end(), h[0]) for h in HEX.finditer(m[0])]
    found.sort()
    starts, ends = [f[0] for f in found], [0, *accumulate((f[2] for f in found), max)]
    for m in RANDOM.finditer(text):
        if all(need.search(m[0]) for need in RANDOM_NEEDS) and ends[bisect_left(starts, m.end())] <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted((start, kind, end, xxhash.xxh3_64_intdigest(value.encode("utf-8", "replace")) - (1 << 63))
                  for start, kind, end, value in found)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, repository, owner, digest, spans`` for every row of ``docs``; ``digest`` is a hash of the text."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end", "value"), s)) for s in scan(t.as_py())]
                     for t in batch.column(4)]
            yield pa.record_batch([*batch.columns[:4], pa.array(found, pa.list_(span))],
                                  ["doc_id", "repository", "owner", "digest", "spans"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "repository", "owner"))
    return docs.select("doc_id", "repository", "owner", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        run, kinds + ", digest bigint, spans array<struct<start: bigint, kind: int, end: bigint, value: bigint>>")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Findings of every row of ``docs``.

    Reads ``doc_id``, ``repository``, ``owner`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``findings``, an array in order of place of ``start``, ``kind`` (an index of ``KINDS``), ``end``, ``owners`` and
    ``repositories`` that have the value, ``live`` (one owner only) and ``example``. Null and empty texts have none.
    Rows without an owner or a repository count as one unnamed owner or repository. Repeated rows each return.
    """
    rows = staged(candidates(docs).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.select("row", "repository", "owner", "digest", F.explode("spans").alias("span"))

    def holders(column: str, name: str) -> DataFrame:
        return spans.select(F.col("span.value").alias("value"), column).distinct().groupBy("value").agg(F.count("*").alias(name))

    known = holders("owner", "owners").join(holders("repository", "repositories"), "value").join(holders("digest", "texts"), "value")
    # Read back, so that the join can split a value that very many texts have.
    judged = spans.select("row", "span.*").join(staged(known, "secret-holders"), "value").withColumn("live", F.col("owners") == 1)
    judged = judged.withColumn("example", F.least("owners", "texts") >= EXAMPLE_OWNERS)
    findings = (judged.filter((F.col("kind") < KINDS.index("random")) | ~F.col("example")).groupBy("row")
                .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live", "example"))).alias("findings")))
    none = F.array().cast(findings.schema["findings"].dataType)
    return rows.select("row", "doc_id").join(findings, "row", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of all documents in brief; a document is a repository and its source the owner.

    ``spans`` lists all findings as kind:start:end, and ``base_sha256`` is the digest of those that do not
    depend on other documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("doc_id").alias("repository"),
                                                           F.col("source").alias("owner"), "text")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("findings", test)).cast("bigint")

    def of_kind(kind):
        # The test takes one parameter only: a second one would receive the place in the array.
        return count(lambda s: s["kind"] == kind)

    return find_secrets(docs).select(
        "doc_id", *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(listed(F.filter("findings", lambda s: s["kind"] < KINDS.index("random"))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"), count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: s["example"]).alias("n_examples"))

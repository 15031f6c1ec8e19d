"""Tables that micro-batches add to and never rewrite.

Streaming jobs keep their running state in such tables. A micro-batch writes its rows to a folder of
its own, and readers merge all finished folders: an edit replaces older edits of its key, or a group's
new rows replace its older ones. A folder counts once its write has finished, so a stop at any moment
loses nothing, and a micro-batch that runs again writes the same folder again. Now and then
the merged rows are written as one folder, from which later reads start. A large one is stored in parts by
the hash of a key, so that a micro-batch reads the few parts that hold its keys, and not the whole state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..sources.tables import committed, numbered, write_table

#: Batch number of the rows that a table starts with.
START = -1
#: Micro-batches between two merged folders.
MERGE_EVERY = 32
#: Rows that share a part of a merged folder, as long as it has no more than so many parts.
ROWS_A_PART = 500_000
MOST_PARTS = 4096


def newest_edit(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rows by keeping the one with the highest ``seq`` per key; a row without ``seq`` is the oldest."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        age = F.struct(F.col("seq").isNotNull(), "seq")
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), age).alias("_row")).select(*keys, "_row.*")
    return merge


def newest_group(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rows by keeping, per key, all rows of the last batch that wrote any."""
    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max("batch").alias("_last"))
        return rows.join(last, keys).filter(F.col("batch") == F.col("_last")).select(*rows.columns)
    return merge


def part_of(key: str, parts: int) -> Column:
    """The part, of so many, that holds the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class BatchTable:
    """A table at ``path`` with ``schema``, merged from its batches by ``merge``.

    With a ``key`` column, the rows of some keys can be read without reading all. ``merge`` must not
    need rows of other keys then.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                 key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField("batch", LongType(), True)])
        self.merge = merge
        self.key = key

    def started(self) -> bool:
        return START in committed(self.spark, self.path, "batch")

    def start(self, rows: DataFrame) -> None:
        """Write the first rows, unless an earlier run has finished that."""
        if not self.started():
            self._write(rows, START)
            if self._parts_needed(START) > 1:
                self._write_merged(START)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's rows and return them read back."""
        self._write(rows, batch_id)
        # A batch that runs again has the same rows, so a merged folder that it has finished stays.
        if (batch_id + 1) % MERGE_EVERY == 0 and batch_id not in committed(self.spark, self.path, "merged"):
            self._write_merged(batch_id)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}").select(*self.columns)

    def read(self, upto: int | None = None, named: DataFrame | None = None) -> DataFrame:
        """The merged rows, or those after batch ``upto``; only those of the keys in ``named``, if given."""
        return self._rows(upto, named).select(*self.columns)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        write_table(rows.select(*self.columns, F.lit(batch_id).cast("bigint").alias("batch")),
                    f"{self.path}/batch={batch_id}")

    def _parts_needed(self, upto: int) -> int:
        """Parts for the rows up to a batch, as the files count them before merging."""
        if not self.key:
            return 1
        return min(MOST_PARTS, sum(rows.count() for rows in self._stored(upto)) // ROWS_A_PART + 1)

    def _write_merged(self, batch_id: int) -> None:
        rows, path, parts = self._rows(batch_id), f"{self.path}/merged={batch_id}", self._parts_needed(batch_id)
        if parts == 1:
            write_table(rows, path)
        else:
            rows = rows.withColumns({"parts": F.lit(parts), "part": part_of(self.key, parts)}).repartition("part")
            rows.write.mode("overwrite").partitionBy("parts", "part").parquet(path)

    def _rows(self, upto: int | None, named: DataFrame | None = None) -> DataFrame:
        rows = reduce(DataFrame.unionByName, self._stored(upto, named))
        return self.merge(rows if named is None else rows.join(named, self.key, "left_semi"))

    def _stored(self, upto: int | None, named: DataFrame | None = None) -> list[DataFrame]:
        """The last merged folder, if any, and the batches after it."""
        past = lambda name: [n for n in committed(self.spark, self.path, name) if upto is None or n <= upto]
        merged = past("merged")[-1:]
        later = [f"{self.path}/batch={n}" for n in past("batch") if not merged or n > merged[0]]
        found = [self._merged(f"{self.path}/merged={n}", named) for n in merged]
        return found + [self.spark.read.schema(self.schema).parquet(*later)] if later or not found else found

    def _merged(self, path: str, named: DataFrame | None) -> DataFrame:
        parts = numbered(self.spark, path, "parts")
        if not parts:
            return self.spark.read.schema(self.schema).parquet(path)
        places = [StructField(c, IntegerType(), True) for c in ("parts", "part")]
        rows = self.spark.read.schema(StructType([*self.schema.fields, *places])).parquet(path)
        if named is not None:
            wanted = named.select(part_of(self.key, parts[0]).alias("part")).distinct().collect()
            rows = rows.filter(F.col("part").isin([r.part for r in wanted]))
        return rows.drop("parts", "part")


def lookup_table(rows: DataFrame, path: str, key: str) -> BatchTable:
    """``rows``, stored once at ``path`` so that those of some keys can be read without reading all."""
    table = BatchTable(rows.sparkSession, path, rows.schema, lambda stored: stored, key)
    table.start(rows)
    return table

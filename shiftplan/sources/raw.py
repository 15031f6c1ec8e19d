"""Read raw roster tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession, functions as F

from .schemas import RAW_TABLES

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` and fail if its schema differs.

    The stored schema comes from the Parquet footers; a column that is
    missing, extra or of another type raises :class:`SchemaMismatch` before any
    data is read. The returned DataFrame carries the declared schema, so
    filters and column selections still reach the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    _check(name, df)
    return df


def _check(name: str, df: DataFrame, place: str = "") -> None:
    stored, wanted = ([(f.name, f.dataType.simpleString()) for f in schema.fields]
                      for schema in (df.schema, RAW_TABLES[name]))
    if stored != wanted:
        raise SchemaMismatch(f"{name}: stored columns {stored}{place} differ from {wanted}")


def _footer(file: str) -> str:
    """The schema in a file's footer as text; the file's own name if its store is open to Spark only."""
    try:
        system, path = FileSystem.from_uri(file)
        with system.open_input_file(path) as stored:
            return str(ParquetFile(stored).schema).partition("\n")[2]  # the first line names the object
    except (OSError, ValueError, ImportError, pa.ArrowException):
        return file


def one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One of ``files`` for each different schema among them. Executors read the footers."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([_footer(f.as_py()) for f in batch.column(0)], pa.string())], ["file", "stored"])

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    found = listed.mapInArrow(run, "file string, stored string").groupBy("stored").agg(F.min("file").alias("file"))
    return [row.file for row in found.collect()]


def check_every_file(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail if any file of raw table ``name`` has other columns or types than declared.

    Reading a table looks at one file's footer only, and a column that another file lacks
    would read as null. Here executors look at all footers; no rows are read. Files with equal
    schemas are alike, so Spark's own reader then judges one file of each schema.
    """
    files = spark.read.parquet(table_path(data_dir, name)).inputFiles()
    if len(files) > 1:
        files = one_file_per_schema(spark, files)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(lambda file: _check(name, spark.read.parquet(file), f" in {file}"), files):
            pass

"""Reading corpus tables and writing the intermediate results that later steps read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so costly steps run once and the loss of an
    executor repeats only unfinished work. The files stay until the shared folder is
    emptied, as checkpoints do.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A hash of a document's id and text, to tell rows apart that repeat an id or have none."""
    return F.xxhash64("doc_id", "text")

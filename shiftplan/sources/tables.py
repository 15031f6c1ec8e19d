"""Writing and reading the job outputs (curated tables, quarantines, reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

CURATED = "status=curated"
QUARANTINE = "status=quarantine"


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Spark's commit protocol makes the write all-or-nothing per job, and a
    rerun replaces the whole folder, so a restarted job leaves no duplicates.
    """
    df.write.mode("overwrite").parquet(path)


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps do not work it out again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_checked(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Write a validation report in one pass: kept rows to ``folder/status=curated``, rejected
    rows with their reason to ``folder/status=quarantine``; return both read back.

    The report is computed once and split by the writer (a partitioned
    write), so the raw table is scanned a single time. Each of the two
    folders is a plain Parquet table of its own. A rerun replaces both.
    """
    status = F.when(F.col("reason").isNull(), F.lit("curated")).otherwise(F.lit("quarantine"))
    report.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(folder)
    schema = report.schema
    parts = []
    for sub in (CURATED, QUARANTINE):
        parts.append(spark.read.schema(schema).parquet(f"{folder}/{sub}") if _exists(spark, f"{folder}/{sub}")
                     else spark.createDataFrame([], schema))
    return parts[0].unionByName(parts[1]).select(*report.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers N of the folders ``folder/name=N``, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}="))


def committed(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers N of the finished tables ``folder/name=N``, in order.

    A table is finished once its write has left a ``_SUCCESS`` marker. What an interrupted write
    leaves behind does not count.
    """
    return [n for n in numbered(spark, folder, name) if _exists(spark, f"{folder}/{name}={n}/_SUCCESS")]


def write_once(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """The table at ``path``, written from ``df`` unless an earlier run has finished it.

    With a column ``by``, each of its values gets a folder, so that readers that filter on it skip the others.
    """
    spark = df.sparkSession
    if not _exists(spark, f"{path}/_SUCCESS"):
        if by:
            df.hint("rebalance", F.col(by)).write.mode("overwrite").partitionBy(by).parquet(path)
        else:
            write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def curated(folder: str) -> str:
    return f"{folder}/{CURATED}"


def quarantined(folder: str) -> str:
    return f"{folder}/{QUARANTINE}"

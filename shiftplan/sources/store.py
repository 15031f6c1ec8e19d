"""The period store: shifts and bookings kept as Parquet partitions, one per two-week period.

Layout under a store folder::

    <store>/shifts/period_id=N/part-*.parquet        shift_id, ward_code, role, start_ts, end_ts, required_staff
    <store>/assignments/period_id=N/part-*.parquet   shift_id, worker_id, assigned_at

A booking lives in the period its shift starts in. Plain Parquet has no
multi-table commit, so the store assumes one writer at a time. Every
replacement is staged first: new period contents are written to a staging
folder under the shared checkpoint folder and only then copied over the
stored partitions, so a job may replace the very partitions it read from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .. import settings
from ..functions.timecols import period_id
from ..session import new_run_dir, remove_own_folder
from .schemas import STORED_ASSIGNMENTS, STORED_SHIFTS

TABLES = ("shifts", "assignments")
_PERIOD = StructField("period_id", IntegerType(), True)
SCHEMAS = {
    "shifts": StructType(STORED_SHIFTS.fields + [_PERIOD]),
    "assignments": StructType(STORED_ASSIGNMENTS.fields + [_PERIOD]),
}
COLUMNS = {name: [f.name for f in schema.fields] for name, schema in SCHEMAS.items()}


class StoreMismatch(ValueError):
    """A stored shift sits in a period other than the one it starts in."""


def table_root(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def partition_path(store: str, table: str, pid: int) -> str:
    return f"{table_root(store, table)}/period_id={pid}"


def periodized(shifts: DataFrame, pairs: DataFrame, anchor: dt.date = settings.ANCHOR) -> tuple[DataFrame, DataFrame]:
    """Shifts and their bookings with the ``period_id`` each belongs to (the shift's start period).

    Any stale ``period_id`` carried by the inputs is recomputed from
    ``start_ts``, so a shift moved to another period lands there.
    """
    s = shifts.select(*STORED_SHIFTS.fieldNames()).withColumn("period_id", period_id("start_ts", anchor))
    a = pairs.select(*STORED_ASSIGNMENTS.fieldNames()).join(s.select("shift_id", "period_id"), "shift_id")
    return s.select(*COLUMNS["shifts"]), a.select(*COLUMNS["assignments"])


def write_store(shifts: DataFrame, pairs: DataFrame, store: str, anchor: dt.date = settings.ANCHOR) -> None:
    """Write every period of the given state as a fresh store, replacing what was there.

    Each table is one Spark write partitioned by ``period_id``; the output
    committer publishes it only when every task has finished, and a rerun
    replaces the whole folder, so a restart after a stop leaves no duplicates.
    """
    s, a = periodized(shifts, pairs, anchor)
    s.write.mode("overwrite").partitionBy("period_id").parquet(table_root(store, "shifts"))
    a.write.mode("overwrite").partitionBy("period_id").parquet(table_root(store, "assignments"))


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One stored table with its fixed schema; filters on ``period_id`` prune folders."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_root(store, table))


def checked_shifts(shifts: DataFrame, anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Stored shifts that fail the query when one is stored outside its start period.

    The check is a filter, so it runs inside the scan stage of whatever query
    reads the rows and costs no extra pass.
    """
    misplaced = period_id("start_ts", anchor) != F.col("period_id")
    message = F.concat(
        F.lit("shift "), F.col("shift_id").cast("string"), F.lit(" is stored in period "),
        F.col("period_id").cast("string"), F.lit(" but starts in another"),
    )
    return shifts.filter(F.when(misplaced, F.raise_error(message)).otherwise(F.lit(True)))


def read_periods(spark: SparkSession, store: str, first: int, last: int,
                 anchor: dt.date = settings.ANCHOR) -> tuple[DataFrame, DataFrame]:
    """Stored shifts (checked) and bookings of periods ``first..last`` inclusive."""
    in_range = F.col("period_id").between(first, last)
    shifts = checked_shifts(read_store(spark, store, "shifts").filter(in_range), anchor)
    pairs = read_store(spark, store, "assignments").filter(in_range)
    return shifts, pairs


def replace_periods(spark: SparkSession, shifts: DataFrame, pairs: DataFrame, store: str,
                    periods: list[int], anchor: dt.date = settings.ANCHOR) -> None:
    """Replace the stored partitions of ``periods`` with the given state; leave all others alone.

    1. The state's rows of those periods are written to a staging folder,
       partitioned by period (one job per table).
    2. The staged tables are copied into the store with dynamic partition
       overwrite, which swaps in exactly the partitions present in the
       staged data and touches no other folder.
    3. A period in ``periods`` with no rows left gets an empty partition, so
       an emptied period reads back empty instead of keeping its old rows.
    """
    periods = sorted(set(int(p) for p in periods))
    if not periods:
        return
    staging = new_run_dir(spark, "period-staging")
    s, a = periodized(shifts, pairs, anchor)
    staged = {}
    for table, df in (("shifts", s), ("assignments", a)):
        path = f"{staging}/{table}"
        df.filter(F.col("period_id").isin(periods)).write.mode("overwrite").partitionBy("period_id").parquet(path)
        staged[table] = spark.read.schema(SCHEMAS[table]).parquet(path)
    present = {
        table: {r.period_id for r in df.select("period_id").distinct().collect()}
        for table, df in staged.items()
    }
    for table, df in staged.items():
        if present[table]:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("period_id").parquet(table_root(store, table)))
        for pid in periods:
            if pid not in present[table]:
                empty = spark.createDataFrame([], SCHEMAS[table]).drop("period_id")
                empty.write.mode("overwrite").parquet(partition_path(store, table, pid))
    remove_own_folder(spark, staging)


def period_counts(shifts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per period: stored shifts and stored bookings (0 when a period holds none of one)."""
    s = shifts.groupBy("period_id").agg(F.count("*").alias("shifts"))
    a = pairs.groupBy("period_id").agg(F.count("*").alias("assignments"))
    return s.join(a, "period_id", "full").select(
        F.col("period_id").cast("int"),
        F.coalesce("shifts", F.lit(0)).cast("bigint").alias("shifts"),
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
    )

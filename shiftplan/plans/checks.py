"""Validation jobs: judge raw rows, write curated tables and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..roster import Roster
from ..operators import validate
from ..session import new_run_dir
from ..sources.raw import check_every_file
from ..sources.tables import curated as curated_part, write_checked, write_table


def _out(spark, out_dir, name):
    return out_dir or new_run_dir(spark, name)


def validate_shifts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge raw shifts; write kept shifts and the quarantine; return the full report."""
    out = _out(spark, out_dir, "validate_shifts")
    report = Roster(spark, data_dir).shift_checks()
    return write_checked(spark, report, f"{out}/shifts")


def validate_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge raw assignment pairs against kept shifts and known workers."""
    out = _out(spark, out_dir, "validate_assignments")
    report = Roster(spark, data_dir).pair_checks()
    return write_checked(spark, report, f"{out}/assignments")


def validate_availability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge raw availability offers."""
    out = _out(spark, out_dir, "validate_availability")
    report = Roster(spark, data_dir).offer_checks()
    return write_checked(spark, report, f"{out}/availability")


def validate_change_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge both edit logs; write usable edits per log and one quarantine of rejected edits."""
    out = _out(spark, out_dir, "validate_change_logs")
    r = Roster(spark, data_dir)
    shift_log = r.shift_edit_checks()
    assignment_log = r.assignment_edit_checks()
    write_checked(spark, shift_log, f"{out}/shift_changes")
    write_checked(spark, assignment_log, f"{out}/assignment_changes")
    return validate.validate_change_logs(r.raw("shift_changes"), r.raw("assignment_changes"), r.wards)


# Raw tables in load order; each is judged by the check named beside it
# (reference tables are taken as they are).
INGEST_ORDER = ("wards", "workers", "shifts", "assignments", "availability", "shift_changes", "assignment_changes")


def ingest_schedule_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly load: read every raw table with its fixed schema, judge it, write curated and quarantine tables.

    A file whose columns or types differ from the declared schema stops the
    run before anything is written. Each output folder is replaced as a
    whole, so a rerun after a stop leaves the same tables and no duplicates.
    Returns one row per table with rows read, distinct, kept and rejected,
    counted from the written tables.
    """
    out = _out(spark, out_dir, "ingest")
    r = Roster(spark, data_dir)
    for name in INGEST_ORDER:
        check_every_file(spark, data_dir, name)
    raw = {name: r.raw(name) for name in INGEST_ORDER}
    judged = {
        "shifts": r.shift_checks,
        "assignments": r.pair_checks,
        "availability": r.offer_checks,
        "shift_changes": r.shift_edit_checks,
        "assignment_changes": r.assignment_edit_checks,
    }
    counts = []
    for name in INGEST_ORDER:
        folder = f"{out}/{name}"
        if name in judged:
            report = write_checked(spark, judged[name](), folder)
            kept, rejected = report.agg(F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).first()
        else:
            write_table(raw[name].distinct(), curated_part(folder))
            kept, rejected = spark.read.parquet(curated_part(folder)).count(), 0
        counts.append((name, raw[name].count(), kept + rejected, kept, rejected))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_distinct bigint, rows_kept bigint, rows_rejected bigint"
    )


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
def _judged_counts(table: str, checks: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, count(*) AS rows_distinct, "
            f"count(*) FILTER (WHERE reason IS NULL) AS rows_kept, "
            f"count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM {checks}")


def _reference_counts(table: str) -> str:
    return (f"SELECT '{table}', (SELECT count(*) FROM {table}), count(*), count(*), 0 "
            f"FROM (SELECT DISTINCT * FROM {table})")


INGEST_SCHEDULE_TABLES_SQL_BODY = "\nUNION ALL\n".join([
    _reference_counts("wards"),
    _reference_counts("workers"),
    _judged_counts("shifts", "shift_checks"),
    _judged_counts("assignments", "pair_checks"),
    _judged_counts("availability", "offer_checks"),
    _judged_counts("shift_changes", "shift_edit_checks"),
    _judged_counts("assignment_changes", "assignment_edit_checks"),
])

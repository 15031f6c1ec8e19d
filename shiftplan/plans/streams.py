"""Streaming roster jobs over landing folders of arriving Parquet files.

Each job reads its landing folder with ``spark.readStream`` (the raw table's
fixed schema, ``files_per_batch`` files per micro-batch), keeps its state and
quarantine under ``root`` and its progress in ``root/checkpoint``. Run again
with the same ``root``, a job resumes after its last committed micro-batch
and picks up only files that landed since. Each returns its current result
table read back from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..roster import Roster
from ..sources.schemas import RAW_TABLES
from ..sources.tables import write_once
from ..streaming.alerts import DoubleBookingAlertStream
from ..streaming.counts import HourlyCountSink, OpenShiftCountStream, hourly_edit_counts
from ..streaming.edits import AssignmentEditStream, ShiftEditStream, run_available
from ..streaming.live import LiveRosterStream
from ..streaming.offers import AvailabilityOfferStream
from ..streaming.unfilled import NOTICE_HOURS, UnfilledShiftStream

FILES_PER_BATCH = 1


def edit_source(spark: SparkSession, landing: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of rows of raw ``table`` landing as Parquet files in ``landing``."""
    return (spark.readStream.schema(RAW_TABLES[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_tables(r: Roster, root: str) -> tuple[DataFrame, DataFrame]:
    """The kept shifts and bookings that a job starts from. The shifts are checked once and then read back."""
    shifts = write_once(r.kept_shifts(), f"{root}/kept_shifts")
    return shifts, r.kept_pairs(shifts)


def stream_assignment_changes(spark: SparkSession, data_dir: str, landing: str, root: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Bookings after every assignment edit in ``landing``, starting from the kept bookings."""
    r = Roster(spark, data_dir)
    shifts, pairs = start_tables(r, root)
    job = AssignmentEditStream(spark, f"{root}/state", shifts, r.workers)
    job.start_from(pairs)
    run_available(edit_source(spark, landing, "assignment_changes", files_per_batch), job.apply,
                  f"{root}/checkpoint")
    return job.bookings()


def stream_shift_changes(spark: SparkSession, data_dir: str, landing: str, root: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Shifts after every shift edit in ``landing``, starting from the kept shifts."""
    r = Roster(spark, data_dir)
    job = ShiftEditStream(spark, f"{root}/state", r.wards)
    job.start_from(r.kept_shifts())
    run_available(edit_source(spark, landing, "shift_changes", files_per_batch), job.apply, f"{root}/checkpoint")
    return job.shifts()


def stream_open_shift_counts(spark: SparkSession, data_dir: str, landing: str, root: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Open shifts and slots per ward and period, updated after every micro-batch of assignment edits."""
    r = Roster(spark, data_dir)
    shifts, pairs = start_tables(r, root)
    job = OpenShiftCountStream(spark, f"{root}/state", shifts, r.workers, r.anchor)
    job.start_from(pairs)
    run_available(edit_source(spark, landing, "assignment_changes", files_per_batch), job.handler,
                  f"{root}/checkpoint")
    return job.counts()


def stream_double_booking_alerts(spark: SparkSession, data_dir: str, landing: str, root: str,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Alerts for takes that leave a person on two overlapping shifts, kept in an alert table."""
    r = Roster(spark, data_dir)
    shifts, pairs = start_tables(r, root)
    job = DoubleBookingAlertStream(spark, f"{root}/state", shifts, r.workers)
    job.start_from(pairs)
    run_available(edit_source(spark, landing, "assignment_changes", files_per_batch), job.handler,
                  f"{root}/checkpoint")
    return job.alerts()


def stream_hourly_edit_counts(spark: SparkSession, landing: str, root: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Takes and releases per hour of edit time, accepting edits received up to three days late."""
    sink = HourlyCountSink(spark, f"{root}/state")
    counts = hourly_edit_counts(edit_source(spark, landing, "assignment_changes", files_per_batch))
    query = (counts.writeStream.outputMode("update").foreachBatch(sink.handler)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.hours()


def stream_availability_offers(spark: SparkSession, data_dir: str, landing: str, root: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each person's merged availability after every offer in ``landing``."""
    r = Roster(spark, data_dir)
    job = AvailabilityOfferStream(spark, f"{root}/state", r.workers)
    run_available(edit_source(spark, landing, "availability", files_per_batch), job.handler, f"{root}/checkpoint")
    return job.spans()


def stream_live_roster(spark: SparkSession, data_dir: str, landings: dict[str, str], root: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Every shift with its staff and open slots, while both edit logs stream in side by side.

    ``landings`` names the landing folder of ``shift_changes`` and of ``assignment_changes``.
    """
    r = Roster(spark, data_dir)
    job = LiveRosterStream(spark, f"{root}/state", r.workers, r.wards)
    job.start_from(*start_tables(r, root))
    shifts, pairs = (edit_source(spark, landings[name], name, files_per_batch).withColumn("log", F.lit(name))
                     for name in ("shift_changes", "assignment_changes"))
    run_available(shifts.unionByName(pairs, allowMissingColumns=True), job.handler, f"{root}/checkpoint")
    return job.roster()


def stream_unfilled_shift_alerts(spark: SparkSession, data_dir: str, landing: str, root: str,
                                 files_per_batch: int = FILES_PER_BATCH, notice_hours: float = NOTICE_HOURS) -> DataFrame:
    """An alert for each shift that is short of people ``notice_hours`` before its start."""
    r = Roster(spark, data_dir)
    shifts, pairs = start_tables(r, root)
    job = UnfilledShiftStream(spark, f"{root}/state", shifts, r.workers, notice_hours)
    job.start_from(pairs)
    run_available(edit_source(spark, landing, "assignment_changes", files_per_batch), job.handler, f"{root}/checkpoint")
    return job.alerts()

"""Live open-shift counts per ward and period, and hourly edit counts, from edit streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from .. import settings
from ..functions import text
from ..functions.timecols import add_micros, micros_between, ntz, period_id
from ..sources.tables import committed, write_once, write_table
from .batches import START, BatchTable, lookup_table, newest_group
from .edits import PAIR, STREAM_BOOKINGS_CTE, AssignmentEditStream

COUNTS = "ward_code string, period_id int, open_shifts bigint, open_slots bigint"
WARD_PERIOD = ["ward_code", "period_id"]


def _open(n: Column) -> tuple[Column, Column]:
    """Open shifts and open slots of a group of shifts with ``n`` bookings each."""
    staff = F.col("required_staff")
    return F.count_if(n < staff), F.sum(F.greatest(staff - n, F.lit(0))).cast("bigint")


def _open_counts(shifts: DataFrame, booked: DataFrame) -> DataFrame:
    """Open shifts and slots per ward and period among ``shifts``, given the pairs that are booked."""
    counts = booked.groupBy("shift_id").agg(F.count("*").alias("_n"))
    open_shifts, open_slots = _open(F.coalesce("_n", F.lit(0)))
    return shifts.join(counts, "shift_id", "left").groupBy(*WARD_PERIOD).agg(
        open_shifts.alias("open_shifts"), open_slots.alias("open_slots"))


def _open_change(shifts: DataFrame, before: DataFrame, edits: DataFrame) -> DataFrame:
    """How many more open shifts and slots each ward and period has after ``edits``.

    ``before`` has the newest earlier edit or booking of all pairs of these shifts, ``edits`` one new edit a pair.
    """
    earlier = before.select(*PAIR, F.col("seq").alias("_seq"), F.col("present").alias("_was"))
    decides = F.col("present").isNotNull() & (F.col("_seq").isNull() | (F.col("seq") >= F.col("_seq")))
    counts = earlier.join(edits.select(*PAIR, "seq", "present"), PAIR, "full").groupBy("shift_id").agg(
        F.count_if("_was").alias("_before"), F.count_if(F.when(decides, F.col("present")).otherwise(F.col("_was"))).alias("_after"))
    old, new = _open(F.col("_before")), _open(F.col("_after"))
    return shifts.join(counts, "shift_id").groupBy(*WARD_PERIOD).agg(
        (new[0] - old[0]).alias("open_shifts"), (new[1] - old[1]).alias("open_slots"))


class OpenShiftCountStream:
    """Open shifts and open slots per ward and period, kept current while assignment edits arrive.

    A micro-batch counts only the shifts its edits name. It reads their bookings once, as they were before it, and
    writes a new version of the small counts table: the previous one plus the difference. A batch
    that runs again starts from the same version, so it writes the same counts.
    """

    def __init__(self, spark: SparkSession, root: str, kept_shifts: DataFrame, workers: DataFrame,
                 anchor: dt.date = settings.ANCHOR):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kept_shifts = kept_shifts.select("shift_id", "ward_code", period_id("start_ts", anchor).alias("period_id"),
                                              "required_staff")
        self.edits = AssignmentEditStream(spark, f"{self.root}/bookings", kept_shifts, workers)
        self.versions = f"{self.root}/counts"

    def start_from(self, kept_pairs: DataFrame) -> None:
        self.edits.start_from(kept_pairs)
        self.shifts = lookup_table(self.kept_shifts, f"{self.root}/shifts", "shift_id")
        write_once(_open_counts(self.shifts.read(), self.edits.bookings(START)), f"{self.versions}/batch={START}")

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        edits = self.edits.apply(batch, batch_id)
        named = edits.select("shift_id").distinct()
        last = max(n for n in committed(self.spark, self.versions, "batch") if n < batch_id)
        change = _open_change(self.shifts.read(named=named), self.edits.state.read(last, named), edits)
        total = self._version(last).unionByName(change).groupBy(*WARD_PERIOD).agg(
            F.sum("open_shifts").alias("open_shifts"), F.sum("open_slots").alias("open_slots"))
        write_table(total, f"{self.versions}/batch={batch_id}")

    def _version(self, n: int) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(f"{self.versions}/batch={n}")

    def counts(self) -> DataFrame:
        return self._version(committed(self.spark, self.versions, "batch")[-1])


HOURS = StructType().add("hour_start", TimestampNTZType()).add("takes", LongType()).add("releases", LongType())
# Edits received later than this after they were made are not counted, and
# each hour window stays open this long in event time.
LATENESS = "3 days"


EPOCH = dt.datetime(1970, 1, 1)


def wall_to_instant(c: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same digits in UTC.

    Watermarks need instants; reading the wall clock as UTC keeps every hour
    exactly one hour long, with no daylight-saving gaps or repeats.
    """
    return F.timestamp_micros(micros_between(ntz(EPOCH), c))


def instant_to_wall(c: str) -> F.Column:
    return add_micros(ntz(EPOCH), F.unix_micros(c))


def hourly_edit_counts(edits: DataFrame) -> DataFrame:
    """Streaming takes and releases per hour of ``changed_at``, copies counted once.

    The watermark on the edit time bounds both the de-duplication state and
    the open windows to three days of event time.
    """
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {LATENESS}")
    usable = (
        edits.filter(~late)
        .withColumn("_event", wall_to_instant("changed_at"))
        .withWatermark("_event", LATENESS)
        .dropDuplicatesWithinWatermark(["seq"])
        .withColumn("op", text.op("op"))
        .filter(F.col("op").isin("upsert", "delete"))
    )
    return usable.groupBy(F.window("_event", "1 hour")).agg(
        F.count_if(F.col("op") == "upsert").cast("bigint").alias("takes"),
        F.count_if(F.col("op") == "delete").cast("bigint").alias("releases"),
    ).select(instant_to_wall("window.start").alias("hour_start"), "takes", "releases")


class HourlyCountSink:
    """Hour windows, each with the counts of the last micro-batch that changed it.

    The streaming aggregation emits the full current counts of every window it changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, f"{root.rstrip('/')}/hourly", HOURS, newest_group(["hour_start"]))
        self.table.start(spark.createDataFrame([], HOURS))

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(batch, batch_id)

    def hours(self) -> DataFrame:
        return self.table.read()


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
STREAM_OPEN_SHIFT_COUNTS_SQL_BODY = STREAM_BOOKINGS_CTE + """,
counted AS (
  SELECT s.shift_id, s.ward_code,
         CAST(floor(date_diff('day', DATE '2024-01-01', CAST(s.start_ts AS DATE)) / 14) AS INTEGER) AS period_id,
         s.required_staff, count(b.worker_id) AS n
  FROM kept_shifts s LEFT JOIN stream_bookings b USING (shift_id)
  GROUP BY s.shift_id, s.ward_code, s.start_ts, s.required_staff)
SELECT ward_code, period_id, count(*) FILTER (WHERE n < required_staff) AS open_shifts,
       CAST(sum(greatest(required_staff - n, 0)) AS BIGINT) AS open_slots
FROM counted GROUP BY ward_code, period_id"""

STREAM_HOURLY_EDIT_COUNTS_SQL_BODY = """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS hour_start,
       count(*) FILTER (WHERE op = 'upsert') AS takes, count(*) FILTER (WHERE op = 'delete') AS releases
FROM usable_assignment_edits
WHERE received_at <= changed_at + INTERVAL 3 DAY
GROUP BY 1"""

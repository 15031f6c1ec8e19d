"""Alerts for shifts that are still short of people some time before they start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..functions import text
from ..functions.timecols import ntz
from ..operators.merge import PAIR, latest_edits
from ..sources.tables import committed, write_once, write_table
from .batches import START, BatchTable, newest_group

NOTICE_HOURS = 24
EDITS = "seq bigint, op string, shift_id bigint, worker_id bigint, received_at timestamp_ntz"
JUDGED = "shift_id bigint, ward_code string, start_ts timestamp_ntz, due_at timestamp_ntz, required_staff int, assigned_staff bigint"


class UnfilledShiftStream:
    """Judges each shift once the edits that arrive are newer than its due time, by those received until then.

    The newest arrival so far is the clock. A micro-batch judges the shifts that have become due since the last one,
    and again those for which it brings an edit that should have been there in time. So the alerts do not
    depend on the order in which edits are delivered. State is only added to, and a batch that runs again writes the same.
    Shifts and starting bookings are stored by the day on which the shift is due, and a micro-batch reads only the days
    that it judges.
    """

    def __init__(self, spark: SparkSession, root: str, kept_shifts: DataFrame, workers: DataFrame, notice_hours: float = NOTICE_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        due = F.col("start_ts") - F.make_dt_interval(mins=F.lit(round(notice_hours * 60)))
        self.shifts = kept_shifts.select("shift_id", "ward_code", "start_ts", due.alias("due_at"), "required_staff")
        self.workers = workers.select("worker_id")
        self.edits = BatchTable(spark, f"{self.root}/edits", StructType.fromDDL(EDITS), lambda rows: rows, "shift_id")
        self.judged = BatchTable(spark, f"{self.root}/judged", StructType.fromDDL(JUDGED), newest_group(["shift_id"]))

    def start_from(self, kept_pairs: DataFrame) -> None:
        pairs = kept_pairs.select(*PAIR).join(self.shifts.select("shift_id", "due_at"), "shift_id")
        self.shifts, self.pairs = (
            write_once(rows.withColumn("due_day", F.to_date("due_at")), f"{self.root}/{name}_by_day", "due_day")
            for name, rows in (("shifts", self.shifts), ("pairs", pairs)))
        self.edits.start(self.spark.createDataFrame([], EDITS))
        self.judged.start(self.spark.createDataFrame([], JUDGED))
        write_once(self.spark.createDataFrame([(None,)], "clock timestamp_ntz"), f"{self.root}/clock/batch={START}")

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        usable = batch.withColumn("op", text.op("op")).filter(F.col("op").isin("upsert", "delete"))
        new = self.edits.add(usable.join(self.workers, "worker_id", "left_semi"), batch_id)
        before = self._clock(max(n for n in committed(self.spark, f"{self.root}/clock", "batch") if n < batch_id))
        earliest, latest = new.agg(F.min("received_at"), F.max("received_at")).first()
        now = max(filter(None, (before, latest)), default=None)
        if now:
            shifts, since = self._due(self.shifts, before, now).filter(self._after(before)), before
            if before and earliest and earliest <= before:
                # Of the shifts judged before, only those due after the earliest of these edits can have missed one.
                edits = new.filter(F.col("received_at") <= ntz(before)).select("shift_id", "received_at")
                missed = self._due(self.shifts, earliest, before).join(edits, "shift_id").filter("received_at <= due_at")
                shifts, since = shifts.unionByName(missed.drop("received_at").distinct()), earliest
            self.judged.add(self._judge(shifts, self._due(self.pairs, since, now)), batch_id)
        write_table(self.spark.createDataFrame([(now,)], "clock timestamp_ntz"), f"{self.root}/clock/batch={batch_id}")

    def _clock(self, batch_id: int) -> dt.datetime | None:
        return self.spark.read.parquet(f"{self.root}/clock/batch={batch_id}").first()[0]

    @staticmethod
    def _after(clock: dt.datetime | None) -> Column:
        return F.col("due_at") > ntz(clock) if clock else F.lit(True)

    @staticmethod
    def _due(rows: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        """Rows of shifts due between two moments, both included; only the folders of those days are read."""
        if since:
            rows = rows.filter((F.col("due_day") >= F.to_date(ntz(since))) & (F.col("due_at") >= ntz(since)))
        if until:
            rows = rows.filter((F.col("due_day") <= F.to_date(ntz(until))) & (F.col("due_at") <= ntz(until)))
        return rows

    def _judge(self, shifts: DataFrame, pairs: DataFrame) -> DataFrame:
        """Shifts with the bookings that stood when they were due: ``pairs``, changed by the edits received until then."""
        in_time = (self.edits.read(named=shifts.select("shift_id")).join(shifts.select("shift_id", "due_at"), "shift_id")
                   .filter(F.col("received_at") <= F.col("due_at")).select("seq", "op", *PAIR))
        last = latest_edits(in_time, PAIR)
        standing = (pairs.select(*PAIR).join(last, PAIR, "left_anti")
                    .unionByName(last.filter("op = 'upsert'").select(*PAIR)))
        staff = standing.groupBy("shift_id").agg(F.count("*").alias("assigned_staff"))
        return shifts.drop("due_day").join(staff, "shift_id", "left").fillna(0, ["assigned_staff"])

    def raised(self) -> DataFrame:
        """The alerts of all shifts that were due so far."""
        return self._alerts(self.judged.read())

    def alerts(self) -> DataFrame:
        """The alerts of all shifts, if no further edits arrive: those not yet due are judged by what is known."""
        now = self._clock(committed(self.spark, f"{self.root}/clock", "batch")[-1])
        rest = self._judge(self._due(self.shifts, now, None).filter(self._after(now)), self._due(self.pairs, now, None))
        return self._alerts(self.judged.read().unionByName(rest))

    @staticmethod
    def _alerts(judged: DataFrame) -> DataFrame:
        slots = (F.col("required_staff") - F.col("assigned_staff")).cast("bigint")
        return judged.withColumn("open_slots", slots).filter("open_slots > 0")


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
UNFILLED_SHIFT_ALERTS_SQL_BODY = """
due AS (SELECT *, start_ts - INTERVAL 24 HOUR AS due_at FROM kept_shifts),
last_edits AS (
  SELECT e.shift_id, e.worker_id, e.op FROM usable_assignment_edits e JOIN due d USING (shift_id)
  WHERE e.received_at <= d.due_at AND e.worker_id IN (SELECT worker_id FROM workers)
  QUALIFY row_number() OVER (PARTITION BY e.shift_id, e.worker_id ORDER BY e.seq DESC) = 1),
standing AS (
  SELECT shift_id, worker_id FROM kept_pairs ANTI JOIN last_edits USING (shift_id, worker_id)
  UNION ALL SELECT shift_id, worker_id FROM last_edits WHERE op = 'upsert'),
judged AS (
  SELECT shift_id, ward_code, start_ts, due_at, required_staff,
         (SELECT count(*) FROM standing s WHERE s.shift_id = d.shift_id) AS assigned_staff FROM due d)
SELECT *, CAST(required_staff - assigned_staff AS BIGINT) AS open_slots FROM judged WHERE assigned_staff < required_staff"""

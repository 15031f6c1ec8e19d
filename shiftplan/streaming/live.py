"""The whole roster, kept current from both edit streams at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import merge
from ..operators.validate import SHIFT_COLUMNS
from ..sources.schemas import RAW_TABLES, STORED_SHIFTS
from .batches import START, BatchTable, newest_group
from .edits import AssignmentEditStream, ShiftEditStream

ROSTER = StructType([*STORED_SHIFTS.fields, StructField("assigned_staff", LongType(), True)])


class LiveRosterStream:
    """Every shift with its staff, updated for the shifts that a micro-batch of either log names.

    Shift edits and assignment edits are kept apart, each key with its highest ``seq``. So a take may arrive
    before the edit that creates its shift, and a shift that is deleted and restored has its bookings again.
    """

    def __init__(self, spark: SparkSession, root: str, workers: DataFrame, wards: DataFrame):
        self.root = root.rstrip("/")
        self.shifts = ShiftEditStream(spark, f"{self.root}/shift_edits", wards)
        self.pairs = AssignmentEditStream(spark, f"{self.root}/assignment_edits", None, workers)
        self.table = BatchTable(spark, f"{self.root}/roster", ROSTER, newest_group(["shift_id"]))

    def start_from(self, kept_shifts: DataFrame, kept_pairs: DataFrame) -> None:
        self.shifts.start_from(kept_shifts)
        self.pairs.start_from(kept_pairs)
        self.table.start(merge.with_assigned_staff(self.shifts.shifts(START), self.pairs.bookings(START)))

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of both logs; ``log`` says which one an edit is from."""
        batch.persist()
        shift_edits, pair_edits = (batch.filter(F.col("log") == log).select(*RAW_TABLES[log].fieldNames())
                                   for log in ("shift_changes", "assignment_changes"))
        named = self.shifts.apply(shift_edits, batch_id).select("shift_id").union(self.pairs.apply(pair_edits, batch_id).select("shift_id")).distinct()
        batch.unpersist()
        shifts, pairs = self.shifts.shifts(batch_id, named), self.pairs.bookings(batch_id, named)
        self.table.add(named.join(merge.with_assigned_staff(shifts, pairs), "shift_id", "left"), batch_id)

    def roster(self) -> DataFrame:
        """Shifts as they are now; one that was removed has a row without values in the table."""
        slots = F.greatest(F.col("required_staff") - F.col("assigned_staff"), F.lit(0)).cast("bigint")
        return self.table.read().filter("start_ts IS NOT NULL").select(*SHIFT_COLUMNS, "assigned_staff", slots.alias("open_slots"))


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
LIVE_ROSTER_SQL_BODY = merge.MERGED_SHIFTS_CTE + """,
latest_takes AS (SELECT * FROM usable_assignment_edits QUALIFY row_number() OVER (PARTITION BY shift_id, worker_id ORDER BY seq DESC) = 1),
booked_now AS (
  SELECT shift_id, worker_id FROM kept_pairs k
  WHERE NOT EXISTS (SELECT 1 FROM latest_takes l WHERE l.shift_id = k.shift_id AND l.worker_id = k.worker_id)
  UNION ALL
  SELECT shift_id, worker_id FROM latest_takes WHERE op = 'upsert' AND worker_id IN (SELECT worker_id FROM workers))
SELECT s.shift_id, s.ward_code, s.role, s.start_ts, s.end_ts, s.required_staff, count(b.worker_id) AS assigned_staff,
       greatest(s.required_staff - count(b.worker_id), 0) AS open_slots
FROM merged_shifts s LEFT JOIN booked_now b USING (shift_id)
GROUP BY s.shift_id, s.ward_code, s.role, s.start_ts, s.end_ts, s.required_staff"""

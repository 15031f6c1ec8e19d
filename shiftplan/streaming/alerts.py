"""Double-booking alerts raised as takes arrive on the assignment edit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from ..operators import validate
from ..operators.sequences import overlap_join
from ..sources.tables import write_once
from .batches import BatchTable, lookup_table, newest_edit, newest_group
from .edits import usable_rows

SPAN = ["start_ts", "end_ts"]
EDITS = StructType().add("seq", LongType()).add("op", StringType()).add("shift_id", LongType()).add("worker_id", LongType()).add(
    "start_ts", TimestampNTZType()).add("end_ts", TimestampNTZType())
ALERTS = StructType().add("seq", LongType()).add("worker_id", LongType()).add("shift_id", LongType()).add(
    "other_shift_id", LongType())
PAIR = ["shift_id", "worker_id"]


def double_booking_alerts(edits: DataFrame, base_pairs: DataFrame, workers: DataFrame) -> DataFrame:
    """Alerts defined by ``seq`` order, whatever order the edits arrived in.

    For each usable take ``(seq s, S, W)`` of a kept shift by a known worker:
    one row per other pair ``(S2, W)`` present after all edits with
    ``seq <= s`` whose shift overlaps ``S``. A pair is present at ``s`` if its
    latest edit up to ``s`` is a take, or if it has none and is a starting
    booking. Overlaps are found per (worker, day), and a pair's status is
    looked up only among that pair's own edits. ``edits`` and ``base_pairs`` carry
    the times of their shift; an edit of a shift that is not kept has none.
    """
    timed = edits.filter(F.col("start_ts").isNotNull())
    takes = (timed.filter(F.col("op") == "upsert").join(workers.select("worker_id"), "worker_id", "left_semi")
             .select("seq", "worker_id", "shift_id", F.col("start_ts").alias("s_start"), F.col("end_ts").alias("s_end")))
    # A pair that is both a starting booking and edited meets a take twice, which the last grouping makes one.
    pairs = (base_pairs.select(*PAIR, *SPAN, F.lit(True).alias("_base"))
             .unionByName(timed.select(*PAIR, *SPAN).distinct().withColumn("_base", F.lit(False)))
             .select("worker_id", F.col("shift_id").alias("other_shift_id"), F.col("start_ts").alias("o_start"),
                     F.col("end_ts").alias("o_end"), "_base"))
    # Takes are the smaller side: hashing them spares sorting all bookings.
    near = overlap_join(pairs, takes, ["worker_id"], ("o_start", "o_end"), ("s_start", "s_end"),
                        right_hint=lambda rows: rows.hint("shuffle_hash")).filter(F.col("other_shift_id") != F.col("shift_id"))
    found = ["seq", "worker_id", "shift_id", "other_shift_id"]
    history = timed.select(F.col("seq").alias("e_seq"), (F.col("op") == "upsert").alias("_taken"),
                           F.col("shift_id").alias("e_shift"), F.col("worker_id").alias("e_worker"))
    earlier = ((F.col("worker_id") == F.col("e_worker")) & (F.col("other_shift_id") == F.col("e_shift"))
               & (F.col("e_seq") <= F.col("seq")))
    judged = near.join(history, earlier, "left").groupBy(*found).agg(
        F.max("_base").alias("_base"), F.max_by("_taken", "e_seq").alias("_last"))
    return judged.filter(F.coalesce("_last", "_base")).select(*found)


class DoubleBookingAlertStream:
    """Keeps the alert table right as edits arrive in any order.

    Alerts depend only on one worker's edits and bookings. A micro-batch adds its usable edits to a
    log and works out the alerts of exactly the workers it names, which replace their earlier ones. An
    alert appears once however often its edits are re-sent or its batch runs again, and goes when a
    late edit disproves it.
    """

    def __init__(self, spark: SparkSession, root: str, kept_shifts: DataFrame, workers: DataFrame):
        self.root = root.rstrip("/")
        self.kept_shifts = kept_shifts.select("shift_id", "start_ts", "end_ts")
        self.workers = workers.select("worker_id").distinct()
        self.edits = BatchTable(spark, f"{self.root}/edits", EDITS, newest_edit(["seq"]), "worker_id")
        self.found = BatchTable(spark, f"{self.root}/alerts", ALERTS, newest_group(["worker_id"]))

    def start_from(self, kept_pairs: DataFrame) -> None:
        self.shift_times = lookup_table(self.kept_shifts, f"{self.root}/shift_times", "shift_id")
        self.workers = write_once(self.workers, f"{self.root}/worker_ids")
        # With their times, so that micro-batches need not look up those of all bookings.
        self.pairs = lookup_table(kept_pairs.select(*PAIR).join(self.kept_shifts, "shift_id"), f"{self.root}/pairs", "worker_id")

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        usable = usable_rows(validate.check_assignment_changes(batch), self.root, batch_id)
        times = self.shift_times.read(named=usable.select("shift_id").distinct())
        named = self.edits.add(usable.join(times, "shift_id", "left"), batch_id).select("worker_id").distinct()
        known = self.workers.join(named, "worker_id", "left_semi")
        alerts = double_booking_alerts(self.edits.read(batch_id, named), self.pairs.read(named=named), known)
        self.found.add(named.join(alerts, "worker_id", "left"), batch_id)

    def alerts(self) -> DataFrame:
        """Current alerts; a worker without any has one row without ``seq`` in the table."""
        return self.found.read().filter("seq IS NOT NULL")


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
DOUBLE_BOOKING_ALERTS_SQL_BODY = """
takes AS (
  SELECT e.seq, e.worker_id, e.shift_id, s.start_ts, s.end_ts FROM usable_assignment_edits e
  JOIN kept_shifts s USING (shift_id)
  WHERE e.op = 'upsert' AND e.worker_id IN (SELECT worker_id FROM workers)),
pairs AS (
  SELECT DISTINCT shift_id, worker_id FROM (
    SELECT shift_id, worker_id FROM kept_pairs UNION ALL SELECT shift_id, worker_id FROM usable_assignment_edits)),
cand AS (
  SELECT t.seq, t.worker_id, t.shift_id, p.shift_id AS other_shift_id
  FROM takes t JOIN pairs p ON p.worker_id = t.worker_id AND p.shift_id <> t.shift_id
  JOIN kept_shifts o ON o.shift_id = p.shift_id
  WHERE o.start_ts < t.end_ts AND t.start_ts < o.end_ts),
judged AS (
  SELECT c.*, (SELECT arg_max(e.op, e.seq) FROM usable_assignment_edits e
               WHERE e.shift_id = c.other_shift_id AND e.worker_id = c.worker_id AND e.seq <= c.seq) AS last_op,
         EXISTS (SELECT 1 FROM kept_pairs k WHERE k.shift_id = c.other_shift_id AND k.worker_id = c.worker_id) AS base
  FROM cand c)
SELECT seq, worker_id, shift_id, other_shift_id FROM judged
WHERE CASE WHEN last_op IS NOT NULL THEN last_op = 'upsert' ELSE base END"""

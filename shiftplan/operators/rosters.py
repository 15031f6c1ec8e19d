"""Published ward rosters: each shift's booked people followed by its unfilled slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.text import squeeze_space


def period_roster(period_shifts: DataFrame, pairs: DataFrame, workers: DataFrame) -> DataFrame:
    """One row per booked worker and one per open slot of every given shift.

    ``slot_no`` counts a shift's rows from 1: booked workers by ``worker_id``,
    then ``max(required_staff - booked, 0)`` open slots with null worker.
    The numbering window is per shift, whose rows are bounded by its staffing.
    """
    shifts = period_shifts.select("shift_id", "ward_code", "start_ts", "end_ts", "required_staff")
    names = workers.select("worker_id", squeeze_space("name").alias("worker_name"))
    booked = shifts.join(pairs.select("shift_id", "worker_id"), "shift_id").join(names, "worker_id")
    per_shift = Window.partitionBy("shift_id").orderBy("worker_id")
    booked_rows = booked.withColumn("slot_no", F.row_number().over(per_shift).cast("bigint"))
    counts = pairs.groupBy("shift_id").agg(F.count("*").alias("_booked"))
    counted = shifts.join(counts, "shift_id", "left").withColumn("_booked", F.coalesce("_booked", F.lit(0)))
    short = F.col("required_staff") - F.col("_booked")
    open_rows = counted.filter(short > 0).select(
        "shift_id", "ward_code", "start_ts", "end_ts",
        F.explode(F.sequence(F.col("_booked") + 1, F.col("required_staff").cast("bigint"))).alias("slot_no"),
        F.lit(None).cast("bigint").alias("worker_id"),
        F.lit(None).cast("string").alias("worker_name"),
    )
    columns = ["ward_code", "shift_id", "slot_no", "start_ts", "end_ts", "worker_id", "worker_name"]
    return booked_rows.select(*columns).unionByName(open_rows.select(*columns))


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
PUBLISH_PERIOD_ROSTERS_SQL_BODY = r"""
roster_shifts AS (
  SELECT * FROM kept_shifts
  WHERE CAST(floor(date_diff('day', DATE '2024-01-01', CAST(start_ts AS DATE)) / 14) AS INTEGER) = 1),
booked AS (
  SELECT s.ward_code, s.shift_id,
         row_number() OVER (PARTITION BY s.shift_id ORDER BY p.worker_id) AS slot_no,
         s.start_ts, s.end_ts, p.worker_id,
         regexp_replace(regexp_replace(w.name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS worker_name
  FROM roster_shifts s JOIN kept_pairs p USING (shift_id) JOIN workers w USING (worker_id)),
counts AS (
  SELECT s.shift_id, s.ward_code, s.start_ts, s.end_ts, s.required_staff, count(p.worker_id) AS n
  FROM roster_shifts s LEFT JOIN kept_pairs p USING (shift_id)
  GROUP BY ALL)
SELECT ward_code, shift_id, slot_no, start_ts, end_ts, worker_id, worker_name FROM booked
UNION ALL
SELECT c.ward_code, c.shift_id, g.slot_no, c.start_ts, c.end_ts, NULL, NULL
FROM counts c, LATERAL (SELECT unnest(range(c.n + 1, c.required_staff + 1)) AS slot_no) g
WHERE c.required_staff > c.n"""

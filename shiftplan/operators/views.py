"""The three roster views and the schedule built on them.

* planned shifts: who is booked on which current shift;
* open shifts: current shifts short of staff, and by how many;
* available workers: per timeframe, who has no overlapping booking (and, in the
  strict reading, also offered the whole timeframe).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from .. import settings
from ..functions.timecols import ntz, period_bounds, period_of, to_datetime
from ..session import broadcast_if_small
from .sequences import containing_join, overlap_join, sequence_number


def scope_predicate(as_of=settings.AS_OF, scope: str = "period", anchor: dt.date = settings.ANCHOR) -> Column:
    """Which shifts are current, on raw ``start_ts``/``end_ts`` columns.

    'period': starting in the period that holds ``as_of``; 'remaining': those
    of them still running or ahead at ``as_of``; 'now': running at ``as_of``,
    whatever period they start in.
    """
    moment = to_datetime(as_of)
    start, end = F.col("start_ts"), F.col("end_ts")
    if scope == "now":
        return (start <= ntz(moment)) & (end > ntz(moment))
    if scope not in ("period", "remaining"):
        raise ValueError(f"scope must be one of {settings.SCOPES}, not {scope!r}")
    lo, hi = period_bounds(period_of(moment, anchor), anchor)
    pred = (start >= ntz(lo)) & (start < ntz(hi))
    if scope == "remaining":
        pred = pred & (end > ntz(moment))
    return pred


def _pairs_on(assignments: DataFrame, shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Distinct assignment pairs on ``shifts`` whose worker is known, with shift columns."""
    return (
        assignments.select("shift_id", "worker_id")
        .join(shifts, "shift_id")
        .dropDuplicates(["shift_id", "worker_id"])
        .join(workers, "worker_id")
    )


def planned_shifts(current_shifts: DataFrame, assignments: DataFrame, workers: DataFrame) -> DataFrame:
    """One row per booking on a current kept shift, with the worker's stored name."""
    shifts = current_shifts.select("shift_id", "ward_code", "start_ts", "end_ts")
    return _pairs_on(assignments, shifts, workers.select("worker_id", "name")).select(
        "shift_id", "worker_id", "name", "ward_code", "start_ts", "end_ts"
    )


def open_shifts(current_shifts: DataFrame, assignments: DataFrame, workers: DataFrame) -> DataFrame:
    """Current kept shifts with fewer bookings than required, and their open slots."""
    counts = (
        _pairs_on(assignments, current_shifts.select("shift_id"), workers.select("worker_id"))
        .groupBy("shift_id")
        .agg(F.count("*").alias("assigned_staff"))
    )
    out = current_shifts.join(counts, "shift_id", "left").withColumn(
        "assigned_staff", F.coalesce("assigned_staff", F.lit(0)).cast("bigint")
    )
    return out.filter(F.col("assigned_staff") < F.col("required_staff")).select(
        "shift_id", "ward_code", "role", "start_ts", "end_ts", "required_staff", "assigned_staff",
        (F.col("required_staff") - F.col("assigned_staff")).cast("bigint").alias("open_slots"),
    )


def busy_pairs(bookings: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Distinct (timeframe_id, worker_id) where a booking overlaps the timeframe."""
    b = bookings.select("worker_id", F.col("start_ts").alias("b_start"), F.col("end_ts").alias("b_end"))
    t = timeframes.select("timeframe_id", F.col("start_ts").alias("t_start"), F.col("end_ts").alias("t_end"))
    hits = overlap_join(b, t, [], ("b_start", "b_end"), ("t_start", "t_end"), right_hint=broadcast_if_small)
    return hits.select("timeframe_id", "worker_id").distinct()


def pair_with_timeframes(workers: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Every worker row paired with every timeframe id.

    The ids are attached to each worker as one literal and exploded, with no join.
    """
    ids = sorted(str(r[0]) for r in timeframes.select("timeframe_id").distinct().collect())
    every = F.split(F.lit(",".join(ids)), ",").cast("array<bigint>") if ids else F.array().cast("array<bigint>")
    return workers.withColumn("timeframe_id", F.explode(every))


def available_workers(workers: DataFrame, timeframes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per timeframe, every worker with no booking overlapping it (any period)."""
    pairs = pair_with_timeframes(workers.select("worker_id", "name"), timeframes)
    free = pairs.join(busy_pairs(bookings, timeframes), ["timeframe_id", "worker_id"], "left_anti")
    return free.select("timeframe_id", "worker_id", "name")


def offered_pairs(timeframes: DataFrame, merged_offers: DataFrame) -> DataFrame:
    """Distinct (timeframe_id, worker_id) where one merged offer contains the timeframe."""
    t = timeframes.select("timeframe_id", F.col("start_ts").alias("t_start"), F.col("end_ts").alias("t_end"))
    hits = containing_join(t, merged_offers, [], ("t_start", "t_end"), ("start_ts", "end_ts"),
                           inner_hint=broadcast_if_small)
    return hits.select("timeframe_id", "worker_id").distinct()


def declared_free_pairs(timeframes: DataFrame, merged_offers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct (timeframe_id, worker_id) where the worker offered the whole timeframe and has no booking in it."""
    return offered_pairs(timeframes, merged_offers).join(busy_pairs(bookings, timeframes),
                                                         ["timeframe_id", "worker_id"], "left_anti")


def declared_available_workers(workers: DataFrame, timeframes: DataFrame, merged_offers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per timeframe, every worker who offered all of it and has no booking overlapping it."""
    free = declared_free_pairs(timeframes, merged_offers, bookings)
    return free.join(workers.select("worker_id", "name"), "worker_id").select("timeframe_id", "worker_id", "name")


def worker_schedule(planned: DataFrame) -> DataFrame:
    """Number each worker's planned bookings from 1 by start, then shift id."""
    rows = planned.withColumn("_day", F.to_date("start_ts"))
    numbered = sequence_number(rows, ["worker_id"], ["start_ts", "shift_id"], "_day", "shift_no")
    return numbered.select("worker_id", "name", "shift_no", "shift_id", "ward_code", "start_ts", "end_ts")


# Reference answers in DuckDB SQL (default as_of 2024-01-17 12:00, scope 'period'),
# to be wrapped by validate.with_kept.
def interval_union_cte(name: str, source: str) -> str:
    """CTEs defining ``name``: the union of ``source``'s (worker_id, start_ts, end_ts) intervals."""
    return f"""
{name}_flags AS (
  SELECT *, CASE WHEN start_ts <= max(end_ts) OVER (
              PARTITION BY worker_id ORDER BY start_ts, end_ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS is_new
  FROM (SELECT DISTINCT worker_id, start_ts, end_ts FROM {source})),
{name}_runs AS (
  SELECT *, sum(is_new) OVER (PARTITION BY worker_id ORDER BY start_ts, end_ts
                              ROWS UNBOUNDED PRECEDING) AS run FROM {name}_flags),
{name} AS (
  SELECT worker_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts FROM {name}_runs GROUP BY worker_id, run)"""


MERGED_OFFERS_CTE = interval_union_cte("merged_offers", "kept_offers")

CURRENT_SHIFTS_CTE = """
current_shifts AS (
  SELECT * FROM kept_shifts
  WHERE start_ts >= TIMESTAMP '2024-01-15 00:00:00' AND start_ts < TIMESTAMP '2024-01-29 00:00:00'),
planned AS (
  SELECT b.shift_id, b.worker_id, w.name, b.ward_code, b.start_ts, b.end_ts
  FROM bookings b JOIN workers w USING (worker_id)
  WHERE b.shift_id IN (SELECT shift_id FROM current_shifts))"""

AVAILABLE_CTE = """
available AS (
  SELECT t.timeframe_id, w.worker_id, w.name FROM timeframes t, workers w
  WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.worker_id = w.worker_id
                    AND b.start_ts < t.end_ts AND t.start_ts < b.end_ts))"""

DECLARED_CTE = """
declared AS (
  SELECT a.* FROM available a JOIN timeframes t USING (timeframe_id)
  WHERE EXISTS (SELECT 1 FROM merged_offers m WHERE m.worker_id = a.worker_id
                AND m.start_ts <= t.start_ts AND t.end_ts <= m.end_ts))"""

PLANNED_SHIFTS_SQL_BODY = CURRENT_SHIFTS_CTE + "\nSELECT * FROM planned"

OPEN_ROWS_CTE = """
open_rows AS (
SELECT s.shift_id, s.ward_code, s.role, s.start_ts, s.end_ts, s.required_staff,
       count(b.worker_id) AS assigned_staff,
       CAST(s.required_staff - count(b.worker_id) AS BIGINT) AS open_slots
FROM current_shifts s LEFT JOIN bookings b USING (shift_id)
GROUP BY s.shift_id, s.ward_code, s.role, s.start_ts, s.end_ts, s.required_staff
HAVING count(b.worker_id) < s.required_staff)"""

OPEN_SHIFTS_SQL_BODY = CURRENT_SHIFTS_CTE + "," + OPEN_ROWS_CTE + "\nSELECT * FROM open_rows"

AVAILABLE_WORKERS_SQL_BODY = AVAILABLE_CTE + "\nSELECT * FROM available"

DECLARED_AVAILABLE_WORKERS_SQL_BODY = (
    MERGED_OFFERS_CTE + "," + AVAILABLE_CTE + "," + DECLARED_CTE + "\nSELECT * FROM declared"
)

WORKER_SCHEDULE_SQL_BODY = CURRENT_SHIFTS_CTE + """
SELECT worker_id, name, row_number() OVER (PARTITION BY worker_id ORDER BY start_ts, shift_id) AS shift_no,
       shift_id, ward_code, start_ts, end_ts
FROM planned"""

MERGE_AVAILABILITY_SQL_BODY = MERGED_OFFERS_CTE + "\nSELECT worker_id, start_ts, end_ts FROM merged_offers"

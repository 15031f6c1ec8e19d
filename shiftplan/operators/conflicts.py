"""Conflict and data-quality reports on bookings: double bookings, overstaffing,
orphaned or mismatched assignments and short rest between shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import settings
from ..functions import text
from ..functions.timecols import MICROS_PER_MINUTE, hours_between, micros_between, time_bucket
from .sequences import next_in_sequence, overlap_join


def overlapping_booking_pairs(bookings: DataFrame) -> DataFrame:
    """Pairs of one worker's bookings on different shifts that overlap, ``shift_id < other_shift_id``.

    Columns: ``worker_id, shift_id, other_shift_id, ward_code, other_ward_code,
    start_ts, end_ts, other_start_ts, other_end_ts``.
    """
    a = bookings.select("worker_id", "shift_id", "ward_code", "start_ts", "end_ts")
    b = bookings.select(
        "worker_id", F.col("shift_id").alias("other_shift_id"), F.col("ward_code").alias("other_ward_code"),
        F.col("start_ts").alias("other_start_ts"), F.col("end_ts").alias("other_end_ts"),
    )
    pairs = overlap_join(a, b, ["worker_id"], ("start_ts", "end_ts"), ("other_start_ts", "other_end_ts"))
    return pairs.filter(F.col("shift_id") < F.col("other_shift_id"))


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Every pair of overlapping bookings of one worker, with the overlap in whole minutes."""
    pairs = overlapping_booking_pairs(bookings)
    common = micros_between(F.greatest("start_ts", "other_start_ts"), F.least("end_ts", "other_end_ts"))
    return pairs.select(
        "worker_id", "shift_id", "other_shift_id", "ward_code", "other_ward_code",
        F.floor(common / F.lit(MICROS_PER_MINUTE)).cast("bigint").alias("overlap_minutes"),
    )


def booking_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("shift_id").agg(F.count("*").alias("assigned_staff"))


def overstaffed_shifts(kept_shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Kept shifts with more bookings than required, and the excess."""
    counted = kept_shifts.join(booking_counts(bookings), "shift_id")
    return counted.filter(F.col("assigned_staff") > F.col("required_staff")).select(
        "shift_id", "ward_code", "start_ts", "required_staff",
        F.col("assigned_staff").cast("bigint").alias("assigned_staff"),
        (F.col("assigned_staff") - F.col("required_staff")).cast("bigint").alias("excess"),
    )


def schedule_conflicts(pair_rows: DataFrame) -> DataFrame:
    """Double bookings, overstaffed shifts, and pairs naming unknown shifts or workers.

    ``pair_rows`` is the output of :func:`validate.check_pairs`: distinct pairs
    with their kept shift's columns and a reason.
    """
    booked = pair_rows.filter(F.col("reason").isNull())
    double = overlapping_booking_pairs(booked).select(
        F.lit("double_booked").alias("kind"), "shift_id", "worker_id", "other_shift_id"
    )
    over = (
        booked.groupBy("shift_id", "required_staff")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > F.col("required_staff"))
        .select(
            F.lit("overstaffed").alias("kind"), "shift_id",
            F.lit(None).cast("bigint").alias("worker_id"), F.lit(None).cast("bigint").alias("other_shift_id"),
        )
    )
    unknown = pair_rows.filter(F.col("reason").isNotNull()).select(
        F.col("reason").alias("kind"), "shift_id", "worker_id", F.lit(None).cast("bigint").alias("other_shift_id")
    )
    return double.unionByName(over).unionByName(unknown)


def orphan_assignments(assignments: DataFrame, workers: DataFrame, shift_checks: DataFrame,
                       merged_shifts: DataFrame) -> DataFrame:
    """Pairs of known workers whose shift is absent after the shift edits, with the cause."""
    pairs = (
        assignments.select("shift_id", "worker_id")
        .join(workers.select("worker_id"), "worker_id", "left_semi")
        .join(merged_shifts.select("shift_id"), "shift_id", "left_anti")
        .distinct()
    )
    status = shift_checks.select("shift_id", F.col("reason").alias("_reason"), F.lit(True).alias("_seen"))
    cause = (
        F.when(F.col("_seen").isNull(), "never_existed")
        .when(F.col("_reason").isNull(), "removed_by_edit")
        .otherwise("rejected_shift")
    )
    return pairs.join(status, "shift_id", "left").select("shift_id", "worker_id", cause.alias("cause"))


def role_mismatch_bookings(bookings: DataFrame, workers: DataFrame) -> DataFrame:
    """Bookings whose worker's role differs from the shift's wanted role (trimmed, upper-cased)."""
    w = workers.select("worker_id", F.col("role").alias("worker_role"))
    joined = bookings.select("shift_id", "worker_id", "ward_code", F.col("role").alias("wanted_role")).join(w, "worker_id")
    same = text.code("wanted_role").eqNullSafe(text.code("worker_role"))
    return joined.filter(~same).select("shift_id", "worker_id", "ward_code", "wanted_role", "worker_role")


def rest_gap_violations(bookings: DataFrame, min_rest_hours: float = 11.0) -> DataFrame:
    """Consecutive bookings of one worker with ``0 <= rest < min_rest_hours``."""
    rows = bookings.select("worker_id", "shift_id", "start_ts", "end_ts").withColumn(
        "_bucket", time_bucket("start_ts", settings.SEQUENCE_BUCKET_DAYS)
    )
    paired = next_in_sequence(rows, ["worker_id"], ["start_ts", "shift_id"], ["shift_id"], "_bucket")
    rest = hours_between("end_ts", "next_start_ts")
    return (
        paired.filter(F.col("next_shift_id").isNotNull())
        .withColumn("rest_hours", rest)
        .filter((F.col("rest_hours") >= 0) & (F.col("rest_hours") < F.lit(float(min_rest_hours))))
        .select("worker_id", "shift_id", "next_shift_id", "rest_hours")
    )


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
SCHEDULE_CONFLICTS_SQL_BODY = """
pairs AS (SELECT DISTINCT shift_id, worker_id FROM assignments),
pair_status AS (
  SELECT p.shift_id, p.worker_id, s.start_ts, s.end_ts, s.required_staff,
         s.kept IS NOT NULL AS shift_kept, p.worker_id IN (SELECT worker_id FROM workers) AS worker_known
  FROM pairs p LEFT JOIN (SELECT *, true AS kept FROM kept_shifts) s USING (shift_id)),
booked AS (SELECT * FROM pair_status WHERE shift_kept AND worker_known)
SELECT 'double_booked' AS kind, a.shift_id, a.worker_id, b.shift_id AS other_shift_id
FROM booked a JOIN booked b ON a.worker_id = b.worker_id AND a.shift_id < b.shift_id
  AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
UNION ALL
SELECT 'overstaffed', shift_id, NULL, NULL FROM booked GROUP BY shift_id, required_staff
HAVING count(*) > required_staff
UNION ALL
SELECT 'unknown_shift', shift_id, worker_id, NULL FROM pair_status WHERE NOT shift_kept
UNION ALL
SELECT 'unknown_worker', shift_id, worker_id, NULL FROM pair_status WHERE shift_kept AND NOT worker_known"""

DOUBLE_BOOKINGS_SQL_BODY = """
SELECT a.worker_id, a.shift_id, b.shift_id AS other_shift_id, a.ward_code, b.ward_code AS other_ward_code,
       CAST(floor((epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts)))
                  / 60000000) AS BIGINT) AS overlap_minutes
FROM bookings a JOIN bookings b ON a.worker_id = b.worker_id AND a.shift_id < b.shift_id
  AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts"""

OVERSTAFFED_SHIFTS_SQL_BODY = """
SELECT shift_id, ward_code, start_ts, required_staff, count(*) AS assigned_staff,
       count(*) - required_staff AS excess
FROM bookings GROUP BY shift_id, ward_code, start_ts, required_staff HAVING count(*) > required_staff"""

ORPHAN_ASSIGNMENTS_SQL_BODY = """
pairs AS (SELECT DISTINCT shift_id, worker_id FROM assignments
          WHERE worker_id IN (SELECT worker_id FROM workers)
            AND shift_id NOT IN (SELECT shift_id FROM merged_shifts))
SELECT p.shift_id, p.worker_id,
       CASE WHEN c.shift_id IS NULL THEN 'never_existed'
            WHEN c.reason IS NULL THEN 'removed_by_edit' ELSE 'rejected_shift' END AS cause
FROM pairs p LEFT JOIN shift_checks c USING (shift_id)"""

ROLE_MISMATCH_BOOKINGS_SQL_BODY = """
SELECT b.shift_id, b.worker_id, b.ward_code, b.role AS wanted_role, w.role AS worker_role
FROM bookings b JOIN workers w USING (worker_id)
WHERE upper(regexp_replace(b.role, '^\\s+|\\s+$', '', 'g'))
      IS DISTINCT FROM upper(regexp_replace(w.role, '^\\s+|\\s+$', '', 'g'))"""

REST_GAP_VIOLATIONS_SQL_BODY = """
ordered AS (
  SELECT worker_id, shift_id, end_ts,
         lead(shift_id) OVER w AS next_shift_id, lead(start_ts) OVER w AS next_start
  FROM bookings WINDOW w AS (PARTITION BY worker_id ORDER BY start_ts, shift_id))
SELECT worker_id, shift_id, next_shift_id,
       (epoch_us(next_start) - epoch_us(end_ts)) / 3.6e9 AS rest_hours
FROM ordered
WHERE next_shift_id IS NOT NULL AND (epoch_us(next_start) - epoch_us(end_ts)) / 3.6e9 >= 0
  AND (epoch_us(next_start) - epoch_us(end_ts)) / 3.6e9 < 11"""

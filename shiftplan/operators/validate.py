"""Validation of raw roster tables.

Each check returns one row per distinct input row (exact copies count once)
with a ``reason`` column that is null for a kept row and otherwise names the
first rule the row breaks. Kept rows feed every other job; rejected rows go to
quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import text

SHIFT_COLUMNS = ["shift_id", "ward_code", "role", "start_ts", "end_ts", "required_staff"]


def _flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def validate_shifts(shifts: DataFrame, wards: DataFrame) -> DataFrame:
    """Keep well-formed shifts with normalized ward codes; give others a reason.

    Rows equal in ``shift_id`` are re-sent copies, so one row per ``shift_id``
    is kept. ``wards`` is a reference list and may be broadcast by the caller.
    """
    s = shifts.dropDuplicates(["shift_id"]).withColumn("ward_code", text.code("ward_code"))
    known = wards.select(F.col("ward_code").alias("_ward"), F.lit(True).alias("_ward_known"))
    s = s.join(known, s.ward_code == known._ward, "left")
    start, end, staff = F.col("start_ts"), F.col("end_ts"), F.col("required_staff")
    reason = (
        F.when(start.isNull() | end.isNull() | (end <= start), "bad_interval")
        .when(staff.isNull() | (staff < 1), "bad_required_staff")
        .when(F.col("ward_code").isNull() | F.col("_ward_known").isNull(), "unknown_ward")
    )
    return s.select(
        "shift_id", "ward_code", "role", "start_ts", "end_ts", "required_staff", "created_at",
        "note", reason.alias("reason"),
    )


def check_pairs(assignments: DataFrame, kept_shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Distinct assignment pairs with their kept shift's columns and a reason.

    Shift columns are null when the shift is not kept. Used both for the
    validation report and, filtered to a null reason, as the bookings.
    """
    pairs = assignments.dropDuplicates(["shift_id", "worker_id"])
    carried = [c for c in SHIFT_COLUMNS if c in kept_shifts.columns]
    shifts = kept_shifts.select(*carried, F.lit(True).alias("_shift_kept"))
    joined = pairs.join(shifts, "shift_id", "left").join(
        _flag(workers, "worker_id", "_worker_known"), "worker_id", "left"
    )
    reason = F.when(F.col("_shift_kept").isNull(), "unknown_shift").when(
        F.col("_worker_known").isNull(), "unknown_worker"
    )
    return joined.withColumn("reason", reason).drop("_shift_kept", "_worker_known")


def validate_assignments(assignments: DataFrame, kept_shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """One row per distinct (shift, worker) pair with a reason if it is not a booking."""
    return check_pairs(assignments, kept_shifts.select("shift_id"), workers).select(
        "shift_id", "worker_id", "assigned_at", "reason"
    )


def bookings(assignments: DataFrame, kept_shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Kept assignments with their shift's ward, role, times and required staff."""
    return (
        check_pairs(assignments, kept_shifts, workers)
        .filter(F.col("reason").isNull())
        .select("shift_id", "worker_id", "assigned_at", *SHIFT_COLUMNS[1:])
    )


def validate_availability(availability: DataFrame, workers: DataFrame) -> DataFrame:
    """Keep well-formed offers of known workers; exact copies count once."""
    offers = availability.distinct().join(_flag(workers, "worker_id", "_known"), "worker_id", "left")
    start, end = F.col("start_ts"), F.col("end_ts")
    reason = F.when(F.col("_known").isNull(), "unknown_worker").when(
        start.isNull() | end.isNull() | (end <= start), "bad_interval"
    )
    return offers.select("worker_id", "start_ts", "end_ts", "submitted_at", reason.alias("reason"))


def kept_offers(availability: DataFrame, workers: DataFrame) -> DataFrame:
    return validate_availability(availability, workers).filter(F.col("reason").isNull()).drop("reason")


def check_shift_changes(shift_changes: DataFrame, wards: DataFrame) -> DataFrame:
    """Shift edits with normalized op and ward code, one per seq, and a reason if unusable."""
    e = (
        shift_changes.dropDuplicates(["seq"])
        .withColumn("op", text.op("op"))
        .withColumn("ward_code", text.code("ward_code"))
    )
    known = wards.select(F.col("ward_code").alias("_ward"), F.lit(True).alias("_ward_known"))
    e = e.join(known, e.ward_code == known._ward, "left")
    upsert = F.col("op") == "upsert"
    incomplete = F.lit(False)
    for c in ["ward_code", "role", "start_ts", "end_ts", "required_staff"]:
        incomplete = incomplete | F.col(c).isNull()
    reason = (
        F.when(F.col("op").isNull() | ~F.col("op").isin("upsert", "delete"), "bad_op")
        .when(upsert & incomplete, "incomplete_upsert")
        .when(upsert & (F.col("end_ts") <= F.col("start_ts")), "bad_interval")
        .when(upsert & (F.col("required_staff") < 1), "bad_required_staff")
        .when(upsert & F.col("_ward_known").isNull(), "unknown_ward")
    )
    return e.withColumn("reason", reason).drop("_ward", "_ward_known")


def check_assignment_changes(assignment_changes: DataFrame) -> DataFrame:
    """Assignment edits with normalized op, one per seq, and a reason if unusable."""
    e = assignment_changes.dropDuplicates(["seq"]).withColumn("op", text.op("op"))
    reason = F.when(F.col("op").isNull() | ~F.col("op").isin("upsert", "delete"), "bad_op")
    return e.withColumn("reason", reason)


def usable(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).drop("reason")


def validate_change_logs(shift_changes: DataFrame, assignment_changes: DataFrame, wards: DataFrame) -> DataFrame:
    """Both edit logs in one report: log, seq, normalized op, key and reason."""
    shift_log = check_shift_changes(shift_changes, wards).select(
        F.lit("shift").alias("log"), "seq", "op", "shift_id",
        F.lit(None).cast("bigint").alias("worker_id"), "reason",
    )
    assignment_log = check_assignment_changes(assignment_changes).select(
        F.lit("assignment").alias("log"), "seq", "op", "shift_id", "worker_id", "reason"
    )
    return shift_log.unionByName(assignment_log)


# Reference answers in DuckDB SQL over the raw tables registered as views.
# KEPT_CTES defines the kept rows every other reference query builds on.
KEPT_CTES = r"""
shift_checks AS (
  SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff, created_at, note,
         CASE WHEN start_ts IS NULL OR end_ts IS NULL OR end_ts <= start_ts THEN 'bad_interval'
              WHEN required_staff IS NULL OR required_staff < 1 THEN 'bad_required_staff'
              WHEN ward_code IS NULL OR ward_code NOT IN (SELECT ward_code FROM wards) THEN 'unknown_ward'
         END AS reason
  FROM (SELECT DISTINCT shift_id, upper(regexp_replace(ward_code, '^\s+|\s+$', '', 'g')) AS ward_code,
               role, start_ts, end_ts, required_staff, created_at, note FROM shifts)),
kept_shifts AS (
  SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff, created_at
  FROM shift_checks WHERE reason IS NULL),
pair_checks AS (
  SELECT shift_id, worker_id, assigned_at,
         CASE WHEN shift_id NOT IN (SELECT shift_id FROM kept_shifts) THEN 'unknown_shift'
              WHEN worker_id NOT IN (SELECT worker_id FROM workers) THEN 'unknown_worker' END AS reason
  FROM (SELECT DISTINCT shift_id, worker_id, assigned_at FROM assignments)),
kept_pairs AS (SELECT shift_id, worker_id, assigned_at FROM pair_checks WHERE reason IS NULL),
bookings AS (
  SELECT p.shift_id, p.worker_id, p.assigned_at, s.ward_code, s.role, s.start_ts, s.end_ts,
         s.required_staff
  FROM kept_pairs p JOIN kept_shifts s USING (shift_id)),
offer_checks AS (
  SELECT worker_id, start_ts, end_ts, submitted_at,
         CASE WHEN worker_id NOT IN (SELECT worker_id FROM workers) THEN 'unknown_worker'
              WHEN start_ts IS NULL OR end_ts IS NULL OR end_ts <= start_ts THEN 'bad_interval' END AS reason
  FROM (SELECT DISTINCT * FROM availability)),
kept_offers AS (SELECT worker_id, start_ts, end_ts, submitted_at FROM offer_checks WHERE reason IS NULL),
shift_edit_checks AS (
  SELECT seq, op, shift_id, ward_code, role, start_ts, end_ts, required_staff, changed_at,
         CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
              WHEN op = 'upsert' AND (ward_code IS NULL OR role IS NULL OR start_ts IS NULL
                   OR end_ts IS NULL OR required_staff IS NULL) THEN 'incomplete_upsert'
              WHEN op = 'upsert' AND end_ts <= start_ts THEN 'bad_interval'
              WHEN op = 'upsert' AND required_staff < 1 THEN 'bad_required_staff'
              WHEN op = 'upsert' AND ward_code NOT IN (SELECT ward_code FROM wards) THEN 'unknown_ward'
         END AS reason
  FROM (SELECT DISTINCT seq, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, shift_id,
               upper(regexp_replace(ward_code, '^\s+|\s+$', '', 'g')) AS ward_code, role, start_ts,
               end_ts, required_staff, changed_at FROM shift_changes)),
usable_shift_edits AS (SELECT * EXCLUDE (reason) FROM shift_edit_checks WHERE reason IS NULL),
assignment_edit_checks AS (
  SELECT seq, op, shift_id, worker_id, changed_at, received_at,
         CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op' END AS reason
  FROM (SELECT DISTINCT seq, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, shift_id,
               worker_id, changed_at, received_at FROM assignment_changes)),
usable_assignment_edits AS (SELECT * EXCLUDE (reason) FROM assignment_edit_checks WHERE reason IS NULL)
"""


def with_kept(body: str) -> str:
    """Prefix a reference query with the kept-row CTEs; ``body`` starts with more CTEs or SELECT."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {KEPT_CTES}\n{body}"
    return f"WITH {KEPT_CTES},\n{body}"


VALIDATE_SHIFTS_SQL = with_kept(
    "SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff, created_at, note, reason "
    "FROM shift_checks"
)
VALIDATE_ASSIGNMENTS_SQL = with_kept("SELECT shift_id, worker_id, assigned_at, reason FROM pair_checks")
VALIDATE_AVAILABILITY_SQL = with_kept(
    "SELECT worker_id, start_ts, end_ts, submitted_at, reason FROM offer_checks"
)
VALIDATE_CHANGE_LOGS_SQL = with_kept(
    """SELECT 'shift' AS log, seq, op, shift_id, CAST(NULL AS BIGINT) AS worker_id, reason
FROM shift_edit_checks
UNION ALL
SELECT 'assignment', seq, op, shift_id, worker_id, reason FROM assignment_edit_checks"""
)

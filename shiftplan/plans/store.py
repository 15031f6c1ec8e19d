"""Period-store jobs: backfill, save one period, read a range back, refresh after edits,
and the fortnightly refresh that ties the roster jobs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import settings
from ..functions.timecols import period_id
from ..operators import merge, periods, validate, views
from ..operators.validate import SHIFT_COLUMNS
from ..roster import Roster
from ..session import new_run_dir
from ..sources import store as period_store
from ..sources.tables import read_table_at, write_checked, write_table
from .edits import merged_assignments, write_merged_shifts


def _fresh_store(spark: SparkSession, r: Roster, store: str | None) -> str:
    """``store`` as given, or a new store backfilled with the kept roster."""
    if store is not None:
        return store
    path = new_run_dir(spark, "period-store")
    period_store.write_store(r.kept_shifts(), r.kept_pairs(), path, r.anchor)
    return path


def _stored_with_counts(shifts: DataFrame, pairs: DataFrame) -> DataFrame:
    return merge.with_assigned_staff(shifts, pairs.select("shift_id", "worker_id"))


def backfill_period_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write every period of the kept roster as its own partition; report per-period counts.

    The counts are read back from the store, so they describe what was written.
    """
    r = Roster(spark, data_dir)
    path = store or new_run_dir(spark, "period-store")
    period_store.write_store(r.kept_shifts(), r.kept_pairs(), path, r.anchor)
    return period_store.period_counts(
        period_store.read_store(spark, path, "shifts"), period_store.read_store(spark, path, "assignments")
    )


def save_period(spark: SparkSession, data_dir: str, period: int = settings.PERIOD,
                store: str | None = None) -> DataFrame:
    """Replace period ``period`` of the store with the kept roster's shifts and bookings of it.

    Without ``store`` a new store is backfilled first, so the other periods
    exist and are left as they were. Returns the period read back from the
    store, with each shift's stored booking count.
    """
    r = Roster(spark, data_dir)
    path = _fresh_store(spark, r, store)
    shifts = r.kept_shifts(periods.starts_in_period(period, r.anchor))
    period_store.replace_periods(spark, shifts, r.kept_pairs(shifts), path, [period], r.anchor)
    shifts, pairs = period_store.read_periods(spark, path, period, period, r.anchor)
    return _stored_with_counts(shifts, pairs).select(
        "shift_id", "ward_code", "start_ts", "end_ts", "required_staff", "period_id", "assigned_staff"
    )


def read_period_range(spark: SparkSession, data_dir: str, first: int = 0, last: int = 1,
                      store: str | None = None) -> DataFrame:
    """Stored shifts of periods ``first..last`` with their stored booking counts.

    Only the requested period folders are scanned (partition filters), and
    the query fails if a shift is stored in a period it does not start in.
    """
    r = Roster(spark, data_dir)
    path = _fresh_store(spark, r, store)
    shifts, pairs = period_store.read_periods(spark, path, first, last, r.anchor)
    return _stored_with_counts(shifts, pairs).select(
        "shift_id", "period_id", "ward_code", "start_ts", "end_ts", "required_staff", "assigned_staff"
    )


def touched_periods(before_shifts: DataFrame, before_pairs: DataFrame, after_shifts: DataFrame,
                    after_pairs: DataFrame, anchor=settings.ANCHOR) -> DataFrame:
    """Periods whose stored content differs between two roster states.

    A period is touched when a shift starting in it before or after was
    added, removed, moved or changed, or when its set of assignments changed. A pair
    that was released and taken again is another assignment.
    """
    cols = SHIFT_COLUMNS[1:]
    b = before_shifts.select("shift_id", F.struct(*cols).alias("_b"))
    a = after_shifts.select("shift_id", F.struct(*cols).alias("_a"))
    changed = b.join(a, "shift_id", "full").filter(~F.col("_b").eqNullSafe(F.col("_a")))
    shift_periods = changed.select(
        F.explode(F.array(period_id(F.col("_b.start_ts"), anchor), period_id(F.col("_a.start_ts"), anchor)))
        .alias("period_id")
    )
    pair = ["shift_id", "worker_id"]
    bp = before_pairs.select(*pair, F.lit(True).alias("_in_b"), F.col("assigned_at").alias("_b_at"))
    ap = after_pairs.select(*pair, F.lit(True).alias("_in_a"), F.col("assigned_at").alias("_a_at"))
    diff = bp.join(ap, pair, "full").filter(
        F.col("_in_b").isNull() | F.col("_in_a").isNull() | ~F.col("_b_at").eqNullSafe(F.col("_a_at")))
    starts = before_shifts.select("shift_id", F.col("start_ts").alias("_bs")).join(
        after_shifts.select("shift_id", F.col("start_ts").alias("_as")), "shift_id", "full"
    )
    pair_periods = diff.join(starts, "shift_id").select(
        F.explode(F.array(
            F.when(F.col("_in_b"), period_id("_bs", anchor)), F.when(F.col("_in_a"), period_id("_as", anchor))
        )).alias("period_id")
    )
    return shift_periods.unionByName(pair_periods).filter(F.col("period_id").isNotNull()).distinct()


def incremental_period_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge both edit logs and rewrite only the stored periods whose content changed.

    The merged state is written once to a run folder, so the diff, the
    rewrite and the report all read the same materialized rows. Returns the
    touched periods with their counts after the refresh, read from the store.
    """
    r = Roster(spark, data_dir)
    path = _fresh_store(spark, r, store)
    run = new_run_dir(spark, "incremental-refresh")
    after_shifts, after_pairs = merged_roster(r, run)
    touched = touched_periods(r.kept_shifts(), r.kept_pairs(), after_shifts, after_pairs, r.anchor)
    # One row per touched period: at most the number of periods the data spans.
    ids = [row.period_id for row in touched.collect()]
    period_store.replace_periods(spark, after_shifts, after_pairs, path, ids, r.anchor)
    stored = period_store.period_counts(
        period_store.read_store(spark, path, "shifts").filter(F.col("period_id").isin(ids)),
        period_store.read_store(spark, path, "assignments").filter(F.col("period_id").isin(ids)),
    )
    report = spark.createDataFrame([(p,) for p in ids], "period_id int")
    return report.join(stored, "period_id", "left").select(
        "period_id",
        F.coalesce("shifts", F.lit(0)).cast("bigint").alias("shifts"),
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
    )


def merged_roster(r: Roster, run: str) -> tuple[DataFrame, DataFrame]:
    """Kept roster after the shift edits and then the assignment edits, written to ``run``.

    Writing the state cuts its lineage: later steps read Parquet, and a lost
    executor never forces the merges to be recomputed.
    """
    shifts = write_merged_shifts(r, f"{run}/shifts")
    return shifts, merged_assignments(r, shifts, f"{run}/assignments")


def period_status(shifts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per period: shifts, bookings, open shifts and open slots."""
    counted = merge.with_assigned_staff(shifts, pairs)
    short = F.greatest(F.col("required_staff") - F.col("assigned_staff"), F.lit(0))
    return counted.groupBy("period_id").agg(
        F.count("*").cast("bigint").alias("shifts"),
        F.sum("assigned_staff").cast("bigint").alias("assignments"),
        F.count_if(F.col("assigned_staff") < F.col("required_staff")).cast("bigint").alias("open_shifts"),
        F.sum(short).cast("bigint").alias("open_slots"),
    )


def biweekly_schedule_refresh(spark: SparkSession, data_dir: str, period: int = settings.PERIOD,
                              id_offset: int = settings.ID_OFFSET, store: str | None = None,
                              as_of=settings.AS_OF) -> DataFrame:
    """The fortnightly job.

    1. Validate shifts, assignments and both edit logs, writing curated tables and quarantines.
    2. Merge the shift edits, then the assignment edits.
    3. Draft period ``period + 1`` from ``period`` and upsert the drafts as
       shifts (an existing id is replaced; its bookings stay).
    4. Save both periods to the period store.
    5. Register the three roster views over the final state.

    Returns one row per saved period, counted from the store.
    """
    r = Roster(spark, data_dir)
    run = new_run_dir(spark, "biweekly-refresh")
    write_checked(spark, r.shift_checks(), f"{run}/checked/shifts")
    write_checked(spark, r.pair_checks(), f"{run}/checked/assignments")
    write_checked(spark, r.shift_edit_checks(), f"{run}/checked/shift_changes")
    write_checked(spark, r.assignment_edit_checks(), f"{run}/checked/assignment_changes")
    merged_shifts, merged_pairs = merged_roster(r, f"{run}/merged")

    drafts = periods.roll_forward_period(merged_shifts.filter(periods.starts_in_period(period, r.anchor)), id_offset)
    final_shifts = merged_shifts.select(*SHIFT_COLUMNS).join(drafts.select("shift_id"), "shift_id", "left_anti")
    final_shifts = final_shifts.unionByName(drafts)
    write_table(final_shifts, f"{run}/final/shifts")
    final_shifts = read_table_at(spark, f"{run}/final/shifts")
    final_pairs = merged_pairs.join(final_shifts.select("shift_id"), "shift_id", "left_semi")

    path = store or new_run_dir(spark, "period-store")
    saved = [period, period + 1]
    period_store.replace_periods(spark, final_shifts, final_pairs, path, saved, r.anchor)

    current = final_shifts.filter(views.scope_predicate(as_of, "period", r.anchor))
    register_roster_views(r, current, final_shifts, final_pairs)

    shifts, pairs = period_store.read_periods(spark, path, period, period + 1, r.anchor)
    report = spark.createDataFrame([(p,) for p in saved], "period_id int")
    zero = F.lit(0).cast("bigint")
    return report.join(period_status(shifts, pairs.select("shift_id", "worker_id")), "period_id", "left").select(
        "period_id", *[F.coalesce(c, zero).alias(c) for c in ("shifts", "assignments", "open_shifts", "open_slots")]
    )


def register_roster_views(r: Roster, current: DataFrame, shifts: DataFrame, pairs: DataFrame) -> None:
    """Register planned_shifts, open_shifts and available_workers over a roster state."""
    views.planned_shifts(current, pairs, r.workers).createOrReplaceTempView("planned_shifts")
    views.open_shifts(current, pairs, r.workers).createOrReplaceTempView("open_shifts")
    booked = validate.bookings(pairs, shifts, r.workers)
    views.available_workers(r.workers, r.timeframes, booked).createOrReplaceTempView("available_workers")


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
def _counted_kept(where: str) -> str:
    return f"""
SELECT s.shift_id, s.ward_code, s.start_ts, s.end_ts, s.required_staff,
       {periods.period_sql('s.start_ts')} AS period_id, count(p.worker_id) AS assigned_staff
FROM kept_shifts s LEFT JOIN kept_pairs p USING (shift_id)
WHERE {where}
GROUP BY s.shift_id, s.ward_code, s.start_ts, s.end_ts, s.required_staff"""


SAVE_PERIOD_SQL_BODY = _counted_kept(f"{periods.period_sql('s.start_ts')} = 1")

READ_PERIOD_RANGE_SQL_BODY = f"""
SELECT shift_id, period_id, ward_code, start_ts, end_ts, required_staff, assigned_staff
FROM ({_counted_kept(f"{periods.period_sql('s.start_ts')} BETWEEN 0 AND 1")})"""

BACKFILL_PERIOD_STORE_SQL_BODY = f"""
SELECT period_id, CAST(count(*) AS BIGINT) AS shifts, CAST(sum(assigned_staff) AS BIGINT) AS assignments
FROM ({_counted_kept("TRUE")})
GROUP BY period_id"""

_SAME_SHIFT = """(a.ward_code IS NOT DISTINCT FROM b.ward_code AND a.role IS NOT DISTINCT FROM b.role
        AND a.start_ts = b.start_ts AND a.end_ts = b.end_ts AND a.required_staff = b.required_staff)"""

INCREMENTAL_PERIOD_REFRESH_SQL_BODY = merge.MERGED_SHIFTS_CTE + f""",
touched AS (
  SELECT {periods.period_sql('b.start_ts')} AS period_id
  FROM kept_shifts b LEFT JOIN merged_shifts a ON a.shift_id = b.shift_id
  WHERE a.shift_id IS NULL OR NOT {_SAME_SHIFT}
  UNION
  SELECT {periods.period_sql('a.start_ts')}
  FROM merged_shifts a LEFT JOIN kept_shifts b ON a.shift_id = b.shift_id
  WHERE b.shift_id IS NULL OR NOT {_SAME_SHIFT}
  UNION
  SELECT {periods.period_sql('s.start_ts')}
  FROM kept_pairs p JOIN kept_shifts s USING (shift_id)
  WHERE NOT EXISTS (SELECT 1 FROM merged_pairs m WHERE m.shift_id = p.shift_id AND m.worker_id = p.worker_id)
  UNION
  SELECT {periods.period_sql('s.start_ts')}
  FROM merged_pairs p JOIN merged_shifts s USING (shift_id)
  WHERE NOT EXISTS (SELECT 1 FROM kept_pairs k WHERE k.shift_id = p.shift_id AND k.worker_id = p.worker_id)),
after_counts AS (
  SELECT {periods.period_sql('s.start_ts')} AS period_id, count(DISTINCT s.shift_id) AS shifts,
         count(p.worker_id) AS assignments
  FROM merged_shifts s LEFT JOIN merged_pairs p USING (shift_id)
  GROUP BY 1)
SELECT t.period_id, CAST(coalesce(c.shifts, 0) AS BIGINT) AS shifts,
       CAST(coalesce(c.assignments, 0) AS BIGINT) AS assignments
FROM touched t LEFT JOIN after_counts c USING (period_id)"""

BIWEEKLY_SCHEDULE_REFRESH_SQL_BODY = merge.MERGED_SHIFTS_CTE + f""",
drafts AS (
  SELECT shift_id + 20000000000 AS shift_id, ward_code, role, start_ts + INTERVAL 14 DAY AS start_ts,
         end_ts + INTERVAL 14 DAY AS end_ts, required_staff
  FROM merged_shifts WHERE {periods.period_sql('start_ts')} = 1),
final_shifts AS (
  SELECT * FROM merged_shifts WHERE shift_id NOT IN (SELECT shift_id FROM drafts)
  UNION ALL
  SELECT * FROM drafts),
counted AS (
  SELECT f.shift_id, {periods.period_sql('f.start_ts')} AS period_id, f.required_staff,
         count(p.worker_id) AS booked
  FROM final_shifts f LEFT JOIN merged_pairs p USING (shift_id)
  GROUP BY f.shift_id, f.start_ts, f.required_staff),
saved(period_id) AS (VALUES (1), (2))
SELECT v.period_id, CAST(count(c.shift_id) AS BIGINT) AS shifts,
       CAST(coalesce(sum(c.booked), 0) AS BIGINT) AS assignments,
       CAST(count(CASE WHEN c.booked < c.required_staff THEN 1 END) AS BIGINT) AS open_shifts,
       CAST(coalesce(sum(greatest(c.required_staff - c.booked, 0)), 0) AS BIGINT) AS open_slots
FROM saved v LEFT JOIN counted c USING (period_id)
GROUP BY v.period_id"""

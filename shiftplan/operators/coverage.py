"""Ward-level staffing reports: daily and hourly coverage, fill rates, shift
patterns and the period roster grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from .. import settings
from ..functions.timecols import (
    MICROS_PER_HOUR, add_micros, hours_between, hours_from_micros, iso_weekday, micros_between,
    ntz, period_bounds, period_end, period_id,
)
from .sequences import top_k_per_group


def shift_staffing(kept_shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Kept shifts with ``booked`` (their number of bookings, 0 if none)."""
    counts = bookings.groupBy("shift_id").agg(F.count("*").alias("booked"))
    return kept_shifts.join(counts, "shift_id", "left").withColumn(
        "booked", F.coalesce("booked", F.lit(0)).cast("bigint")
    )


def _open(staffed: DataFrame):
    return F.greatest(F.col("required_staff") - F.col("booked"), F.lit(0)).cast("bigint")


def daily_ward_headcount(kept_shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per ward and start date: shifts, staff required, distinct people booked, unfilled slots."""
    staffed = shift_staffing(kept_shifts, bookings).withColumn("work_date", F.to_date("start_ts"))
    per_day = staffed.groupBy("ward_code", "work_date").agg(
        F.count("*").alias("shifts"),
        F.sum("required_staff").cast("bigint").alias("required_total"),
        F.sum(_open(staffed)).cast("bigint").alias("unfilled_slots"),
    )
    people = (
        bookings.select("ward_code", F.to_date("start_ts").alias("work_date"), "worker_id")
        .distinct()
        .groupBy("ward_code", "work_date")
        .agg(F.count("*").alias("booked_workers"))
    )
    return per_day.join(people, ["ward_code", "work_date"], "left").select(
        "ward_code", "work_date", "shifts", "required_total",
        F.coalesce("booked_workers", F.lit(0)).cast("bigint").alias("booked_workers"), "unfilled_slots",
    )


def rolling_open_slots_7d(headcount: DataFrame) -> DataFrame:
    """Trailing seven-day unfilled slots and shifts per ward, on each day with shifts.

    The window runs over one row per ward and day.
    """
    day_no = F.datediff(F.col("work_date"), F.lit(dt.date(1970, 1, 1)))
    week = Window.partitionBy("ward_code").orderBy(day_no).rangeBetween(-6, 0)
    return headcount.select(
        "ward_code", "work_date",
        F.sum("unfilled_slots").over(week).cast("bigint").alias("open_7d"),
        F.sum("shifts").over(week).cast("bigint").alias("shifts_7d"),
    )


def period_fill_summary(kept_shifts: DataFrame, bookings: DataFrame,
                        anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Per ward and period: shifts, required, filled (extra people not counted), open, fill rate."""
    staffed = shift_staffing(kept_shifts, bookings).withColumn("period_id", period_id("start_ts", anchor))
    filled = F.least(F.col("booked"), F.col("required_staff").cast("bigint"))
    return (
        staffed.groupBy("ward_code", "period_id")
        .agg(
            F.count("*").alias("shifts"),
            F.sum("required_staff").cast("bigint").alias("required_slots"),
            F.sum(filled).cast("bigint").alias("filled_slots"),
        )
        .withColumn("open_slots", F.col("required_slots") - F.col("filled_slots"))
        .withColumn("fill_rate", F.col("filled_slots") / F.col("required_slots"))
    )


def period_kpi_report(kept_shifts: DataFrame, bookings: DataFrame, double_pairs: DataFrame,
                      anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """One line per period with shifts, bookings, people, fill, open, overstaffed and double bookings.

    ``double_pairs`` holds (shift_id, other_shift_id) pairs of overlapping
    bookings with ``shift_id`` the lower id; each counts in that shift's period.
    """
    staffed = shift_staffing(kept_shifts, bookings).withColumn("period_id", period_id("start_ts", anchor))
    filled = F.least(F.col("booked"), F.col("required_staff").cast("bigint"))
    shift_side = staffed.groupBy("period_id").agg(
        F.count("*").alias("shifts"),
        F.sum("booked").cast("bigint").alias("bookings"),
        F.sum("required_staff").cast("bigint").alias("required_slots"),
        F.sum(filled).cast("bigint").alias("filled_slots"),
        F.count(F.when(F.col("booked") < F.col("required_staff"), 1)).alias("open_shifts"),
        F.count(F.when(F.col("booked") > F.col("required_staff"), 1)).alias("overstaffed_shifts"),
    )
    people = (
        bookings.select(period_id("start_ts", anchor).alias("period_id"), "worker_id")
        .distinct()
        .groupBy("period_id")
        .agg(F.count("*").alias("workers_booked"))
    )
    doubles = (
        double_pairs.select("shift_id")
        .join(staffed.select("shift_id", "period_id"), "shift_id")
        .groupBy("period_id")
        .agg(F.count("*").alias("double_bookings"))
    )
    return (
        shift_side.join(people, "period_id", "left")
        .join(doubles, "period_id", "left")
        .select(
            "period_id", "shifts", "bookings",
            F.coalesce("workers_booked", F.lit(0)).cast("bigint").alias("workers_booked"),
            "required_slots", "filled_slots",
            (F.col("filled_slots") / F.col("required_slots")).alias("fill_rate"),
            "open_shifts", "overstaffed_shifts",
            F.coalesce("double_bookings", F.lit(0)).cast("bigint").alias("double_bookings"),
        )
    )


def open_slot_hours_by_role(kept_shifts: DataFrame, bookings: DataFrame,
                            anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Unfilled slots and slot-hours per wanted role and period."""
    staffed = shift_staffing(kept_shifts, bookings).withColumn("period_id", period_id("start_ts", anchor))
    staffed = staffed.withColumn("_open", _open(staffed)).filter(F.col("_open") > 0)
    return (
        staffed.groupBy("role", "period_id")
        .agg(
            F.count("*").alias("open_shifts"),
            F.sum("_open").cast("bigint").alias("open_slots"),
            F.sum(F.col("_open") * micros_between("start_ts", "end_ts")).alias("_micros"),
        )
        .select("role", "period_id", "open_shifts", "open_slots", hours_from_micros("_micros").alias("open_slot_hours"))
    )


def shift_duration_distribution(kept_shifts: DataFrame) -> DataFrame:
    """Shift lengths per ward and wanted role: count, min, max, mean and over twelve hours."""
    m = micros_between("start_ts", "end_ts")
    return (
        kept_shifts.withColumn("_m", m)
        .groupBy("ward_code", "role")
        .agg(
            F.count("*").alias("shifts"), F.min("_m").alias("_min"), F.max("_m").alias("_max"),
            F.sum("_m").alias("_sum"),
            F.count(F.when(F.col("_m") > F.lit(12 * 3_600_000_000), 1)).alias("over_12"),
        )
        .select(
            "ward_code", "role", "shifts", hours_from_micros("_min").alias("min_hours"),
            hours_from_micros("_max").alias("max_hours"),
            (F.col("_sum") / F.col("shifts") / F.lit(MICROS_PER_HOUR)).alias("mean_hours"), "over_12",
        )
    )


def shift_templates(kept_shifts: DataFrame, anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Recurring (ward, role, weekday, start time, length) patterns with counts and typical staff."""
    pattern = ["ward_code", "role", "weekday", "start_time", "hours"]
    rows = kept_shifts.select(
        "ward_code", "role", iso_weekday("start_ts").alias("weekday"),
        F.format_string("%02d:%02d", F.hour("start_ts"), F.minute("start_ts")).alias("start_time"),
        hours_between("start_ts", "end_ts").alias("hours"),
        period_id("start_ts", anchor).alias("period_id"), "required_staff",
    )
    counts = rows.groupBy(*pattern).agg(F.count("*").alias("shifts"), F.count_distinct("period_id").alias("periods"))
    by_staff = rows.groupBy(*pattern, "required_staff").agg(F.count("*").alias("_n"))
    typical = by_staff.groupBy(*pattern).agg(
        F.max_by("required_staff", F.struct(F.col("_n"), -F.col("required_staff"))).alias("typical_staff")
    )
    return counts.join(typical, pattern).select(*pattern, "shifts", "periods", "typical_staff")


def period_boundary_shifts(kept_shifts: DataFrame, anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Shifts whose last instant lies in a later period than their start, split at the boundary."""
    rows = kept_shifts.withColumn("period_id", period_id("start_ts", anchor)).filter(
        period_id(add_micros("end_ts", -1), anchor) > F.col("period_id")
    )
    end_date = period_end("period_id", anchor)
    boundary = F.make_timestamp_ntz(F.year(end_date), F.month(end_date), F.dayofmonth(end_date), F.lit(0), F.lit(0), F.lit(0))
    return rows.withColumn("boundary", boundary).select(
        "shift_id", "period_id", "boundary",
        hours_between("start_ts", "boundary").alias("hours_before"),
        hours_between("boundary", "end_ts").alias("hours_after"),
    )


def hourly_coverage(near_shifts: DataFrame, bookings: DataFrame, period: int = settings.PERIOD,
                    anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Per ward and clock hour of ``period``: staff required and staff booked on shifts overlapping it.

    ``near_shifts`` may be any superset of the kept shifts overlapping the
    period; each shift is expanded into the hours it touches inside the period.
    """
    lo, hi = period_bounds(period, anchor)
    p_start, p_end = ntz(lo), ntz(hi)
    s = near_shifts.filter((F.col("start_ts") < p_end) & (F.col("end_ts") > p_start))
    staffed = shift_staffing(s, bookings)
    first = F.floor(micros_between(p_start, F.greatest("start_ts", p_start)) / F.lit(MICROS_PER_HOUR))
    last = F.floor((micros_between(p_start, F.least("end_ts", p_end)) - 1) / F.lit(MICROS_PER_HOUR))
    hours = staffed.withColumn("_h", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return (
        hours.groupBy("ward_code", "_h")
        .agg(F.sum("required_staff").cast("bigint").alias("required_on"), F.sum("booked").cast("bigint").alias("staff_on"))
        .filter((F.col("required_on") > 0) | (F.col("staff_on") > 0))
        .select("ward_code", F.timestamp_add("HOUR", F.col("_h"), p_start).alias("hour_start"), "required_on", "staff_on")
    )


def understaffed_hours(coverage: DataFrame) -> DataFrame:
    """Per ward: hours short of staff, missing person-hours and the worst (earliest) hour."""
    short = coverage.withColumn("_short", F.col("required_on") - F.col("staff_on")).filter(F.col("_short") > 0)
    return short.groupBy("ward_code").agg(
        F.count("*").alias("short_hours"),
        F.sum("_short").cast("bigint").alias("missing_staff_hours"),
        F.min_by("hour_start", F.struct(-F.col("_short"), F.col("hour_start"))).alias("worst_hour"),
    )


def ward_roster_grid(period_bookings: DataFrame, period: int = settings.PERIOD,
                     anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Ward-by-person grid of booked hours for each of the period's fourteen days.

    A conditional sum per day replaces a pivot, so the grid is one
    partially-aggregated group-by with fixed columns.
    """
    lo, _ = period_bounds(period, anchor)
    day = F.datediff(F.to_date("start_ts"), F.lit(lo.date())) + 1
    m = micros_between("start_ts", "end_ts")
    sums = [
        F.sum(F.when(day == d, m).otherwise(F.lit(0).cast("bigint"))).alias(f"_d{d}")
        for d in range(1, settings.PERIOD_DAYS + 1)
    ]
    grid = period_bookings.groupBy("ward_code", "worker_id").agg(*sums)
    days = [hours_from_micros(f"_d{d}").alias(f"day_{d:02d}") for d in range(1, settings.PERIOD_DAYS + 1)]
    grid = grid.select("ward_code", "worker_id", *days)
    total = F.col("day_01")
    for d in range(2, settings.PERIOD_DAYS + 1):
        total = total + F.col(f"day_{d:02d}")
    return grid.withColumn("total_hours", total)


def fill_lead_time(kept_shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """For fully staffed shifts: when the last needed booking came, relative to start and posting.

    The required_staff-th earliest ``assigned_at`` per shift is found with an
    exact two-level top-k, so a shift with very many bookings is still split.
    """
    staffed = shift_staffing(kept_shifts, bookings).filter(F.col("booked") >= F.col("required_staff"))
    picks = bookings.select("shift_id", "worker_id", "assigned_at").join(
        staffed.select("shift_id", "required_staff"), "shift_id"
    )
    ranked = top_k_per_group(
        picks, ["shift_id"], [F.col("assigned_at").asc(), F.col("worker_id").asc()],
        F.col("required_staff"), ["worker_id"], rank_name="_rank",
    )
    filled = ranked.filter(F.col("_rank") == F.col("required_staff")).select("shift_id", F.col("assigned_at").alias("filled_at"))
    return staffed.join(filled, "shift_id").select(
        "shift_id", "ward_code", "filled_at",
        hours_between("filled_at", "start_ts").alias("lead_hours"),
        hours_between("created_at", "filled_at").alias("posted_hours"),
    )


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
def _p(ts: str) -> str:
    return f"CAST(floor(date_diff('day', DATE '2024-01-01', CAST({ts} AS DATE)) / 14) AS INTEGER)"


STAFFED_CTE = """
staffed AS (
  SELECT s.*, coalesce(c.n, 0) AS booked
  FROM kept_shifts s LEFT JOIN (SELECT shift_id, count(*) AS n FROM bookings GROUP BY 1) c USING (shift_id))"""

HEADCOUNT_CTE = STAFFED_CTE + """,
per_day AS (
  SELECT ward_code, CAST(start_ts AS DATE) AS work_date, count(*) AS shifts,
         CAST(sum(required_staff) AS BIGINT) AS required_total,
         CAST(sum(greatest(required_staff - booked, 0)) AS BIGINT) AS unfilled_slots
  FROM staffed GROUP BY 1, 2),
day_people AS (
  SELECT ward_code, CAST(start_ts AS DATE) AS work_date, count(DISTINCT worker_id) AS booked_workers
  FROM bookings GROUP BY 1, 2),
headcount AS (
  SELECT p.ward_code, p.work_date, p.shifts, p.required_total,
         coalesce(q.booked_workers, 0) AS booked_workers, p.unfilled_slots
  FROM per_day p LEFT JOIN day_people q USING (ward_code, work_date))"""

DAILY_WARD_HEADCOUNT_SQL_BODY = HEADCOUNT_CTE + "\nSELECT * FROM headcount"

ROLLING_OPEN_SLOTS_7D_SQL_BODY = HEADCOUNT_CTE + """
SELECT ward_code, work_date, CAST(sum(unfilled_slots) OVER w AS BIGINT) AS open_7d,
       CAST(sum(shifts) OVER w AS BIGINT) AS shifts_7d
FROM headcount
WINDOW w AS (PARTITION BY ward_code ORDER BY work_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

PERIOD_FILL_SUMMARY_SQL_BODY = STAFFED_CTE + f""",
sums AS (
  SELECT ward_code, {_p('start_ts')} AS period_id, count(*) AS shifts,
         CAST(sum(required_staff) AS BIGINT) AS required_slots,
         CAST(sum(least(booked, required_staff)) AS BIGINT) AS filled_slots
  FROM staffed GROUP BY 1, 2)
SELECT ward_code, period_id, shifts, required_slots, filled_slots, required_slots - filled_slots AS open_slots,
       filled_slots / required_slots AS fill_rate
FROM sums"""

PERIOD_KPI_REPORT_SQL_BODY = STAFFED_CTE + f""",
per_period AS (
  SELECT {_p('start_ts')} AS period_id, count(*) AS shifts, CAST(sum(booked) AS BIGINT) AS bookings,
         CAST(sum(required_staff) AS BIGINT) AS required_slots,
         CAST(sum(least(booked, required_staff)) AS BIGINT) AS filled_slots,
         count(*) FILTER (WHERE booked < required_staff) AS open_shifts,
         count(*) FILTER (WHERE booked > required_staff) AS overstaffed_shifts
  FROM staffed GROUP BY 1),
period_people AS (
  SELECT {_p('start_ts')} AS period_id, count(DISTINCT worker_id) AS workers_booked FROM bookings GROUP BY 1),
doubles AS (
  SELECT {_p('s.start_ts')} AS period_id, count(*) AS double_bookings
  FROM (SELECT a.shift_id FROM bookings a JOIN bookings b ON a.worker_id = b.worker_id
          AND a.shift_id < b.shift_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts) d
  JOIN kept_shifts s USING (shift_id) GROUP BY 1)
SELECT p.period_id, p.shifts, p.bookings, coalesce(q.workers_booked, 0) AS workers_booked, p.required_slots,
       p.filled_slots, p.filled_slots / p.required_slots AS fill_rate, p.open_shifts, p.overstaffed_shifts,
       coalesce(d.double_bookings, 0) AS double_bookings
FROM per_period p LEFT JOIN period_people q USING (period_id) LEFT JOIN doubles d USING (period_id)"""

OPEN_SLOT_HOURS_BY_ROLE_SQL_BODY = STAFFED_CTE + f"""
SELECT role, {_p('start_ts')} AS period_id, count(*) AS open_shifts, CAST(sum(o) AS BIGINT) AS open_slots,
       sum(o * (epoch_us(end_ts) - epoch_us(start_ts))) / 3.6e9 AS open_slot_hours
FROM (SELECT *, greatest(required_staff - booked, 0) AS o FROM staffed) WHERE o > 0 GROUP BY 1, 2"""

SHIFT_DURATION_DISTRIBUTION_SQL_BODY = """
SELECT ward_code, role, count(*) AS shifts, min(m) / 3.6e9 AS min_hours, max(m) / 3.6e9 AS max_hours,
       sum(m) / count(*) / 3.6e9 AS mean_hours, count(*) FILTER (WHERE m > 43200000000) AS over_12
FROM (SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS m FROM kept_shifts) GROUP BY 1, 2"""

SHIFT_TEMPLATES_SQL_BODY = f"""
pattern_rows AS (
  SELECT ward_code, role, CAST(isodow(start_ts) AS INTEGER) AS weekday, strftime(start_ts, '%H:%M') AS start_time,
         (epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 AS hours, {_p('start_ts')} AS period_id, required_staff
  FROM kept_shifts),
pattern_counts AS (
  SELECT ward_code, role, weekday, start_time, hours, count(*) AS shifts, count(DISTINCT period_id) AS periods
  FROM pattern_rows GROUP BY ALL),
staff_counts AS (
  SELECT ward_code, role, weekday, start_time, hours, required_staff, count(*) AS n
  FROM pattern_rows GROUP BY ALL),
typical AS (
  SELECT ward_code, role, weekday, start_time, hours, required_staff AS typical_staff FROM staff_counts
  QUALIFY row_number() OVER (PARTITION BY ward_code, role, weekday, start_time, hours
                             ORDER BY n DESC, required_staff) = 1)
SELECT c.ward_code, c.role, c.weekday, c.start_time, c.hours, c.shifts, c.periods, t.typical_staff
FROM pattern_counts c JOIN typical t USING (ward_code, role, weekday, start_time, hours)"""

PERIOD_BOUNDARY_SHIFTS_SQL_BODY = f"""
crossing AS (
  SELECT shift_id, start_ts, end_ts, {_p('start_ts')} AS period_id,
         CAST(DATE '2024-01-01' + INTERVAL (14 * ({_p('start_ts')} + 1)) DAY AS TIMESTAMP) AS boundary
  FROM kept_shifts WHERE {_p('end_ts - INTERVAL 1 MICROSECOND')} > {_p('start_ts')})
SELECT shift_id, period_id, boundary, (epoch_us(boundary) - epoch_us(start_ts)) / 3.6e9 AS hours_before,
       (epoch_us(end_ts) - epoch_us(boundary)) / 3.6e9 AS hours_after
FROM crossing"""

HOURLY_COVERAGE_CTE = STAFFED_CTE + """,
near AS (SELECT * FROM staffed WHERE start_ts < TIMESTAMP '2024-01-29 00:00:00'
                                 AND end_ts > TIMESTAMP '2024-01-15 00:00:00'),
clock_hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-15 00:00:00', TIMESTAMP '2024-01-28 23:00:00',
                                INTERVAL 1 HOUR)) AS hour_start),
coverage AS (
  SELECT n.ward_code, h.hour_start, CAST(sum(n.required_staff) AS BIGINT) AS required_on,
         CAST(sum(n.booked) AS BIGINT) AS staff_on
  FROM clock_hours h JOIN near n ON n.start_ts < h.hour_start + INTERVAL 1 HOUR AND h.hour_start < n.end_ts
  GROUP BY 1, 2 HAVING sum(n.required_staff) > 0 OR sum(n.booked) > 0)"""

HOURLY_COVERAGE_SQL_BODY = HOURLY_COVERAGE_CTE + "\nSELECT * FROM coverage"

UNDERSTAFFED_HOURS_SQL_BODY = HOURLY_COVERAGE_CTE + """,
short AS (SELECT *, required_on - staff_on AS s FROM coverage WHERE required_on - staff_on > 0),
worst AS (SELECT ward_code, hour_start AS worst_hour FROM short
          QUALIFY row_number() OVER (PARTITION BY ward_code ORDER BY s DESC, hour_start) = 1)
SELECT s.ward_code, count(*) AS short_hours, CAST(sum(s.s) AS BIGINT) AS missing_staff_hours, w.worst_hour
FROM short s JOIN worst w USING (ward_code) GROUP BY s.ward_code, w.worst_hour"""

WARD_ROSTER_GRID_SQL_BODY = (
    """
period_bookings AS (
  SELECT ward_code, worker_id, date_diff('day', DATE '2024-01-15', CAST(start_ts AS DATE)) + 1 AS d,
         epoch_us(end_ts) - epoch_us(start_ts) AS m
  FROM bookings WHERE start_ts >= TIMESTAMP '2024-01-15 00:00:00' AND start_ts < TIMESTAMP '2024-01-29 00:00:00'),
grid AS (
  SELECT ward_code, worker_id, """
    + ", ".join(f"sum(CASE WHEN d = {d} THEN m ELSE 0 END) / 3.6e9 AS day_{d:02d}" for d in range(1, 15))
    + """
  FROM period_bookings GROUP BY 1, 2)
SELECT *, """
    + " + ".join(f"day_{d:02d}" for d in range(1, 15))
    + " AS total_hours FROM grid"
)

FILL_LEAD_TIME_SQL_BODY = STAFFED_CTE + """,
ranked AS (
  SELECT shift_id, assigned_at,
         row_number() OVER (PARTITION BY shift_id ORDER BY assigned_at, worker_id) AS r
  FROM bookings)
SELECT s.shift_id, s.ward_code, r.assigned_at AS filled_at,
       (epoch_us(s.start_ts) - epoch_us(r.assigned_at)) / 3.6e9 AS lead_hours,
       (epoch_us(r.assigned_at) - epoch_us(s.created_at)) / 3.6e9 AS posted_hours
FROM staffed s JOIN ranked r ON r.shift_id = s.shift_id AND r.r = s.required_staff
WHERE s.booked >= s.required_staff"""

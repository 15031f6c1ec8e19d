"""Period placement, drafting and conflict reports over the kept roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import settings
from ..functions.timecols import ntz, period_bounds
from ..operators import availability as avail
from ..operators import conflicts, continuity, coverage, hours, periods, views
from ..operators.validate import check_pairs
from ..roster import Roster
from ..session import new_run_dir
from ..sources.tables import read_table_at, write_table
from .edits import merged_shifts


def shift_periods(spark: SparkSession, data_dir: str, anchor=settings.ANCHOR) -> DataFrame:
    """Every kept shift in its fixed two-week period."""
    r = Roster(spark, data_dir, anchor)
    return periods.shift_periods(r.kept_shifts(), anchor)


def roll_forward_period(spark: SparkSession, data_dir: str, period: int = settings.PERIOD,
                        id_offset: int = settings.ID_OFFSET) -> DataFrame:
    """Draft the next period from period ``period``: copies 14 days later with new ids."""
    r = Roster(spark, data_dir)
    return periods.roll_forward_period(r.kept_shifts(periods.starts_in_period(period, r.anchor)), id_offset)


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double bookings, overstaffed shifts and pairs naming unknown shifts or workers."""
    r = Roster(spark, data_dir)
    return conflicts.schedule_conflicts(check_pairs(r.raw("assignments"), r.kept_shifts(), r.workers))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of overlapping bookings of one person, with the overlap in minutes."""
    return conflicts.double_bookings(Roster(spark, data_dir).bookings())


def overstaffed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept shifts with more bookings than required."""
    r = Roster(spark, data_dir)
    return conflicts.overstaffed_shifts(r.kept_shifts(), r.bookings())


def orphan_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments whose shift is gone after the shift edits, or never existed."""
    r = Roster(spark, data_dir)
    shifts = merged_shifts(r)
    return conflicts.orphan_assignments(r.raw("assignments"), r.workers, r.shift_checks(), shifts)


def role_mismatch_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose worker's role differs from the shift's wanted role."""
    r = Roster(spark, data_dir)
    return conflicts.role_mismatch_bookings(r.bookings(), r.workers)


def rest_gap_violations(spark: SparkSession, data_dir: str, min_rest_hours: float = 11.0) -> DataFrame:
    """Consecutive bookings of one person with too little rest between them."""
    return conflicts.rest_gap_violations(Roster(spark, data_dir).bookings(), min_rest_hours)


# Workload -----------------------------------------------------------------


def worker_period_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked shifts and hours per person per period."""
    return hours.worker_period_hours(Roster(spark, data_dir).bookings())


def overtime_workers(spark: SparkSession, data_dir: str, full_time_hours: float = 80.0) -> DataFrame:
    """People booked beyond their contracted share of full time in a period."""
    r = Roster(spark, data_dir)
    return hours.overtime_workers(hours.worker_period_hours(r.bookings()), r.workers, full_time_hours)


def night_shift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time hours (23:00-07:00) per person per period."""
    return hours.night_shift_load(Roster(spark, data_dir).bookings())


def top_busiest_workers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k people with most booked hours in each period."""
    return hours.top_busiest_workers(hours.worker_period_hours(Roster(spark, data_dir).bookings()), k)


def weekend_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each person's bookings that start on a weekend."""
    return hours.weekend_shift_share(Roster(spark, data_dir).bookings())


def worker_shift_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's bookings per ward, share and rank."""
    r = Roster(spark, data_dir)
    return hours.worker_shift_affinity(r.bookings(), r.workers)


def consecutive_work_days(spark: SparkSession, data_dir: str, min_days: int = 6) -> DataFrame:
    """Long runs of consecutive work days per person."""
    return hours.consecutive_work_days(Roster(spark, data_dir).bookings(), min_days)


def worker_hours_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked hours per person over the trailing 28 days, on each work date."""
    return hours.worker_hours_rolling_28d(Roster(spark, data_dir).bookings())


def worker_availability_vs_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered against booked hours per person over rolling 28 days."""
    r = Roster(spark, data_dir)
    return hours.offered_and_booked_28d(r.merged_offers(), r.bookings())


# Ward coverage ------------------------------------------------------------
def daily_ward_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and day: shifts, staff required, people booked and unfilled slots."""
    r = Roster(spark, data_dir)
    return coverage.daily_ward_headcount(r.kept_shifts(), r.bookings())


def rolling_open_slots_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day unfilled slots per ward."""
    r = Roster(spark, data_dir)
    return coverage.rolling_open_slots_7d(coverage.daily_ward_headcount(r.kept_shifts(), r.bookings()))


def period_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and period: slots required, filled and open, and the fill rate."""
    r = Roster(spark, data_dir)
    return coverage.period_fill_summary(r.kept_shifts(), r.bookings())


def period_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline roster measures per period."""
    r = Roster(spark, data_dir)
    b = r.bookings()
    pairs = conflicts.overlapping_booking_pairs(b)
    return coverage.period_kpi_report(r.kept_shifts(), b, pairs)


def open_slot_hours_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled slots and slot-hours per wanted role and period."""
    r = Roster(spark, data_dir)
    return coverage.open_slot_hours_by_role(r.kept_shifts(), r.bookings())


def shift_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift lengths per ward and wanted role."""
    return coverage.shift_duration_distribution(Roster(spark, data_dir).kept_shifts())


def shift_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring shift patterns per ward."""
    return coverage.shift_templates(Roster(spark, data_dir).kept_shifts())


def period_boundary_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts crossing into the next period, with hours on each side."""
    return coverage.period_boundary_shifts(Roster(spark, data_dir).kept_shifts())


def _near_period(r: Roster, period: int):
    lo, hi = period_bounds(period, r.anchor)
    return (F.col("start_ts") < ntz(hi)) & (F.col("end_ts") > ntz(lo))


def hourly_coverage(spark: SparkSession, data_dir: str, period: int = settings.PERIOD) -> DataFrame:
    """Hour by hour in a period: staff required versus booked per ward."""
    r = Roster(spark, data_dir)
    near = r.kept_shifts(_near_period(r, period))
    return coverage.hourly_coverage(near, r.bookings(near), period, r.anchor)


def understaffed_hours(spark: SparkSession, data_dir: str, period: int = settings.PERIOD) -> DataFrame:
    """Per ward: hours short of staff in a period and by how many person-hours."""
    return coverage.understaffed_hours(hourly_coverage(spark, data_dir, period))


def ward_roster_grid(spark: SparkSession, data_dir: str, period: int = settings.PERIOD) -> DataFrame:
    """Ward-by-person grid of booked hours for each day of a period."""
    r = Roster(spark, data_dir)
    in_period = r.kept_shifts(periods.starts_in_period(period, r.anchor))
    return coverage.ward_roster_grid(r.bookings(in_period), period, r.anchor)


def fill_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before its start each fully staffed shift became full."""
    r = Roster(spark, data_dir)
    return coverage.fill_lead_time(r.kept_shifts(), r.bookings())


# Availability -------------------------------------------------------------
def availability_hours_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each person offered per period."""
    return avail.availability_hours_per_period(Roster(spark, data_dir).merged_offers())


def availability_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much offered time was booked, per person and period."""
    r = Roster(spark, data_dir)
    return avail.availability_utilization(r.merged_offers(), r.bookings())


def idle_available_workers(spark: SparkSession, data_dir: str, period: int = settings.PERIOD,
                           min_hours: float = 8.0) -> DataFrame:
    """People offering substantial time in a period with no booking in it."""
    r = Roster(spark, data_dir)
    offered = avail.availability_hours_per_period(r.merged_offers(_near_period(r, period)))
    in_period = r.kept_shifts(periods.starts_in_period(period, r.anchor))
    return avail.idle_available_workers(offered, r.bookings(in_period), r.workers, period, min_hours)


def availability_gaps_in_timeframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of each timeframe a partly-offering person did not offer."""
    r = Roster(spark, data_dir)
    return avail.availability_gaps_in_timeframe(r.merged_offers(), r.timeframes)


def booked_outside_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of declaring people outside what they offered."""
    r = Roster(spark, data_dir)
    return avail.booked_outside_availability(r.bookings(), r.merged_offers())


def timeframe_available_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timeframe and role: people free, and people free who offered all of it."""
    r = Roster(spark, data_dir)
    bookings = r.bookings()
    busy = views.busy_pairs(bookings.join(r.workers, "worker_id", "left_semi"), r.timeframes)
    declared = views.declared_free_pairs(r.timeframes, r.merged_offers(), bookings)
    return avail.timeframe_available_counts(r.workers, r.timeframes, busy, declared)


def timeframe_coverage_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timeframe: open slots on overlapping shifts against people declared free."""
    r = Roster(spark, data_dir)
    declared = views.declared_free_pairs(r.timeframes, r.merged_offers(), r.bookings())
    return avail.timeframe_coverage_shortfall(r.kept_shifts(), r.bookings(), declared, r.timeframes)


def free_time_around(r: Roster, current: DataFrame, unstaffed: DataFrame | None = None) -> DataFrame:
    """The time that people offered and are not booked for, around the ``current`` shifts.

    Only bookings and offers that overlap the time from the first start to the last end of
    the current shifts are read. Bookings on the shifts in ``unstaffed`` do not count.
    """
    first, last = current.agg(F.min("start_ts"), F.max("end_ts")).first()
    near = (F.col("start_ts") < ntz(last)) & (F.col("end_ts") > ntz(first)) if first else F.lit(False)
    bookings = r.bookings(r.kept_shifts(near))
    if unstaffed is not None:
        bookings = bookings.join(unstaffed.select("shift_id"), "shift_id", "left_anti")
    return avail.free_time_calendar(r.merged_offers(near), bookings)


def candidates_for(r: Roster, current: DataFrame, open_rows: DataFrame, unstaffed: DataFrame | None = None,
                   shares: int = 1) -> DataFrame:
    """People who could take each open shift among ``current``; with ``shares`` above 1, only one share of them."""
    return avail.candidates_in_free_time(open_rows, free_time_around(r, current, unstaffed), r.workers, shares)


def open_shift_candidates(spark: SparkSession, data_dir: str, as_of=settings.AS_OF,
                          scope: str = "period") -> DataFrame:
    """People who could take each open current shift."""
    r = Roster(spark, data_dir)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    open_rows = views.open_shifts(current, r.raw("assignments"), r.workers)
    return candidates_for(r, current, open_rows)


def ward_handover_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often consecutive shifts of a ward share staff."""
    return continuity.ward_handover_quality(Roster(spark, data_dir).bookings())


def build_free_time_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar of offered time that is not booked, and return it read back."""
    out = out_dir or new_run_dir(spark, "free_time_calendar")
    r = Roster(spark, data_dir)
    write_table(avail.free_time_calendar(r.merged_offers(), r.bookings()), f"{out}/calendar")
    return read_table_at(spark, f"{out}/calendar")

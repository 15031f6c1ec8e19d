"""Dashboard estimates, audit samples, record hygiene, ward groups and published rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import settings
from ..functions.timecols import period_of, to_datetime
from ..operators import estimates, forecast, greedy, hours, merge, people, periods, relief, risk, rosters, staffing, surplus, views
from ..operators.availability import candidates_in_free_time
from ..roster import Roster
from ..session import new_run_dir
from ..sources.tables import read_table_at, stored, write_table
from .reports import free_time_around


def approx_distinct_workers_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people booked per ward and two-week period."""
    return estimates.approx_distinct_workers_by_ward(Roster(spark, data_dir).bookings())


def people_by_ward_and_timeframe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct people per ward and timeframe.

    Writes a sketch of the people of each ward and day, from which any other range of days can be counted too.
    """
    out = out_dir or new_run_dir(spark, "people_by_ward_and_timeframe")
    r = Roster(spark, data_dir)
    write_table(estimates.daily_people_sketches(r.bookings()), f"{out}/sketches")
    return estimates.people_in_timeframes(read_table_at(spark, f"{out}/sketches"), r.timeframes)


def approx_shift_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of person-period booked hours, per role."""
    r = Roster(spark, data_dir)
    return estimates.approx_hours_quantiles(hours.worker_period_hours(r.bookings()), r.workers)


def audit_sample_bookings(spark: SparkSession, data_dir: str, per_ward: int = 20, seed: int = 7) -> DataFrame:
    """A seeded random sample of ``per_ward`` bookings from every ward (all of a smaller ward)."""
    return estimates.audit_sample(Roster(spark, data_dir).bookings(), per_ward, seed)


def duplicate_worker_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of worker records whose folded names match."""
    return people.duplicate_worker_candidates(Roster(spark, data_dir).workers)


def cross_cover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of wards linked by people booked on more than one of them."""
    r = Roster(spark, data_dir)
    return people.cross_cover_groups(spark, r.kept_shifts(), r.bookings())


def publish_period_rosters(spark: SparkSession, data_dir: str, period: int = settings.PERIOD,
                           out_dir: str | None = None) -> DataFrame:
    """Write each ward's roster for ``period`` as its own folder and return all rosters read back.

    The output is partitioned by ward, so ``<out>/ward_code=ED`` is the
    emergency ward's roster; rerunning replaces every ward's roster.
    """
    out = out_dir or new_run_dir(spark, "rosters")
    r = Roster(spark, data_dir)
    shifts = r.kept_shifts(periods.starts_in_period(period, r.anchor))
    roster = rosters.period_roster(shifts, r.kept_pairs(shifts), r.workers)
    roster.write.mode("overwrite").partitionBy("ward_code").parquet(out)
    return spark.read.schema(roster.schema).parquet(out).select(*roster.columns)


def staffing_demand_forecast(spark: SparkSession, data_dir: str, target: int = 25) -> DataFrame:
    """Forecast staff required per ward and day of period ``target`` from the periods before it."""
    return forecast.demand_forecast(Roster(spark, data_dir).kept_shifts(), target)


def greedy_open_shift_fill(spark: SparkSession, data_dir: str, as_of=settings.AS_OF,
                           scope: str = "period") -> DataFrame:
    """Propose people for the open slots of current shifts, one slot at a time."""
    r = Roster(spark, data_dir)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    open_rows = views.open_shifts(current, r.raw("assignments"), r.workers)
    in_period = r.kept_shifts(periods.starts_in_period(period_of(as_of, r.anchor), r.anchor))
    booked = hours.worker_period_hours(r.bookings(in_period), r.anchor)
    return greedy.greedy_fill(spark, open_rows, free_time_around(r, current), r.workers, booked)


def staff_period_roster(spark: SparkSession, data_dir: str, period: int = settings.PERIOD, out_dir: str | None = None) -> DataFrame:
    """Staff all shifts of a period from scratch with people who offered the time.

    Bookings on the period's shifts are ignored and all others stand. Writes the proposed roster and the
    shifts that keep unfilled slots, with their number; returns the roster read back.
    """
    out = out_dir or new_run_dir(spark, "period-roster")
    r = Roster(spark, data_dir)
    shifts = r.kept_shifts(periods.starts_in_period(period, r.anchor))
    write_table(free_time_around(r, shifts, unstaffed=shifts), f"{out}/free_time")
    free_time = read_table_at(spark, f"{out}/free_time")
    proposed = staffing.fill_slots(shifts, lambda unfilled, n: candidates_in_free_time(unfilled, free_time, r.workers, n),
                                   staffing.growing_shares(r.workers.count()))
    write_table(proposed.join(shifts, "shift_id").select("shift_id", "worker_id", "ward_code", "start_ts", "end_ts"),
                f"{out}/roster")
    roster = read_table_at(spark, f"{out}/roster")
    slots = F.col("required_staff") - F.col("assigned_staff")
    write_table(merge.with_assigned_staff(shifts, roster).withColumn("open_slots", slots).filter("open_slots > 0"),
                f"{out}/unfilled")
    return roster


def float_surplus_staff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move surplus people to open shifts of their site and time, filling as many slots as possible.

    Writes the moves and the assignments after them; returns the moves read back. The shifts and bookings
    that the moves start from are written beside them, so that they are worked out only once.
    """
    out = out_dir or new_run_dir(spark, "float_surplus_staff")
    r = Roster(spark, data_dir)
    shifts = stored(r.kept_shifts(), f"{out}/shifts_before")
    bookings = stored(r.bookings(shifts), f"{out}/bookings_before")
    moves = stored(surplus.surplus_moves(shifts, bookings, r.workers, r.wards), f"{out}/moves")
    write_table(surplus.after_moves(bookings.select("shift_id", "worker_id", "assigned_at"), moves), f"{out}/assignments")
    return moves


def relieve_overtime(spark: SparkSession, data_dir: str, full_time_hours: float = 80.0, out_dir: str | None = None) -> DataFrame:
    """Hand shifts of people over their contracted hours to colleagues who have hours left and offered the time.

    Writes the hand-overs, the assignments after them and the people who are still over their hours, per
    period. Returns the hand-overs read back.
    """
    out = out_dir or new_run_dir(spark, "relieve-overtime")
    r = Roster(spark, data_dir)
    write_table(r.bookings(), f"{out}/bookings_before")
    bookings = read_table_at(spark, f"{out}/bookings_before")
    moves = relief.hand_overs(bookings, r.workers, r.merged_offers(), full_time_hours,
                              staffing.growing_shares(r.workers.count()), r.anchor)
    write_table(moves.select("shift_id", "from_worker_id", "to_worker_id", "ward_code", "start_ts", "end_ts"), f"{out}/hand_overs")
    hand_overs = read_table_at(spark, f"{out}/hand_overs")
    after = relief.after_hand_overs(bookings, hand_overs)
    write_table(after.select("shift_id", "worker_id", "assigned_at"), f"{out}/assignments")
    write_table(hours.overtime_workers(hours.worker_period_hours(after, r.anchor), r.workers, full_time_hours), f"{out}/still_over")
    return hand_overs


def open_shift_fill_risk(spark: SparkSession, data_dir: str, as_of=settings.AS_OF, scope: str = "period") -> DataFrame:
    """Score each open current shift by the modelled chance it is still short when it starts.

    Bookings are those of the table and of the edit log, taken and released by ``as_of``. The model
    is trained on shifts that started before it, so a score never uses what happened later. Training reads
    its rows many times, so they and what they are made of are written once.
    """
    out = new_run_dir(spark, "open_shift_fill_risk")
    r = Roster(spark, data_dir)
    moment = to_datetime(as_of)
    shifts = stored(r.kept_shifts(), f"{out}/shifts")
    edits = r.usable_assignment_edits().join(r.workers, "worker_id", "left_semi")
    spells = stored(risk.booking_spells(r.kept_pairs(shifts), edits, moment), f"{out}/spells")
    outcomes = stored(risk.past_outcomes(shifts, spells, moment), f"{out}/outcomes")
    looks = stored(risk.training_looks(outcomes, spells), f"{out}/looks")
    model, ward, role, overall = risk.fit_looks(outcomes, looks)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    open_rows = views.open_shifts(current, spells.filter("until IS NULL"), r.workers)
    scored = risk.score(model, ward, role, overall, open_rows, F.col("assigned_staff"), moment)
    return scored.select("shift_id", "ward_code", "role", "start_ts", "end_ts", "required_staff",
                         "assigned_staff", "open_slots", F.col("risk").cast("double").alias("risk"))

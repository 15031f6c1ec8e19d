"""Hand-worked answers on a made-up roster of five people and nine shifts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shiftplan.operators import slots
from shiftplan.plans import edits, reports
from shiftplan.plans import views as jobs
from shiftplan.sources.raw import SchemaMismatch, check_every_file, one_file_per_schema
from shiftplan.sources.schemas import RAW_TABLES


def t(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}") if len(text) < 15 else dt.datetime.fromisoformat(text)


SHIFTS = [  # id, start, end, staff
    (10, "14 23:00", "15 07:00", 1),  # crosses a period boundary
    (11, "15 00:00", "15 08:00", 1),  # starts on the boundary, has one too many
    (12, "17 07:00", "17 15:00", 2),  # running at noon on the 17th, half filled
    (13, "17 17:00", "18 01:00", 1),  # starts as timeframe 1 ends
    (14, "20 07:00", "20 15:00", 1),  # ahead, nobody yet
    (15, "17 14:00", "17 22:00", 1),  # books worker 1 twice, with 12
    (16, "29 00:00", "29 08:00", 1),  # first instant of the next period
    (17, "2023-12-31 07:00", "2023-12-31 15:00", 1),
    (18, "17 04:00", "17 12:00", 1),  # nobody, ends at noon on the 17th
]
PAIRS = [(10, 2), (11, 1), (11, 2), (12, 1), (13, 2), (15, 1)]
OFFERS = [(1, "17 00:00", "18 00:00"), (2, "17 09:00", "17 17:00"), (3, "17 06:00", "17 13:00"),
          (3, "17 07:00", "17 08:00"),
          (3, "17 13:00", "17 18:00"), (4, "17 09:00", "17 12:00"), (4, "17 13:00", "17 17:00"),
          (4, "13 00:00", "16 00:00")]
WHEN = dt.datetime(2024, 1, 1)
TABLES = {
    "wards": [("ED", "Emergency", "North", 20, dt.date(2020, 1, 1))],
    "timeframes": [(1, t("17 09:00"), t("17 17:00"), "day"), (2, t("14 22:00"), t("15 06:00"), "night")],
    "workers": [(i, name, "RN", "ED", 1.0, dt.date(2020, 1, 1), WHEN)
                for i, name in enumerate(("Ada", "Ben", "Cy", "Dee", "Eli"), 1)],
    "shifts": [(i, " ed", "RN", t(a), t(b), n, WHEN, None) for i, a, b, n in SHIFTS],
    "assignments": [(s, w, WHEN) for s, w in PAIRS],
    "availability": [(w, t(a), t(b), WHEN) for w, a, b in OFFERS],
    "shift_changes": [
        (2, "delete", 14, None, None, None, None, None, WHEN),
        (3, " Upsert", 14, "ED", "RN", t("30 07:00"), t("30 15:00"), 3, WHEN),
        (4, "delete", 15, None, None, None, None, None, WHEN),
        (5, "upsert", 19, "ED", "RN", t("21 07:00"), t("21 15:00"), 1, WHEN),
        (6, "delete", 99, None, None, None, None, None, WHEN)],
    "assignment_changes": [(n, op, s, w, WHEN, WHEN) for n, (op, s, w) in enumerate(
        [("delete", 12, 1), ("upsert", 12, 3), ("upsert", 14, 4), ("delete", 14, 4), ("upsert", 13, 2),
         ("upsert", 15, 3)], 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("roster")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def pairs(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


PLANNED = {"period": [(11, 1), (11, 2), (12, 1), (13, 2), (15, 1)], "remaining": [(12, 1), (13, 2), (15, 1)],
           "now": [(12, 1)]}
OPEN = {"period": [(12, 1), (14, 1), (18, 1)], "remaining": [(12, 1), (14, 1)], "now": [(12, 1)]}


@pytest.mark.parametrize("scope", ["period", "remaining", "now"])
def test_planned_and_open_shifts_in_each_scope(spark, folder, scope):
    assert pairs(jobs.planned_shifts(spark, folder, scope=scope), "shift_id", "worker_id") == PLANNED[scope]
    assert pairs(jobs.open_shifts(spark, folder, scope=scope), "shift_id", "open_slots") == OPEN[scope]


def test_now_looks_into_the_previous_period(spark, folder):
    got = jobs.planned_shifts(spark, folder, as_of="2024-01-15 03:00:00", scope="now")
    assert pairs(got, "shift_id", "worker_id") == [(10, 2), (11, 1), (11, 2)]


def test_available_workers_in_both_readings(spark, folder):
    assert pairs(jobs.available_workers(spark, folder), "timeframe_id",
                 "worker_id") == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5)]
    assert pairs(jobs.declared_available_workers(spark, folder), "timeframe_id",
                 "worker_id") == [(1, 2), (1, 3), (2, 4)]
    assert pairs(reports.timeframe_available_counts(spark, folder), "timeframe_id", "free",
                 "declared") == [(1, 4, 2), (2, 3, 1)]


def test_the_three_views_answer_sql(spark, folder):
    counts = dict(jobs.register_schedule_views(spark, folder).collect())
    assert counts == {"planned_shifts": 5, "open_shifts": 3, "available_workers": 7}
    open_now = spark.sql("SELECT shift_id, open_slots FROM open_shifts WHERE start_ts < TIMESTAMP_NTZ'2024-01-18' ORDER BY 1").collect()
    assert [tuple(r) for r in open_now] == [(12, 1), (18, 1)]
    names = spark.sql("SELECT DISTINCT p.name FROM planned_shifts p JOIN available_workers a USING (worker_id)").collect()
    assert [r.name for r in names] == ["Ben"]


def test_schedule_offers_and_conflicts(spark, folder):
    assert pairs(jobs.worker_schedule(spark, folder), "worker_id", "shift_no",
                 "shift_id") == [(1, 1, 11), (1, 2, 12), (1, 3, 15), (2, 1, 11), (2, 2, 13)]
    spans = pairs(jobs.merge_availability(spark, folder), "worker_id", "start_ts", "end_ts")
    assert len(spans) == 6 and (3, t("17 06:00"), t("17 18:00")) in spans
    assert pairs(reports.double_bookings(spark, folder), "worker_id") == [(1,), (2,)]


def test_edits_move_remove_and_hand_over(spark, folder):
    shifts = edits.apply_shift_changes(spark, folder)
    assert pairs(shifts, "shift_id") == [(i,) for i in (10, 11, 12, 13, 14, 16, 17, 18, 19)]
    assert pairs(shifts.filter("shift_id = 14"), "start_ts", "required_staff") == [(t("30 07:00"), 3)]
    assert pairs(edits.apply_assignment_changes(spark, folder), "shift_id",
                 "worker_id") == [(10, 2), (11, 1), (11, 2), (12, 3), (13, 2)]


def test_a_second_file_with_other_columns_is_refused(spark, tmp_path):
    path = str(tmp_path / "wards.parquet")
    wards = spark.createDataFrame(TABLES["wards"], RAW_TABLES["wards"])
    wards.write.parquet(path)
    check_every_file(spark, str(tmp_path), "wards")
    wards.drop("beds").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        check_every_file(spark, str(tmp_path), "wards")


def test_empty_assignments_leave_everyone_free(spark, folder, tmp_path):
    for name in TABLES:
        if name != "assignments":
            (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    spark.createDataFrame([], RAW_TABLES["assignments"]).write.parquet(str(tmp_path / "assignments.parquet"))
    assert jobs.planned_shifts(spark, str(tmp_path)).count() == 0
    assert jobs.open_shifts(spark, str(tmp_path)).count() == 6
    assert jobs.available_workers(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 10


def test_one_file_of_each_schema_is_opened(spark, tmp_path):
    """Made-up wards in many small files, one of which lacks a column."""
    table = tmp_path / "wards.parquet"
    wards = spark.range(40).selectExpr("concat('W', id) AS ward_code", "'n' AS ward_name", "'s' AS site", "1 AS beds", "date'2020-01-01' AS opened_on")
    wards.repartition(20).write.parquet(str(table))
    files = spark.read.parquet(str(table)).inputFiles()
    assert len(files) > 10 and len(one_file_per_schema(spark, files)) == 1
    check_every_file(spark, str(tmp_path), "wards")
    wards.drop("site").limit(1).write.mode("append").parquet(str(table))
    files = spark.read.parquet(str(table)).inputFiles()
    assert len(one_file_per_schema(spark, files)) == 2
    with pytest.raises(SchemaMismatch):
        check_every_file(spark, str(tmp_path), "wards")
    unknown = ["viewfs://store/a.parquet", "viewfs://store/b.parquet"]
    assert sorted(one_file_per_schema(spark, unknown)) == unknown


def test_releases_are_as_few_as_can_be(spark):
    """Made-up bookings of six people, against a search through all ways to keep some of them."""
    rng, rows = random.Random(3), []
    for worker in range(6):
        for n in range(9):
            start = dt.datetime(2024, 1, 15) + dt.timedelta(hours=rng.randrange(60))
            rows.append((100 * worker + n, worker, "ED", start, start + dt.timedelta(hours=rng.choice([4, 8, 12]))))
    released = slots.bookings_to_release(spark.createDataFrame(rows, "shift_id long, worker_id long, ward_code string, start_ts timestamp_ntz, end_ts timestamp_ntz"))
    gone = {(r.shift_id, r.worker_id) for r in released.collect()}
    for worker in range(6):
        own = [r for r in rows if r[1] == worker]
        fits = lambda some: all(a[4] <= b[3] or b[4] <= a[3] for a, b in itertools.combinations(some, 2))
        most = max(k for k in range(1, 10) if any(fits(some) for some in itertools.combinations(own, k)))
        kept = [r for r in own if r[:2] not in gone]
        assert fits(kept) and len(kept) == most

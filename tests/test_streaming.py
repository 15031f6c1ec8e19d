"""Streaming jobs give the batch answer for any arrival order, and resume after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftplan.operators import validate, views
from shiftplan.plans import streams
from shiftplan.session import new_run_dir
from shiftplan.sources.raw import read_table
from shiftplan.streaming import alerts, batches, counts, edits, live, unfilled

from .compare import assert_same, duck

W = validate.with_kept

CASES = {
    "assignments": ("assignment_changes", "received_at", streams.stream_assignment_changes,
                    edits.STREAM_ASSIGNMENT_CHANGES_SQL_BODY),
    "shifts": ("shift_changes", "changed_at", streams.stream_shift_changes, edits.STREAM_SHIFT_CHANGES_SQL_BODY),
    "open_counts": ("assignment_changes", "received_at", streams.stream_open_shift_counts,
                    counts.STREAM_OPEN_SHIFT_COUNTS_SQL_BODY),
    "alerts": ("assignment_changes", "received_at", streams.stream_double_booking_alerts,
               alerts.DOUBLE_BOOKING_ALERTS_SQL_BODY),
    "unfilled": ("assignment_changes", "received_at", streams.stream_unfilled_shift_alerts, unfilled.UNFILLED_SHIFT_ALERTS_SQL_BODY),
    "offers": ("availability", "submitted_at", streams.stream_availability_offers, views.MERGE_AVAILABILITY_SQL_BODY),
}


def _land(df, folder, pieces):
    for piece in pieces:
        df.filter(piece).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_out_of_order_with_restart(spark, small_dir, name):
    table, col, job, body = CASES[name]
    raw = read_table(spark, small_dir, table)
    run = new_run_dir(spark, f"stream-test-{name}")
    landing, root = f"{run}/landing", f"{run}/job"
    mid = raw.agg(F.percentile_approx(col, 0.5)).first()[0]
    late_half = F.col(col) > F.lit(mid)
    # Newest edits land first, then the run stops; the older half lands and the job resumes.
    _land(raw, landing, [late_half])
    job(spark, small_dir, landing, root)
    _land(raw, landing, [~late_half | F.col(col).isNull()])
    assert_same(job(spark, small_dir, landing, root), duck(small_dir), W(body))


def test_hourly_counts_in_arrival_order(spark, small_dir):
    raw = read_table(spark, small_dir, "assignment_changes")
    run = new_run_dir(spark, "stream-test-hourly")
    landing = f"{run}/landing"
    bounds = raw.agg(F.percentile_approx("received_at", [0.25, 0.5, 0.75])).first()[0]
    c = F.col("received_at")
    _land(raw, landing, [c <= F.lit(bounds[0]), (c > F.lit(bounds[0])) & (c <= F.lit(bounds[1]))])
    streams.stream_hourly_edit_counts(spark, landing, f"{run}/job")
    _land(raw, landing, [(c > F.lit(bounds[1])) & (c <= F.lit(bounds[2])), c > F.lit(bounds[2])])
    got = streams.stream_hourly_edit_counts(spark, landing, f"{run}/job")
    assert_same(got, duck(small_dir), W(counts.STREAM_HOURLY_EDIT_COUNTS_SQL_BODY))


def test_small_micro_batches_leave_one_file(spark, small_dir):
    """Not one for each partition of a shuffle, however few rows each of them has."""
    run = new_run_dir(spark, "stream-test-files")
    _land(read_table(spark, small_dir, "shift_changes"), f"{run}/landing", [F.lit(True)])
    streams.stream_shift_changes(spark, small_dir, f"{run}/landing", f"{run}/job")
    assert len(spark.read.parquet(f"{run}/job/state/shifts/batch=0").inputFiles()) == 1


def test_repeated_edits_change_nothing(spark, small_dir):
    raw = read_table(spark, small_dir, "assignment_changes")
    run = new_run_dir(spark, "stream-test-copies")
    landing, root = f"{run}/landing", f"{run}/job"
    _land(raw, landing, [F.lit(True)])
    first = sorted(streams.stream_assignment_changes(spark, small_dir, landing, root).collect())
    _land(raw, landing, [F.lit(True)])
    assert sorted(streams.stream_assignment_changes(spark, small_dir, landing, root).collect()) == first


def test_live_roster_from_both_logs_with_restart(spark, small_dir):
    run = new_run_dir(spark, "stream-test-live")
    landings = {name: f"{run}/{name}" for name in ("shift_changes", "assignment_changes")}
    logs = {name: read_table(spark, small_dir, name) for name in landings}
    for half in (F.col("seq") % 2 == 1, F.col("seq") % 2 == 0):
        for name, log in logs.items():
            _land(log, landings[name], [half])
        got = streams.stream_live_roster(spark, small_dir, landings, f"{run}/job")
    assert_same(got, duck(small_dir), W(live.LIVE_ROSTER_SQL_BODY))


def table(spark, path):
    return batches.BatchTable(spark, path, spark.createDataFrame([], "k long, seq long, v string").schema,
                              batches.newest_edit(["k"]))


def test_interrupted_writes_do_not_count(spark, tmp_path):
    path, rows = str(tmp_path / "state"), lambda *r: spark.createDataFrame(list(r), "k long, seq long, v string")
    for unfinished in ("batch=-1", "batch=1"):
        (tmp_path / "state" / unfinished / "_temporary").mkdir(parents=True)
    state = table(spark, path)
    assert not state.started()
    state.start(rows((1, None, "a"), (2, None, "b")))
    state.start(rows((9, None, "ignored")))
    state.add(rows((1, 5, "c"), (3, 2, "d")), 0)
    assert sorted(r.v for r in state.read().collect()) == ["b", "c", "d"]
    for _ in range(2):  # the micro-batch runs again after a stop
        state.add(rows((1, 4, "old"), (2, 7, "e")), 1)
    assert sorted(r.v for r in table(spark, path).read().collect()) == ["c", "d", "e"]
    assert sorted(r.v for r in state.read(0).collect()) == ["b", "c", "d"]


def test_merged_folders_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    state = table(spark, str(tmp_path / "state"))
    state.start(spark.createDataFrame([(k, None, "start") for k in range(3)], "k long, seq long, v string"))
    for n in range(5):
        state.add(spark.createDataFrame([(n % 3, 10 - n, str(n))], "k long, seq long, v string"), n)
        assert {r.k: r.v for r in state.read().collect()} == {k: str(k) if k <= n else "start" for k in range(3)}
    assert (tmp_path / "state" / "merged=3" / "_SUCCESS").exists()


def test_some_keys_are_read_from_their_parts_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    monkeypatch.setattr(batches, "ROWS_A_PART", 10)
    schema = "k long, seq long, v string"
    state = batches.BatchTable(spark, str(tmp_path / "state"), spark.createDataFrame([], schema).schema, batches.newest_edit(["k"]), "k")
    state.start(spark.createDataFrame([(k, None, "start") for k in range(100)], schema))
    assert (tmp_path / "state" / "merged=-1" / "parts=11").exists()
    for n in (0, 1, 1, 2):  # the second micro-batch runs again after its rows were merged
        state.add(spark.createDataFrame([(n, n, str(n)), (200 + n, n, "new")], schema), n)
    want = {k: "start" for k in range(3, 100)} | {n: str(n) for n in range(3)} | {200 + n: "new" for n in range(3)}
    assert {r.k: r.v for r in state.read().collect()} == want
    named = spark.createDataFrame([(1,), (50,), (202,), (999,), (None,)], "k long")
    some = state.read(named=named)
    assert {r.k: r.v for r in some.collect()} == {1: "1", 50: "start", 202: "new"}
    merged = str(tmp_path / "state" / "merged=1")
    count = lambda rows: rows.select(F.input_file_name()).distinct().count()
    assert 0 < count(state._merged(merged, named)) <= 5 < count(state._merged(merged, None))
    assert state.read(named=named.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["alerts", "offers", "open_counts", "unfilled"])
def test_streams_with_state_in_parts(spark, small_dir, name, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    monkeypatch.setattr(batches, "ROWS_A_PART", 300)
    test_stream_out_of_order_with_restart(spark, small_dir, name)


def test_hours_keep_their_digits_when_clocks_change(spark):
    """02:30 on 10 March 2024 does not exist in New York, the zone of this session."""
    df = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2024-03-10 02:30:00', TIMESTAMP_NTZ'2024-11-03 01:30:00')) AS at")
    back = df.withColumn("instant",
                         counts.wall_to_instant("at")).withColumn("back", counts.instant_to_wall("instant"))
    assert all(r["at"] == r.back for r in back.collect())
    assert [r[0] for r in back.select(F.unix_micros("instant") % 3_600_000_000).collect()] == [1_800_000_000] * 2


def test_unfilled_alerts_are_raised_when_due(spark, tmp_path):
    """Made-up bookings: shift 1 is short a day before its start, shift 2 gets its person in time, shift 3 is not due yet."""
    shifts = spark.sql("""SELECT id AS shift_id, 'ED' AS ward_code, timestamp_ntz'2024-01-10 07:00:00' + make_dt_interval(10 * (id - 1)) AS start_ts,
                          1 AS required_staff FROM range(1, 4)""")
    workers, none = spark.sql("SELECT 7L AS worker_id"), spark.createDataFrame([], "shift_id long, worker_id long")
    edit = lambda seq, shift, day: (seq, "upsert", shift, 7, dt.datetime(2024, 1, day, 12))
    batch = lambda *rows: spark.createDataFrame(list(rows), unfilled.EDITS)
    job = unfilled.UnfilledShiftStream(spark, str(tmp_path), shifts, workers)
    job.start_from(none)
    job.handler(batch(edit(1, 2, 8)), 0)
    assert job.raised().count() == 0
    job.handler(batch(edit(2, 1, 11)), 1)
    assert [r.shift_id for r in job.raised().collect()] == [1]
    job.handler(batch(edit(3, 3, 20)), 2)
    job.handler(batch(edit(3, 3, 20)), 2)
    assert [r.shift_id for r in job.raised().collect()] == [1] == [r.shift_id for r in job.alerts().collect()]
    job.handler(batch(edit(0, 1, 8)), 3)
    assert job.raised().count() == 0


def test_unfilled_alerts_read_the_days_that_they_judge(spark, tmp_path, monkeypatch):
    """Made-up shifts, one due on each of thirty days, with a booking each."""
    shifts = spark.sql("""SELECT id AS shift_id, 'ED' AS ward_code, timestamp_ntz'2024-01-01 07:00:00' + make_dt_interval(id) AS start_ts,
                          1 AS required_staff FROM range(1, 31)""")
    workers = spark.sql("SELECT 7L AS worker_id")
    job = unfilled.UnfilledShiftStream(spark, str(tmp_path), shifts, workers)
    job.start_from(shifts.select("shift_id", F.lit(7).cast("long").alias("worker_id")))
    judge, days = job._judge, []
    monkeypatch.setattr(job, "_judge", lambda due, pairs: days.append(pairs.select("due_day").distinct().count()) or judge(due, pairs))
    release = lambda seq, shift, day: spark.createDataFrame([(seq, "delete", shift, 7, dt.datetime(2024, 1, day, 12))], unfilled.EDITS)
    job.handler(release(1, 12, 10), 0)
    job.handler(release(2, 13, 12), 1)
    job.handler(release(3, 10, 9), 2)
    assert days == [10, 2, 3]
    assert sorted(r.shift_id for r in job.alerts().collect()) == [10, 12, 13]


def test_booking_alerts_look_up_times_of_edited_shifts_only(spark, tmp_path, monkeypatch):
    """Made-up roster: five shifts at the same time, all but the first booked by one person, who takes the first and releases the second."""
    shifts = spark.sql("SELECT id AS shift_id, timestamp_ntz'2024-01-10 07:00:00' AS start_ts, timestamp_ntz'2024-01-10 15:00:00' AS end_ts FROM range(1, 6)")
    job = alerts.DoubleBookingAlertStream(spark, str(tmp_path), shifts, spark.sql("SELECT 7L AS worker_id"))
    job.start_from(shifts.filter("shift_id > 1").select("shift_id", F.lit(7).cast("long").alias("worker_id")))
    read, looked_up = job.shift_times.read, []
    monkeypatch.setattr(job.shift_times, "read", lambda named: looked_up.append(named.count()) or read(named=named))
    edit = "seq long, op string, shift_id long, worker_id long"
    job.handler(spark.createDataFrame([(2, "upsert", 1, 7)], edit), 0)
    assert sorted(r.other_shift_id for r in job.alerts().collect()) == [2, 3, 4, 5]
    job.handler(spark.createDataFrame([(1, "delete", 2, 7)], edit), 1)
    assert sorted(r.other_shift_id for r in job.alerts().collect()) == [3, 4, 5]
    assert looked_up == [1, 1]


def test_open_counts_read_the_bookings_once_a_batch(spark, tmp_path, monkeypatch):
    """Made-up shifts of two people each; edits come late, twice, without a person, and for unknown shifts."""
    shifts = spark.sql("SELECT id AS shift_id, 'ED' AS ward_code, timestamp_ntz'2024-01-02 07:00:00' AS start_ts, 2 AS required_staff FROM range(1, 4)")
    job = counts.OpenShiftCountStream(spark, str(tmp_path), shifts, spark.sql("SELECT id AS worker_id FROM range(1, 5)"))
    job.start_from(spark.sql("SELECT id AS shift_id, 1L AS worker_id, timestamp_ntz'2024-01-01 07:00:00' AS assigned_at FROM range(1, 3)"))
    read, reads = job.edits.state.read, []
    monkeypatch.setattr(job.edits.state, "read", lambda *a, **b: reads.append(a) or read(*a, **b))
    now = lambda: [(r.open_shifts, r.open_slots) for r in job.counts().collect()]
    edit = lambda seq, op, shift, person: (seq, op, shift, person, dt.datetime(2024, 1, 1, 12))
    steps = [
        ([edit(5, "upsert", 1, 2), edit(5, "upsert", 1, 2), edit(6, "delete", 2, None), edit(7, "upsert", 99, 2)], (2, 3)),
        ([edit(4, "delete", 1, 2), edit(8, "delete", 2, 1), edit(9, None, 1, 1)], (2, 4)),
        ([edit(5, "upsert", 1, 2), edit(3, "upsert", 2, 1), edit(10, "upsert", None, 1)], (2, 4)),
        ([edit(11, "upsert", 3, 3), edit(12, "upsert", 3, 4), edit(13, "upsert", 3, 1)], (1, 2))]
    assert now() == [(3, 4)]
    for n, (rows, want) in enumerate(steps):
        for _ in range(2):  # the micro-batch runs again after a stop
            job.handler(spark.createDataFrame(rows, "seq long, op string, shift_id long, worker_id long, changed_at timestamp_ntz"), n)
            assert now() == [want]
    assert len(reads) == 2 * len(steps)


def test_booking_alerts_look_for_overlaps_once(spark, tmp_path):
    """Made-up bookings of one person on three shifts at the same time, one of them released before the last take."""
    at = [dt.datetime(2024, 1, 10, 7), dt.datetime(2024, 1, 10, 15)]
    spark.createDataFrame([(n, 7, *at) for n in (1, 2)], "shift_id long, worker_id long, start_ts timestamp_ntz, end_ts timestamp_ntz").write.parquet(str(tmp_path / "pairs"))
    log = spark.createDataFrame([(1, "upsert", 2, 7, *at), (2, "delete", 1, 7, *at), (3, "upsert", 3, 7, *at), (4, "upsert", 3, None, *at), (5, "upsert", 9, 7, None, None)], alerts.EDITS)
    found = alerts.double_booking_alerts(log, spark.read.parquet(str(tmp_path / "pairs")), spark.sql("SELECT 7L AS worker_id"))
    assert sorted((r.seq, r.other_shift_id) for r in found.collect()) == [(1, 1), (3, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


@pytest.mark.parametrize("name", ["assignments", "open_counts", "alerts", "unfilled"])
def test_streams_check_the_shifts_once(spark, small_dir, name, shift_checks):
    table, _, job, _ = CASES[name]
    run = new_run_dir(spark, f"stream-once-{name}")
    _land(read_table(spark, small_dir, table), f"{run}/landing", [F.lit(True)])
    job(spark, small_dir, f"{run}/landing", f"{run}/job")
    assert len(shift_checks) == 1

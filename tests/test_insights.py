"""Estimates, samples, record hygiene, ward groups, rosters and the nightly load."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from shiftplan.functions.text import fold_name
from shiftplan.operators import  people, rosters, validate, views
from shiftplan.plans import checks, insights
from shiftplan.roster import Roster
from shiftplan.sources.raw import SchemaMismatch, read_table

from .compare import assert_same, duck

W = validate.with_kept


def _pairs_by_python(workers):
    groups = {}
    for w in workers:
        key = fold_name(w.name)
        if key:
            groups.setdefault(key, []).append(w.worker_id)
    return sorted((a, b, k) for k, ids in groups.items() for a in ids for b in ids if a < b)


def test_duplicate_worker_candidates_match_all_pairs(spark, mid_dir):
    got = sorted(tuple(r) for r in insights.duplicate_worker_candidates(spark, mid_dir).collect())
    assert got == _pairs_by_python(read_table(spark, mid_dir, "workers").collect())


def test_duplicate_names_ignore_case_accents_and_spacing(spark):
    # Made-up worker names.
    names = [(1, "  José   García "), (2, "JOSE GARCIA"), (3, "jose garcía"), (4, "王 小明"), (5, "王小明"),
             (6, "   "), (7, None), (8, "Ｊｏｓｅ Garcia")]
    df = spark.createDataFrame(names, "worker_id bigint, name string")
    got = sorted((r.worker_id, r.other_worker_id) for r in people.duplicate_worker_candidates(df).collect())
    assert got == [(1, 2), (1, 3), (1, 8), (2, 3), (2, 8), (3, 8)]
    assert unicodedata.normalize("NFKD", "Ｊ") == "J"


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_cross_cover_groups_match_union_find(spark, mid_dir):
    con = duck(mid_dir)
    nodes = [r[0] for r in con.execute(W("SELECT DISTINCT ward_code FROM kept_shifts")).fetchall()]
    worked = con.execute(W("SELECT DISTINCT worker_id, ward_code FROM bookings")).fetchall()
    by_worker = {}
    for w, ward in worked:
        by_worker.setdefault(w, []).append(ward)
    edges = [(wards[0], x) for wards in by_worker.values() for x in wards[1:]]
    want = _components(nodes, edges)
    got = {r.ward_code: (r.group_ward_code, r.group_size)
           for r in insights.cross_cover_groups(spark, mid_dir).collect()}
    assert got == want


def test_connected_components_on_a_chain(spark):
    # Made-up chain of wards A-B-C-D plus a lone ward E.
    nodes = spark.createDataFrame([(x,) for x in "ABCDE"], "node string")
    edges = spark.createDataFrame([("D", "C"), ("C", "B"), ("B", "A")], "a string, b string")
    got = {r.node: r.label for r in people.connected_components(spark, nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E"}


def test_publish_period_rosters_matches_sql(spark, mid_dir):
    assert_same(insights.publish_period_rosters(spark, mid_dir), duck(mid_dir),
                W(rosters.PUBLISH_PERIOD_ROSTERS_SQL_BODY))


def test_ingest_counts_match_sql(spark, mid_dir):
    got = checks.ingest_schedule_tables(spark, mid_dir)
    assert_same(got, duck(mid_dir), W(checks.INGEST_SCHEDULE_TABLES_SQL_BODY))
    for r in got.collect():
        assert r.rows_distinct == r.rows_kept + r.rows_rejected <= r.rows_read


def test_ingest_is_repeatable(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(checks.ingest_schedule_tables(spark, small_dir, out).collect())
    kept = sorted(spark.read.parquet(f"{out}/shifts/status=curated").collect())
    second = sorted(checks.ingest_schedule_tables(spark, small_dir, out).collect())
    assert first == second
    assert kept == sorted(spark.read.parquet(f"{out}/shifts/status=curated").collect())
    assert spark.read.parquet(f"{out}/shifts/status=quarantine").filter("reason IS NULL").count() == 0


def test_schema_mismatch_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    spark.createDataFrame([(1, "x")],
                          "ward_code bigint, ward_name string").write.parquet(str(folder / "wards.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(folder), "wards")
    assert F is not None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_four_period_mean(spark, scale):
    import os

    from shiftplan.operators import forecast
    from .conftest import data_root

    folder = os.path.join(data_root(), scale)
    got = {(r.ward_code, r.work_date): r.predicted
           for r in insights.staffing_demand_forecast(spark, folder).collect()}
    rows = duck(folder).execute(W(forecast.DEMAND_ACTUAL_AND_BASELINE_SQL_BODY)).fetchall()
    assert set(got) == {(w, d) for w, d, _, _ in rows}
    assert all(v >= 0 for v in got.values())
    ours = sum(abs(got[(w, d)] - a) for w, d, a, _ in rows) / len(rows)
    base = sum(abs((b or 0) - a) for _, _, a, b in rows) / len(rows)
    assert ours <= base


def _greedy_by_python(open_rows, cands, booked):
    """The plain sequential walk over all open shifts at once."""
    by_shift = {}
    for c in cands:
        by_shift.setdefault(c.shift_id, []).append((c.worker_id, c.same_ward))
    hrs = {b.worker_id: b.hours for b in booked}
    taken, out = {}, []
    for s in sorted(open_rows, key=lambda s: (s.start_ts, s.shift_id)):
        length = (s.end_ts - s.start_ts).total_seconds() / 3600
        for _ in range(s.open_slots):
            free = [(not same, hrs.get(w, 0.0), w) for w, same in by_shift.get(s.shift_id, [])
                    if not any(a < s.end_ts and s.start_ts < b for a, b in taken.get(w, []))]
            if not free:
                break
            w = min(free)[2]
            out.append((len(out) + 1, s.shift_id, w))
            hrs[w] = hrs.get(w, 0.0) + length
            taken.setdefault(w, []).append((s.start_ts, s.end_ts))
    return out


def test_greedy_fill_looks_up_candidates_in_free_time(spark):
    """A made-up roster; person 3 is listed with two roles, which are walked together."""
    import datetime as dt

    from shiftplan.operators import greedy

    at = lambda hour: dt.datetime(2024, 1, 17) + dt.timedelta(hours=hour)
    open_rows = spark.createDataFrame(
        [(1, "ED", "RN", at(7), at(15), 2), (2, "ICU", "MD", at(14), at(22), 1), (3, "ED", "RN", at(15), at(31), 3), (4, "ED", "RT", at(7), at(9), 1)],
        "shift_id long, ward_code string, role string, start_ts timestamp_ntz, end_ts timestamp_ntz, open_slots long")
    free = spark.createDataFrame([(1, at(0), at(31)), (2, at(7), at(15)), (2, at(16), at(40)), (3, at(7), at(22)), (4, at(8), at(40)), (5, at(14), at(22))],
                                 "worker_id long, free_from timestamp_ntz, free_to timestamp_ntz")
    workers = spark.createDataFrame([(1, "RN", "ICU"), (2, "RN", None), (3, "RN", "ED"), (3, "MD", "ICU"), (4, "RN", "ED"), (5, "MD", "ED")],
                                    "worker_id long, role string, home_ward string")
    booked = spark.createDataFrame([(1, 8.0)], "worker_id long, hours double")
    got = sorted(tuple(x) for x in greedy.greedy_fill(spark, open_rows, free, workers, booked).collect())
    # Person 3 is on shift 1 when shift 2 starts. Only persons 1 and 4 have all of shift 3.
    assert got == [(1, 1, 3), (2, 1, 2), (3, 2, 5), (4, 3, 4), (5, 3, 1)]


def test_fill_risk_ranks_held_out_shifts(spark, mid_dir):
    import datetime as dt

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from shiftplan.operators import risk

    r = Roster(spark, mid_dir)
    cut = dt.datetime(2024, 7, 1)
    known, final = (risk.booking_spells(r.kept_pairs(), r.usable_assignment_edits(), moment)
                    for moment in (cut, dt.datetime(2026, 1, 1)))
    model, ward, role, overall = risk.fit(risk.past_outcomes(r.kept_shifts(), known, cut), known)
    later = risk.past_outcomes(r.kept_shifts().filter(F.col("start_ts") >= F.lit(cut).cast("timestamp_ntz")),
                               final, cut + dt.timedelta(days=28))
    scored = model.transform(risk._with_rates(risk.training_looks(later, final), ward, role, overall))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored.filter(F.col("lead_hours") == 72))
    assert auc > 0.75


def test_fill_risk_knows_nothing_that_happened_later(spark, small_dir, tmp_path):
    before = {r.shift_id: r for r in insights.open_shift_fill_risk(spark, small_dir).collect()}
    assert before and all(0.0 <= r.risk <= 1.0 and r.open_slots > 0 for r in before.values())
    later = F.col("assigned_at") + F.expr("INTERVAL 900 DAYS")
    assignments = spark.read.parquet(f"{small_dir}/assignments.parquet")
    more = assignments.select("shift_id", (F.col("worker_id") % 8).alias("worker_id"), later.alias("assigned_at"))
    pairs = more.join(assignments, ["shift_id", "worker_id"], "left_anti").dropDuplicates(["shift_id", "worker_id"])
    assignments.unionByName(pairs).write.parquet(str(tmp_path / "assignments.parquet"))
    for name in ("wards", "workers", "shifts", "assignment_changes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    after = {r.shift_id: r for r in insights.open_shift_fill_risk(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k].risk - after[k].risk) < 1e-6 for k in before)


def test_releases_lower_the_bookings_that_stand(spark):
    import datetime as dt

    from shiftplan.operators import risk

    day = lambda n: dt.datetime(2024, 1, n)
    pairs = spark.createDataFrame([(1, 1, day(2)), (1, 2, day(3))],
                                  "shift_id long, worker_id long, assigned_at timestamp_ntz")
    edits = spark.createDataFrame([(5, "delete", 1, 1, day(4), day(4)), (6, "upsert", 1, 3, day(5), day(5)),
                                   (7, "delete", 1, 2, day(9), day(9)), (8, "delete", 1, 3, day(5), day(7))],
                                  "seq long, op string, shift_id long, worker_id long, changed_at timestamp_ntz, received_at timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in risk.booking_spells(pairs, edits, day(6)).collect())
    assert got == [(1, day(2), day(4)), (2, day(3), None), (3, day(5), None)]


def test_period_roster_is_allowed_and_complete(spark, small_dir):
    got = insights.staff_period_roster(spark, small_dir).collect()
    assert got and sorted(got) == sorted(insights.staff_period_roster(spark, small_dir).collect())
    con = duck(small_dir)
    con.execute("CREATE TABLE got AS SELECT * FROM (VALUES "
                + ",".join(f"({r.shift_id}, {r.worker_id})" for r in got) + ") t(shift_id, worker_id)")
    allowed = W(views.MERGED_OFFERS_CTE + """,
      slots AS (SELECT * FROM kept_shifts WHERE start_ts >= DATE '2024-01-15' AND start_ts < DATE '2024-01-29'),
      allowed AS (SELECT s.*, w.worker_id FROM slots s JOIN workers w ON w.role = s.role
        WHERE EXISTS (SELECT 1 FROM merged_offers o WHERE o.worker_id = w.worker_id AND o.start_ts <= s.start_ts AND o.end_ts >= s.end_ts)
        AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.worker_id = w.worker_id AND b.start_ts < s.end_ts AND s.start_ts < b.end_ts
                        AND b.shift_id NOT IN (SELECT shift_id FROM slots)))
      SELECT shift_id, worker_id, start_ts, end_ts, required_staff FROM allowed""")
    pairs = {(s, w): (a, b, n) for s, w, a, b, n in con.execute(allowed).fetchall()}
    chosen = {(r.shift_id, r.worker_id) for r in got}
    assert chosen <= pairs.keys() and len(chosen) == len(got)
    staff, busy = {}, {}
    for s, w in chosen:
        staff[s] = staff.get(s, 0) + 1
        assert all(b <= pairs[s, w][0] or pairs[s, w][1] <= a for a, b in busy.get(w, []))
        busy.setdefault(w, []).append(pairs[s, w][:2])
    for (s, w), (a, b, n) in pairs.items():
        assert staff.get(s, 0) <= n
        assert (s, w) in chosen or staff.get(s, 0) == n or any(x < b and a < y for x, y in busy.get(w, []))


def test_fill_risk_checks_all_shifts_once(spark, small_dir, shift_checks):
    insights.open_shift_fill_risk(spark, small_dir)
    assert sum(where is None for where in shift_checks) == 1

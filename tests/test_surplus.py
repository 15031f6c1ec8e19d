"""Moves of surplus staff: allowed, and as many as there can be."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shiftplan.operators import validate
from shiftplan.operators.surplus import largest_flow
from shiftplan.plans import insights

from .compare import duck


def most_moves(spare, people, wanted):
    """The largest number of filled slots, by trying every way."""
    options = [[c for c in itertools.product(*(range(n + 1) for n in p.values())) if sum(c) <= s] for p, s in zip(people, spare)]
    best = 0
    for choice in itertools.product(*options):
        sent = dict.fromkeys(wanted, 0)
        for p, c in zip(people, choice):
            for role, n in zip(p, c):
                sent[role] = sent.get(role, 0) + n
        if all(n <= wanted.get(role, 0) for role, n in sent.items()):
            best = max(best, sum(sent.values()))
    return best


@pytest.mark.parametrize("seed", range(60))
def test_flow_is_as_large_as_any(seed):
    rng = random.Random(seed)
    people = [{r: rng.randrange(1, 3) for r in rng.sample("ABC", rng.randrange(1, 4))} for _ in range(rng.randrange(1, 5))]
    spare, wanted = [rng.randrange(1, 3) for _ in people], {r: rng.randrange(1, 4) for r in rng.sample("ABC", rng.randrange(1, 4))}
    sent = largest_flow(spare, people, wanted)
    assert all(0 <= n <= p[role] for p, s in zip(people, sent) for role, n in s.items())
    assert all(sum(s.values()) <= most for s, most in zip(sent, spare))
    assert all(sum(s.get(role, 0) for s in sent) <= wanted.get(role, 0) for role in "ABC")
    assert sum(sum(s.values()) for s in sent) == most_moves(spare, people, wanted)


def test_moves_are_allowed_and_applied(spark, mid_dir, tmp_path):
    out = str(tmp_path / "out")
    moves = insights.float_surplus_staff(spark, mid_dir, out)
    con = duck(mid_dir)
    con.execute("CREATE TABLE moves AS SELECT * FROM read_parquet(?)", [f"{out}/moves/*.parquet"])
    con.execute("CREATE TABLE after AS SELECT * FROM read_parquet(?)", [f"{out}/assignments/*.parquet"])
    wrong = con.execute(validate.with_kept("""
        staff AS (SELECT s.*, w.site, (SELECT count(*) FROM bookings b WHERE b.shift_id = s.shift_id) AS n FROM kept_shifts s JOIN wards w USING (ward_code))
        SELECT count(*) FILTER (WHERE NOT (f.site = t.site AND f.start_ts = t.start_ts AND f.end_ts = t.end_ts AND w.role = t.role
                                           AND f.n > f.required_staff AND t.n < t.required_staff)
                     OR EXISTS (SELECT 1 FROM bookings b WHERE b.worker_id = m.worker_id AND b.shift_id <> m.from_shift_id
                                AND b.start_ts < m.end_ts AND m.start_ts < b.end_ts)), count(*), count(DISTINCT (m.worker_id, m.from_shift_id))
        FROM moves m JOIN staff f ON f.shift_id = m.from_shift_id JOIN staff t ON t.shift_id = m.to_shift_id JOIN workers w USING (worker_id)""")).fetchone()
    assert wrong == (0, moves.count(), moves.count()) and wrong[1] > 0
    assert con.execute(validate.with_kept("""SELECT count(*) FROM (SELECT shift_id, count(*) AS n FROM after GROUP BY shift_id) a
        JOIN kept_shifts s USING (shift_id) WHERE a.n > s.required_staff AND s.shift_id IN (SELECT to_shift_id FROM moves)""")).fetchone()[0] == 0
    assert con.execute(validate.with_kept("SELECT (SELECT count(*) FROM after) - count(*) FROM kept_pairs")).fetchone()[0] == 0
    assert sorted(insights.float_surplus_staff(spark, mid_dir).collect()) == sorted(moves.orderBy(F.rand()).collect())


def test_surplus_moves_check_the_shifts_once(spark, small_dir, shift_checks):
    insights.float_surplus_staff(spark, small_dir)
    assert len(shift_checks) == 1

"""The replay agrees with a plain day-by-day simulation, and resumes after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftplan.operators import validate
from shiftplan.plans import edits

from .compare import duck


def simulate(con):
    """Apply each day's edits in turn with Python dictionaries: the definition, one day at a time."""
    def q(body):
        return con.execute(validate.with_kept(body)).fetchall()

    shifts = {r[0]: r[1:]
              for r in q("SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff FROM kept_shifts")}
    pairs = {(r[0], r[1]) for r in q("SELECT shift_id, worker_id FROM kept_pairs")}
    workers = {r[0] for r in con.execute("SELECT worker_id FROM workers").fetchall()}
    s_edits = q("SELECT seq, op, shift_id, ward_code, role, start_ts, end_ts, required_staff, changed_at "
                "FROM usable_shift_edits")
    a_edits = q("SELECT seq, op, shift_id, worker_id, changed_at FROM usable_assignment_edits")
    days = sorted({e[-1].date() for e in s_edits} | {e[-1].date() for e in a_edits})
    out = []
    for day in days:
        sd = [e for e in s_edits if e[-1].date() == day]
        ad = [e for e in a_edits if e[-1].date() == day]
        win = {}
        for e in sorted(sd):
            win[e[2]] = e
        for sid, e in win.items():
            if e[1] == "upsert":
                shifts[sid] = e[3:8]
            else:
                shifts.pop(sid, None)
        pairs = {p for p in pairs if p[0] in shifts}
        pwin = {}
        for e in sorted(ad):
            pwin[(e[2], e[3])] = e
        for pair, e in pwin.items():
            if e[1] == "upsert" and pair[0] in shifts and pair[1] in workers:
                pairs.add(pair)
            else:
                pairs.discard(pair)
        out.append((day, len(sd), len(ad), len(shifts), len(pairs)))
    return out


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def folder_with_edits(spark, source, folder, upto):
    """A data folder like ``source`` whose logs have only edits made before ``upto``."""
    for name in ("wards", "workers", "shifts", "assignments"):
        (folder / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    for name in ("shift_changes", "assignment_changes"):
        log = spark.read.parquet(f"{source}/{name}.parquet")
        log.filter(F.col("changed_at") < F.lit(upto).cast("timestamp_ntz")).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_replay_matches_simulation(spark, small_dir):
    assert rows(edits.replay_change_batches(spark, small_dir)) == simulate(duck(small_dir))


def test_resumed_replay_equals_a_fresh_one(spark, small_dir, tmp_path):
    out, want = str(tmp_path / "replay"), simulate(duck(small_dir))
    # The first run ends within a day, the second has only some of the later days.
    for n, upto in enumerate(("2024-02-10 11:00:00", "2024-05-01 00:00:00")):
        (tmp_path / str(n)).mkdir()
        part = folder_with_edits(spark, small_dir, tmp_path / str(n), upto)
        assert rows(edits.replay_change_batches(spark, part, out)) == rows(edits.replay_change_batches(spark, part))
    # A run that stopped early has left changes, but not its table of days.
    (tmp_path / "replay" / "shifts" / "run=2" / "_temporary").mkdir(parents=True)
    assert rows(edits.replay_change_batches(spark, small_dir, out)) == want
    before = sorted(p.name for p in (tmp_path / "replay" / "days").iterdir())
    assert rows(edits.replay_change_batches(spark, small_dir, out)) == want
    assert sorted(p.name for p in (tmp_path / "replay" / "days").iterdir()) == before


def test_a_stopped_replay_keeps_its_finished_days(spark, small_dir, tmp_path, monkeypatch):
    out, settle, runs = str(tmp_path / "replay"), edits._settle_days, []

    def settle_twice(run, *args):
        if len(runs) == 2:
            raise KeyboardInterrupt
        runs.append(run)
        settle(run, *args)

    monkeypatch.setattr(edits, "_settle_days", settle_twice)
    with pytest.raises(KeyboardInterrupt):
        edits.replay_change_batches(spark, small_dir, out, days_per_run=100)
    monkeypatch.setattr(edits, "_settle_days", settle)
    finished = (tmp_path / "replay" / "days" / "run=0" / "_SUCCESS").stat().st_mtime_ns
    assert rows(edits.replay_change_batches(spark, small_dir, out, days_per_run=100)) == simulate(duck(small_dir))
    assert (tmp_path / "replay" / "days" / "run=0" / "_SUCCESS").stat().st_mtime_ns == finished

"""Edit-log jobs: bulk merges of shift and assignment edits and their reports."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import changelog, merge, replay
from ..operators.validate import SHIFT_COLUMNS
from ..roster import Roster
from ..session import new_run_dir
from ..sources.tables import committed, read_table_at, write_checked, write_table


def merged_shifts(r: Roster) -> DataFrame:
    """The kept shifts after all usable shift edits."""
    return merge.merge_shift_edits(r.kept_shifts(), r.usable_shift_edits())


def write_merged_shifts(r: Roster, path: str) -> DataFrame:
    """The merged shifts, written once and read back, so that no later step repeats the merge."""
    write_table(merged_shifts(r), path)
    return read_table_at(r.spark, path)


def apply_shift_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the shift edit log into the kept shifts in one batch.

    Writes the updated shifts table, and in one pass the assignments that survive and those dropped
    with removed shifts; returns the shifts read back with the count of surviving bookings.
    """
    out = out_dir or new_run_dir(spark, "apply_shift_changes")
    r = Roster(spark, data_dir)
    shifts = write_merged_shifts(r, f"{out}/shifts")
    pairs = write_checked(spark, merge.pairs_after_shift_edits(r.kept_pairs(), shifts), f"{out}/assignments")
    return merge.with_assigned_staff(shifts, pairs.filter("reason IS NULL")).select(*SHIFT_COLUMNS, "assigned_staff")


def apply_assignment_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the assignment edit log after the shift edits, in one batch.

    Writes in one pass the updated assignments and a quarantine of winning takes that name a
    shift or worker that does not exist; returns the assignments read back.
    """
    out = out_dir or new_run_dir(spark, "apply_assignment_changes")
    r = Roster(spark, data_dir)
    return merged_assignments(r, write_merged_shifts(r, f"{out}/shifts"), f"{out}/assignments")


def schedule_change_notices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a notice for each booking that both edit logs added, dropped or moved; return them read back."""
    out = out_dir or new_run_dir(spark, "schedule_change_notices")
    r = Roster(spark, data_dir)
    shifts = write_merged_shifts(r, f"{out}/shifts")
    after = merged_assignments(r, shifts, f"{out}/assignments").select(*merge.PAIR).join(shifts, "shift_id")
    write_table(changelog.schedule_change_notices(r.bookings(), after), f"{out}/notices")
    return read_table_at(spark, f"{out}/notices")


def merged_assignments(r: Roster, shifts: DataFrame, path: str) -> DataFrame:
    """The assignments after both edit logs, given the merged shifts; written to ``path`` beside their quarantine."""
    surviving = r.kept_pairs().join(shifts.select("shift_id"), "shift_id", "left_semi")
    report = merge.merge_assignment_edits(shifts, surviving, r.usable_assignment_edits(), r.workers)
    return write_checked(r.spark, report, path).filter("reason IS NULL").select("shift_id", "worker_id", "assigned_at")


DAYS = "batch_date date, shift_edits bigint, assignment_edits bigint, shifts_after bigint, assignments_after bigint, seal bigint"
#: Days that a replay settles before it commits them.
DAYS_PER_RUN = 130


def _in_force(table: DataFrame, first_dates: dict[int, dt.date]) -> DataFrame:
    """Rows of the last run that covered their date. A run covers all dates from its first one on."""
    keep = F.lit(False)
    for run in first_dates:
        later = [day for other, day in first_dates.items() if other > run]
        keep = keep | ((F.col("run") == run) & (F.col("batch_date") < F.lit(min(later, default=dt.date.max))))
    return table.filter(keep)


def _settle_days(run: str, out: str, shifts: DataFrame, pairs: DataFrame, shift_edits: DataFrame, pair_edits: DataFrame, workers: DataFrame) -> None:
    """Write the changes of some days, given the state before them, and last the table of days that makes them count."""
    changes = []
    for name, table in zip(("shifts", "assignments"), replay.replay_days(shifts, pairs, shift_edits, pair_edits, workers)):
        path = f"{out}/{name}/{run}"
        table.repartitionByRange("batch_date", "shift_id").write.mode("overwrite").partitionBy("batch_date").parquet(path)
        changes.append(shifts.sparkSession.read.schema(table.schema).parquet(path))
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    both = replay.changes_per_date(shift_edits, changes[0], "shift").join(
        replay.changes_per_date(pair_edits, changes[1], "assignment"), "batch_date", "full").fillna(0)
    after = [(F.lit(table.count()) + F.sum(f"{name}_more").over(running)).cast("bigint").alias(f"{name}s_after")
             for name, table in (("shift", shifts), ("assignment", pairs))]
    seal = F.col("shift_seal").bitwiseXOR(F.col("assignment_seal")).alias("seal")
    write_table(both.select("batch_date", "shift_edits", "assignment_edits", *after, seal), f"{out}/days/{run}")


def replay_change_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None, days_per_run: int = DAYS_PER_RUN) -> DataFrame:
    """Replay both edit logs one calendar day of ``changed_at`` at a time, from the kept roster.

    The changes of each day are kept under ``out_dir`` as a partition of their own, so the state after any
    day can be read back: it is the start with all changes up to that day. A run with the same ``out_dir``
    continues from the state before the first day that is new, or whose edits differ from those applied. All
    earlier days stay as they are, so every day counts exactly once and the result is that of a fresh run.
    ``days_per_run`` days are settled and committed at a time, in date order, so a stop costs no more than
    those. Returns one row per day with its usable edits and the shifts and bookings after it.
    """
    out = out_dir or new_run_dir(spark, "replay")
    r = Roster(spark, data_dir)
    day = F.to_date("changed_at").alias("batch_date")
    shift_edits = r.usable_shift_edits().select("seq", "op", *SHIFT_COLUMNS, "changed_at", day)
    pair_edits = r.usable_assignment_edits().select("seq", "op", *merge.PAIR, "changed_at", day)
    columns = [c.split()[0] for c in DAYS.split(", ")]

    def stored(name: str, first_dates: dict[int, dt.date]) -> DataFrame:
        parts = [spark.read.parquet(f"{out}/{name}/run={n}").withColumn("run", F.lit(n)) for n in first_dates]
        return _in_force(functools.reduce(DataFrame.unionByName, parts), first_dates)

    # One row per calendar day that has an edit: bounded by the logs' time span, not their size.
    seals = {x.batch_date: x.seal for x in shift_edits.select("batch_date", F.xxhash64(*shift_edits.columns).alias("h")).unionByName(
        pair_edits.select("batch_date", F.xxhash64(*pair_edits.columns).alias("h"))).groupBy("batch_date").agg(F.bit_xor("h").alias("seal")).collect()}
    while True:
        runs = committed(spark, f"{out}/days", "run")
        first_dates = {n: spark.read.parquet(f"{out}/days/run={n}").agg(F.min("batch_date")).first()[0] for n in runs}
        done = {x.batch_date: x.seal for x in stored("days", first_dates).collect()} if runs else {}
        changed = [d for d in seals.keys() | done.keys() if seals.get(d) != done.get(d)]
        if not changed or not seals:
            break
        # A day that has lost all its edits is dropped by settling the day before it again.
        since = max((d for d in seals if d <= min(changed)), default=min(seals))
        until = sorted(d for d in seals if d >= since)[:days_per_run][-1]
        run, shifts, pairs = max(runs, default=-1) + 1, r.kept_shifts().select(*SHIFT_COLUMNS), r.kept_pairs()
        if runs:
            earlier = F.col("batch_date") < F.lit(since)
            shifts = replay.state_after(shifts, stored("shifts", first_dates).filter(earlier), ["shift_id"])
            pairs = replay.state_after(pairs, stored("assignments", first_dates).filter(earlier), merge.PAIR)
            write_table(shifts, f"{out}/start/run={run}/shifts")
            write_table(pairs, f"{out}/start/run={run}/assignments")
            shifts, pairs = (read_table_at(spark, f"{out}/start/run={run}/{name}") for name in ("shifts", "assignments"))
        new = F.col("batch_date").between(F.lit(since), F.lit(until))
        _settle_days(f"run={run}", out, shifts, pairs, shift_edits.filter(new), pair_edits.filter(new), r.workers)
    if not first_dates:
        return spark.createDataFrame([], DAYS).select(*columns[:-1])
    return stored("days", first_dates).select(*columns[:-1])

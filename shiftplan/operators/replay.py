"""Day-by-day replay of both edit logs in one pass over all days.

Batches are the calendar dates of ``changed_at``. In each batch the shift
edits are applied first (highest ``seq`` per shift wins; bookings of a shift
that is gone afterwards are dropped), then the assignment edits (highest
``seq`` per pair wins; a take counts only if its shift exists then and its
worker is known). A removed and later re-added shift does not regain its
old bookings.

The state after every date follows in closed form, without a pass per date:

* a shift exists after date ``d`` if its last winning edit up to ``d`` is an
  upsert, or it has none and existed at the start;
* a pair is booked after ``d`` if its last event up to ``d`` says so; its
  events are its winning edit per date (booked when a valid take) and every
  date its shift disappears (not booked), a removal sorting before an
  assignment edit of the same date.

A key has at most a few events per date. Together they are the changes of each date, and the
state after any date is the start with all changes up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .validate import SHIFT_COLUMNS

PAIR = ["shift_id", "worker_id"]


def winners_per_date(edits: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The highest-``seq`` edit of each key on each batch date."""
    return (edits.groupBy(*keys, "batch_date")
            .agg(F.max_by(F.struct("seq", "op", *payload), "seq").alias("_w"))
            .select(*keys, "batch_date", "_w.*"))


def replay_days(shifts0: DataFrame, pairs0: DataFrame, shift_edits: DataFrame, pair_edits: DataFrame,
                workers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of every batch date: (shifts, bookings).

    ``shift_edits`` and ``pair_edits`` are usable edits with a ``batch_date`` column. Both results have
    ``batch_date``, the key, its new columns, ``present`` after and ``before`` the change, and ``step``, which
    orders changes of one key on one date.
    """
    ws = winners_per_date(shift_edits, ["shift_id"], SHIFT_COLUMNS[1:])
    start = shifts0.select("shift_id", F.lit(True).alias("_at_start"))
    by_shift = Window.partitionBy("shift_id").orderBy("batch_date")
    sev = (ws.join(start, "shift_id", "left")
           .withColumn("exists", F.col("op") == "upsert")
           .withColumn("before", F.coalesce(F.lag("exists").over(by_shift), F.col("_at_start").isNotNull())))
    removals = sev.filter(F.col("before") & ~F.col("exists")).select("shift_id", "batch_date")

    wa = winners_per_date(pair_edits, PAIR, ["changed_at"])
    shift_state = sev.select("shift_id", F.col("batch_date").alias("_e_date"), F.col("exists").alias("_e_exists"))
    asof = (wa.join(shift_state, "shift_id").filter(F.col("_e_date") <= F.col("batch_date"))
            .groupBy(*PAIR, "batch_date").agg(F.max_by("_e_exists", "_e_date").alias("_exists_then")))
    known = workers.select("worker_id").distinct().withColumn("_known", F.lit(True))
    take_ok = (F.col("op") == "upsert") & F.coalesce(F.col("_exists_then"), F.col("_at_start").isNotNull()) \
        & F.col("_known").isNotNull()
    edit_events = (wa.join(asof, [*PAIR, "batch_date"], "left").join(start, "shift_id", "left")
                   .join(known, "worker_id", "left")
                   .select(*PAIR, "batch_date", F.lit(1).alias("_kind"), take_ok.alias("booked"),
                           F.when(take_ok, F.col("changed_at")).alias("assigned_at")))
    related = pairs0.select(*PAIR).unionByName(wa.select(*PAIR)).distinct()
    removal_events = related.join(removals, "shift_id").select(
        *PAIR, "batch_date", F.lit(0).alias("_kind"), F.lit(False).alias("booked"),
        F.lit(None).cast("timestamp_ntz").alias("assigned_at"))
    in_start = pairs0.select(*PAIR, F.lit(True).alias("_was"))
    by_pair = Window.partitionBy(*PAIR).orderBy("batch_date", "_kind")
    pev = (edit_events.unionByName(removal_events).join(in_start, PAIR, "left")
           .withColumn("before", F.coalesce(F.lag("booked").over(by_pair), F.col("_was").isNotNull())))
    shift_changes = sev.select("batch_date", F.lit(0).alias("step"), *SHIFT_COLUMNS, F.col("exists").alias("present"),
                               "before")
    return shift_changes, pev.select("batch_date", F.col("_kind").alias("step"), *PAIR, "assigned_at",
                                     F.col("booked").alias("present"), "before")


def state_after(start: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``start`` after all ``changes``."""
    rest = [c for c in start.columns if c not in keys]
    last = (changes.groupBy(*keys).agg(F.max_by(F.struct("present", *rest), F.struct("batch_date", "step")).alias("_l"))
            .select(*keys, "_l.*"))
    return start.join(last, keys, "left_anti").unionByName(last.filter("present").select(*start.columns))


def changes_per_date(edits: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """Per date: edits, a seal that differs if the edits do, and how many more keys are present after it."""
    seal = F.bit_xor(F.xxhash64(*edits.columns))
    more = changes.groupBy("batch_date").agg(F.sum(F.col("present").cast("long") - F.col("before").cast("long")).alias(f"{name}_more"))
    return edits.groupBy("batch_date").agg(F.count("*").alias(f"{name}_edits"), seal.alias(f"{name}_seal")).join(more, "batch_date", "full")

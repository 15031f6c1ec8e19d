"""Greedy proposals of people for open slots.

Shifts are visited by start, then id; each open slot takes, among the
shift's candidates not yet proposed for it or for an overlapping shift, an
own-ward person first, then the one with the fewest hours (booked in the
period plus already proposed), then the lowest id.

The walk is sequential, but two shifts only influence each other through a
person who could take both, and people take shifts of their own role. So each
role runs its own walk in one pandas task (``applyInPandas``), the roles in
parallel. A task gets its shifts and the free time of its people, and looks up
the candidates of a shift when it comes to it: all pairs of shifts and candidates
would grow with shifts times people. Step numbers are then assigned in
visiting order by a distributed sort and index, never in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.timecols import MICROS_PER_SECOND, micros_between
from .people import connected_components

DAY = 86_400 * MICROS_PER_SECOND
PROPOSALS = "shift_id long, start_us long, slot long, worker_id long"


def _walk(shifts: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
    """The greedy walk over some open shifts and the free time of all who could take them."""
    free = free.sort_values("worker_id", ignore_index=True)
    people, person = np.unique(free["worker_id"].to_numpy(), return_inverse=True)
    hours, busy_until = np.zeros(len(people)), np.full(len(people), np.iinfo("int64").min)
    hours[person] = free["base_hours"]
    free_from, free_to = free["from_us"].to_numpy(), free["to_us"].to_numpy()
    out = []
    for day, rows in shifts.sort_values(["start_us", "shift_id"]).groupby(shifts["start_us"] // DAY):
        today = np.flatnonzero((free_from < (day + 1) * DAY) & (free_to > day * DAY))
        spans = free.iloc[today]
        of_role, of_ward = spans.groupby("role").indices, spans.groupby(["role", "home_ward"]).indices
        for shift in rows.itertuples():
            start, end = shift.start_us, shift.end_us
            # Own-ward people come first; once none of them is left, all others are as good as each other.
            near = [today[found[key]] for found, key in ((of_ward, (shift.role, shift.ward_code)), (of_role, shift.role)) if key in found]
            near = [spans[(free_from[spans] <= start) & (free_to[spans] >= end)] for spans in near]
            for slot in range(1, shift.open_slots + 1):
                # Earlier proposals start no later, so they overlap if they end after this start.
                left = next((p for p in (person[spans] for spans in near) if (busy_until[p] <= start).any()), None)
                if left is None:
                    break
                left = left[busy_until[left] <= start]
                best = left[hours[left].argmin()]
                out.append((shift.shift_id, start, slot, people[best]))
                hours[best] += shift.shift_hours
                busy_until[best] = end
    return pd.DataFrame(out, columns=["shift_id", "start_us", "slot", "worker_id"])


def role_groups(spark: SparkSession, workers: DataFrame) -> DataFrame:
    """``role, group``: roles that share people, directly or through others, are in one group."""
    held = workers.select("worker_id", "role").filter("role IS NOT NULL").distinct()
    shared = held.groupBy("worker_id").agg(F.min("role").alias("a"), F.collect_set("role").alias("roles")).filter(F.size("roles") > 1)
    labels = connected_components(spark, held.select(F.col("role").alias("node")), shared.select("a", F.explode("roles").alias("b")).distinct())
    return labels.select(F.col("node").alias("role"), F.col("label").alias("group"))


def greedy_fill(spark: SparkSession, open_rows: DataFrame, free_time: DataFrame, workers: DataFrame, period_hours: DataFrame) -> DataFrame:
    """``step, shift_id, worker_id``: one row per proposal, numbered in the order made.

    A shift's candidates are the people of its role who have all of it in one span of ``free_time``,
    as in :func:`availability.candidates_in_free_time`. ``open_rows`` carries ``shift_id, ward_code, role,
    start_ts, end_ts, open_slots``; ``period_hours`` ``worker_id, hours`` booked in the period.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    groups = F.broadcast(role_groups(spark, workers))
    shifts = open_rows.join(groups, "role").select(
        F.col("group").alias("walk"), "shift_id", "ward_code", "role", "open_slots",
        micros_between(epoch, "start_ts").alias("start_us"), micros_between(epoch, "end_ts").alias("end_us"),
        (micros_between("start_ts", "end_ts") / F.lit(3_600_000_000.0)).alias("shift_hours"))
    free = (free_time.join(workers.select("worker_id", "role", "home_ward"), "worker_id").join(groups, "role")
            .join(period_hours.select("worker_id", "hours"), "worker_id", "left")
            .select(F.col("group").alias("walk_of"), "worker_id", "role", "home_ward", F.coalesce("hours", F.lit(0.0)).cast("double").alias("base_hours"),
                    micros_between(epoch, "free_from").alias("from_us"), micros_between(epoch, "free_to").alias("to_us")))
    proposals = shifts.groupBy("walk").cogroup(free.groupBy("walk_of")).applyInPandas(_walk, PROPOSALS).checkpoint()  # walked once, not for each pass of the sort
    ordered = proposals.orderBy("start_us", "shift_id", "slot")
    indexed = ordered.rdd.zipWithIndex().map(lambda p: (p[1] + 1, p[0]["shift_id"], p[0]["worker_id"]))
    return spark.createDataFrame(indexed, "step long, shift_id long, worker_id long")

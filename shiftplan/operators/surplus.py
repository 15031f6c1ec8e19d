"""Moving surplus people to open shifts of the same site and time.

Where several roles are short, it matters who moves: a shift that may give up one person should send the one whom no
other shift can replace. Only counts decide that: people per surplus shift and role, and open slots per role. For each
site and time they form a small flow problem with one node per role, solved at once for all shifts with
equal counts. Which persons fill which slots is then a matter of numbering both sides, which Spark does by joins.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .merge import with_assigned_staff
from .sequences import overlap_join

SLOT = ["site", "start_ts", "end_ts"]


def largest_flow(spare: list[int], people: list[dict[str, int]], wanted: dict[str, int]) -> list[dict[str, int]]:
    """How many people of each role every giver sends, so that as many slots as possible are filled.

    Giver ``i`` has ``people[i]`` by role and sends at most ``spare[i]``; role ``r`` takes at most ``wanted[r]``. When a role is
    full, a chain of givers can make room: each sends one person less of a role and one more of the next.
    """
    sent = [dict.fromkeys(p, 0) for p in people]
    open_slots, left, closed = dict(wanted), list(spare), set()
    for giver, roles in enumerate(people):
        for role in sorted(roles.keys() & wanted.keys()):
            count = min(left[giver], roles[role], open_slots[role])
            sent[giver][role] += count
            left[giver] -= count
            open_slots[role] -= count

    def chain(giver: int) -> list[tuple[int, str]] | None:
        """Givers and the roles that each sends one more of, from ``giver`` to a role with an open slot."""
        came, queue = {}, deque()

        def reach(i: int, before: str | None) -> None:
            for role in sorted(people[i]):
                if role in open_slots and role not in came and role not in closed and sent[i][role] < people[i][role]:
                    came[role] = (i, before)
                    queue.append(role)

        reach(giver, None)
        while queue:
            role = queue.popleft()
            if open_slots[role] > 0:
                steps = []
                while role is not None:
                    i, before = came[role]
                    steps.append((i, role))
                    role = before
                return steps[::-1]
            for i in range(len(people)):
                if sent[i].get(role, 0) > 0:
                    reach(i, role)
        closed.update(came)  # no chain leads from these roles to an open slot, now or later
        return None

    for giver in range(len(people)):
        while left[giver] > 0 and (steps := chain(giver)):
            room = [people[i][role] - sent[i][role] for i, role in steps]
            room += [sent[i][before] for (i, _), (_, before) in zip(steps[1:], steps)]
            count = min(left[giver], open_slots[steps[-1][1]], *room)
            for at, (i, role) in enumerate(steps):
                sent[i][role] += count
                if at:
                    sent[i][steps[at - 1][1]] -= count
            left[giver] -= count
            open_slots[steps[-1][1]] -= count
    return sent


def _planned(group: pd.DataFrame) -> pd.DataFrame:
    """Rows of givers, one per shift and role, with the number ``moves`` that each sends of the role."""
    wanted = {r: int(n) for r, n in zip(group["role"], group["wanted"]) if n > 0}
    givers = group[group["people"] > 0].sort_values(["shift_id", "role"])
    by_shift = [(int(k), rows) for k, rows in givers.groupby("shift_id", sort=True)]
    sent = largest_flow([int(rows["spare"].iloc[0]) for _, rows in by_shift],
                        [dict(zip(rows["role"], rows["people"].astype(int))) for _, rows in by_shift], wanted)
    return pd.DataFrame([(shift, role, n) for (shift, _), roles in zip(by_shift, sent) for role, n in roles.items() if n],
                        columns=["shift_id", "role", "moves"])


def surplus_moves(kept_shifts: DataFrame, bookings: DataFrame, workers: DataFrame, wards: DataFrame) -> DataFrame:
    """One row per person to move from an overstaffed shift to an open one, as many as there can be.

    A person moves only to a shift of their role, at the same site and time, and only without any other booking then.
    The same input gives the same moves, whatever the order of its rows.
    """
    shifts = with_assigned_staff(kept_shifts, bookings).join(wards.select("ward_code", "site"), "ward_code")
    over = (shifts.filter(F.col("assigned_staff") > F.col("required_staff"))
            .select("shift_id", "ward_code", *SLOT, (F.col("assigned_staff") - F.col("required_staff")).alias("spare")))
    short = (shifts.filter(F.col("assigned_staff") < F.col("required_staff"))
             .select("shift_id", "ward_code", "role", *SLOT, (F.col("required_staff") - F.col("assigned_staff")).alias("slots")))
    wanted = short.groupBy(*SLOT, "role").agg(F.sum("slots").alias("wanted"))
    movable = (over.join(bookings.select("shift_id", "worker_id"), "shift_id").join(workers.select("worker_id", "role"), "worker_id")
               .join(wanted, [*SLOT, "role"], "left_semi"))
    others = bookings.select("worker_id", F.col("shift_id").alias("b_shift"), F.col("start_ts").alias("b_start"), F.col("end_ts").alias("b_end"))
    busy = (overlap_join(movable.select("worker_id", "shift_id", "start_ts", "end_ts"), others, ["worker_id"], ("start_ts", "end_ts"),
                         ("b_start", "b_end")).filter(F.col("b_shift") != F.col("shift_id")).select("worker_id", "shift_id").distinct())
    movable = movable.join(busy, ["worker_id", "shift_id"], "left_anti")
    givers = movable.groupBy(*SLOT, "shift_id", "role", "spare").agg(F.count("*").alias("people"))
    counts = givers.withColumn("wanted", F.lit(0).cast("bigint")).unionByName(
        wanted.join(givers.select(*SLOT).distinct(), SLOT, "left_semi").select(
            *SLOT, F.lit(0).cast("bigint").alias("shift_id"), "role", F.lit(0).cast("bigint").alias("spare"), F.lit(0).cast("bigint").alias("people"), "wanted"))
    plan = counts.groupBy(*SLOT).applyInPandas(_planned, "shift_id long, role string, moves long")
    of_shift = Window.partitionBy("shift_id", "role").orderBy("worker_id")
    moving = movable.join(plan, ["shift_id", "role"]).withColumn("_n", F.row_number().over(of_shift)).filter("_n <= moves")
    same_slot = Window.partitionBy(*SLOT, "role")
    moving = moving.withColumn("place", F.row_number().over(same_slot.orderBy("shift_id", "worker_id")))
    slots = short.withColumn("_slot", F.explode(F.sequence(F.lit(1), F.col("slots").cast("int"))))
    slots = slots.withColumn("place", F.row_number().over(same_slot.orderBy("shift_id", "_slot")))
    return moving.join(slots.select(*SLOT, "role", "place", F.col("shift_id").alias("to_shift_id"), F.col("ward_code").alias("to_ward_code")),
                       [*SLOT, "role", "place"]).select(
        "worker_id", F.col("shift_id").alias("from_shift_id"), "to_shift_id", F.col("ward_code").alias("from_ward_code"),
        "to_ward_code", "start_ts", "end_ts")


def after_moves(pairs: DataFrame, moves: DataFrame) -> DataFrame:
    """The assignments with each moved person on their new shift; ``assigned_at`` stays."""
    moved = moves.select("worker_id", F.col("from_shift_id").alias("shift_id"), "to_shift_id")
    return pairs.join(moved, ["shift_id", "worker_id"], "left").select(
        F.coalesce("to_shift_id", "shift_id").alias("shift_id"), "worker_id", "assigned_at")

"""Bulk merges of the shift and assignment edit logs.

Within one batch the edit with the highest ``seq`` per key wins. The winner is
found with ``max_by`` in a grouped aggregation, which combines partially on the
map side, so a key edited many times never gathers its edits in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .validate import SHIFT_COLUMNS

PAIR = ["shift_id", "worker_id"]


def latest_edits(edits: DataFrame, keys: list[str]) -> DataFrame:
    """The highest-``seq`` edit of each key, all columns kept."""
    others = [c for c in edits.columns if c not in keys]
    return (
        edits.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), "seq").alias("_win"))
        .select(*keys, "_win.*")
    )


def merge_shift_edits(shifts: DataFrame, edits: DataFrame) -> DataFrame:
    """Shifts after one batch of usable shift edits (``SHIFT_COLUMNS``).

    A winning upsert replaces the whole shift or adds it; a winning delete
    removes it; untouched shifts stay as they are.
    """
    latest = latest_edits(edits.select("seq", "op", *SHIFT_COLUMNS), ["shift_id"])
    untouched = shifts.select(*SHIFT_COLUMNS).join(latest.select("shift_id"), "shift_id", "left_anti")
    upserts = latest.filter(F.col("op") == "upsert").select(*SHIFT_COLUMNS)
    return untouched.unionByName(upserts)


def pairs_after_shift_edits(pairs: DataFrame, shifts: DataFrame) -> DataFrame:
    """Pairs with ``reason`` 'removed_shift' where the shift is gone, otherwise null."""
    there = shifts.select("shift_id", F.lit(True).alias("_there"))
    return pairs.join(there, "shift_id", "left").withColumn("reason", F.when(F.col("_there").isNull(), "removed_shift")).drop("_there")


def with_assigned_staff(shifts: DataFrame, pairs: DataFrame) -> DataFrame:
    counts = pairs.groupBy("shift_id").agg(F.count("*").alias("assigned_staff"))
    return shifts.join(counts, "shift_id", "left").withColumn(
        "assigned_staff", F.coalesce("assigned_staff", F.lit(0)).cast("bigint")
    )


def merge_assignment_edits(shifts: DataFrame, pairs: DataFrame, edits: DataFrame, workers: DataFrame) -> DataFrame:
    """Assignments after one batch of usable assignment edits, and the takes that cannot be.

    Per pair the highest-seq edit decides: an upsert makes the pair present
    with ``assigned_at`` = the edit's ``changed_at``, a delete makes it absent.
    Untouched pairs keep their ``assigned_at``. A winning upsert that names a shift
    missing from ``shifts`` or an unknown worker has a ``reason``; all other rows have none.
    """
    latest = latest_edits(edits.select("seq", "op", "changed_at", *PAIR), PAIR)
    untouched = pairs.select(*PAIR, "assigned_at").join(latest.select(*PAIR), PAIR, "left_anti")
    takes = latest.filter(F.col("op") == "upsert").select(*PAIR, F.col("changed_at").alias("assigned_at"))
    judged = (takes.join(shifts.select("shift_id", F.lit(True).alias("_shift")), "shift_id", "left")
              .join(workers.select("worker_id", F.lit(True).alias("_worker")).distinct(), "worker_id", "left"))
    reason = F.when(F.col("_shift").isNull(), "unknown_shift").when(F.col("_worker").isNull(), "unknown_worker")
    return untouched.withColumn("reason", F.lit(None).cast("string")).unionByName(judged.select(*PAIR, "assigned_at", reason.alias("reason")))


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
MERGED_SHIFTS_CTE = """
latest_shift_edits AS (
  SELECT * FROM usable_shift_edits
  QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY seq DESC) = 1),
merged_shifts AS (
  SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff FROM kept_shifts
  WHERE shift_id NOT IN (SELECT shift_id FROM latest_shift_edits)
  UNION ALL
  SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff FROM latest_shift_edits
  WHERE op = 'upsert'),
surviving_pairs AS (
  SELECT * FROM kept_pairs WHERE shift_id IN (SELECT shift_id FROM merged_shifts)),
latest_pair_edits AS (
  SELECT * FROM usable_assignment_edits
  QUALIFY row_number() OVER (PARTITION BY shift_id, worker_id ORDER BY seq DESC) = 1),
merged_pairs AS (
  SELECT shift_id, worker_id, assigned_at FROM surviving_pairs s
  WHERE NOT EXISTS (SELECT 1 FROM latest_pair_edits l
                    WHERE l.shift_id = s.shift_id AND l.worker_id = s.worker_id)
  UNION ALL
  SELECT shift_id, worker_id, changed_at FROM latest_pair_edits
  WHERE op = 'upsert' AND shift_id IN (SELECT shift_id FROM merged_shifts)
    AND worker_id IN (SELECT worker_id FROM workers))"""

APPLY_SHIFT_CHANGES_SQL_BODY = MERGED_SHIFTS_CTE + """
SELECT m.shift_id, m.ward_code, m.role, m.start_ts, m.end_ts, m.required_staff,
       count(p.worker_id) AS assigned_staff
FROM merged_shifts m LEFT JOIN surviving_pairs p USING (shift_id)
GROUP BY m.shift_id, m.ward_code, m.role, m.start_ts, m.end_ts, m.required_staff"""

APPLY_ASSIGNMENT_CHANGES_SQL_BODY = MERGED_SHIFTS_CTE + "\nSELECT * FROM merged_pairs"

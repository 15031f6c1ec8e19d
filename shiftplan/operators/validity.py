"""Shifts and bookings as versions with validity times.

Each starting row and each upsert of a key is a version. It is valid from the moment of its edit until the
earliest later edit of the key, deletes included. Later means a higher ``seq``. Versions that were
replaced at once, or by an edit dated earlier, were never valid and have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .validate import SHIFT_COLUMNS

HISTORY_COLUMNS = ["log", "shift_id", "worker_id", "seq", "valid_from", "valid_to", *SHIFT_COLUMNS[1:], "assigned_at"]


def _versions(start: DataFrame, edits: DataFrame, keys: list[str]) -> DataFrame:
    """Versions of all keys; ``start`` and ``edits`` have the same value columns."""
    first = start.select("*", F.lit(None).cast("bigint").alias("seq"), F.lit("upsert").alias("op"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    rows = first.unionByName(edits.withColumnRenamed("changed_at", "valid_from"))
    later = Window.partitionBy(*keys).orderBy(F.col("seq").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("valid_to", F.min("valid_from").over(later)).filter("op = 'upsert'").drop("op")
    return rows.filter(F.col("valid_to").isNull() | F.col("valid_from").isNull() | (F.col("valid_to") > F.col("valid_from")))


def roster_history(kept_shifts: DataFrame, kept_pairs: DataFrame, shift_edits: DataFrame, pair_edits: DataFrame, workers: DataFrame) -> DataFrame:
    """All versions of shifts and of bookings, with ``log`` 'shift' or 'assignment'.

    Bookings are those of kept shifts and known workers, whatever happened to the shift.
    """
    shifts = _versions(kept_shifts.select(*SHIFT_COLUMNS),
                       shift_edits.select("seq", "op", "changed_at", *SHIFT_COLUMNS), ["shift_id"])
    known = (pair_edits.join(kept_shifts.select("shift_id"), "shift_id", "left_semi").join(workers.select("worker_id"), "worker_id", "left_semi")
             .select("seq", "op", "changed_at", "shift_id", "worker_id", F.col("changed_at").alias("assigned_at")))
    pairs = _versions(kept_pairs.select("shift_id", "worker_id", "assigned_at"), known, ["shift_id", "worker_id"])
    both = shifts.withColumn("log", F.lit("shift")).unionByName(pairs.withColumn("log", F.lit("assignment")),
                                                                allowMissingColumns=True)
    return both.select(*HISTORY_COLUMNS)


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
ROSTER_HISTORY_SQL_BODY = """
pair_edits AS (SELECT * FROM usable_assignment_edits WHERE shift_id IN (SELECT shift_id FROM kept_shifts)
               AND worker_id IN (SELECT worker_id FROM workers)),
versions AS (
  SELECT 'shift' AS log, shift_id, CAST(NULL AS BIGINT) AS worker_id, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS valid_from,
         (SELECT min(changed_at) FROM usable_shift_edits e WHERE e.shift_id = s.shift_id) AS valid_to,
         ward_code, role, start_ts, end_ts, required_staff, CAST(NULL AS TIMESTAMP) AS assigned_at FROM kept_shifts s
  UNION ALL
  SELECT 'shift', shift_id, NULL, seq, changed_at,
         (SELECT min(changed_at) FROM usable_shift_edits e WHERE e.shift_id = s.shift_id AND e.seq > s.seq),
         ward_code, role, start_ts, end_ts, required_staff, NULL FROM usable_shift_edits s WHERE op = 'upsert'
  UNION ALL
  SELECT 'assignment', shift_id, worker_id, NULL, NULL,
         (SELECT min(changed_at) FROM pair_edits e WHERE e.shift_id = p.shift_id AND e.worker_id = p.worker_id),
         NULL, NULL, NULL, NULL, NULL, assigned_at FROM kept_pairs p
  UNION ALL
  SELECT 'assignment', shift_id, worker_id, seq, changed_at,
         (SELECT min(changed_at) FROM pair_edits e WHERE e.shift_id = p.shift_id AND e.worker_id = p.worker_id AND e.seq > p.seq),
         NULL, NULL, NULL, NULL, NULL, changed_at FROM pair_edits p WHERE op = 'upsert')
SELECT * FROM versions WHERE valid_to IS NULL OR valid_from IS NULL OR valid_to > valid_from"""

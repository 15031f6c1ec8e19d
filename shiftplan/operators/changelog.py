"""Reports over the edit logs: compaction, point-in-time rebuilds, late and
out-of-order arrivals, hand-overs, churn, last-minute releases and diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.timecols import MICROS_PER_SECOND, hours_between, micros_between, ntz, to_datetime
from .merge import PAIR, merge_assignment_edits, merge_shift_edits
from .validate import SHIFT_COLUMNS

DIFF_COLUMNS = ["ward_code", "role", "start_ts", "end_ts", "required_staff"]


def compact_log(edits: DataFrame, keys: list[str]) -> DataFrame:
    """The winning edit of each key with the number of usable edits of that key."""
    others = [c for c in edits.columns if c not in keys]
    return (
        edits.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), "seq").alias("_win"), F.count("*").alias("edits"))
        .select(*keys, "_win.*", "edits")
    )


def compacted_summary(shift_log: DataFrame, pair_log: DataFrame) -> DataFrame:
    """One row per key of both compacted logs: ``log, shift_id, worker_id, seq, op, edits``."""
    shifts = shift_log.select(
        F.lit("shift").alias("log"), "shift_id", F.lit(None).cast("bigint").alias("worker_id"), "seq", "op", "edits"
    )
    pairs = pair_log.select(F.lit("assignment").alias("log"), "shift_id", "worker_id", "seq", "op", "edits")
    return shifts.unionByName(pairs)


def change_log_compaction(shift_edits: DataFrame, assignment_edits: DataFrame) -> DataFrame:
    """Both logs compacted to one winning edit per key, deletes kept as tombstones."""
    return compacted_summary(compact_log(shift_edits, ["shift_id"]), compact_log(assignment_edits, PAIR))


def shift_history_as_of(kept_shifts: DataFrame, shift_edits: DataFrame, at) -> DataFrame:
    """Shifts as they stood at ``at``: the kept shifts with the edits made up to then."""
    made = shift_edits.filter(F.col("changed_at") <= ntz(to_datetime(at)))
    return merge_shift_edits(kept_shifts, made).select(*SHIFT_COLUMNS)


def assignments_as_of(kept_shifts: DataFrame, kept_pairs: DataFrame, assignment_edits: DataFrame,
                      workers: DataFrame, at, known=None) -> DataFrame:
    """Bookings as they stood at ``at``, as known at ``known`` (default ``at``).

    An edit counts if it was made by ``at`` and had arrived by ``known``.
    """
    known = at if known is None else known
    seen = assignment_edits.filter(
        (F.col("changed_at") <= ntz(to_datetime(at))) & (F.col("received_at") <= ntz(to_datetime(known)))
    )
    pairs = merge_assignment_edits(kept_shifts, kept_pairs, seen, workers).filter("reason IS NULL").drop("reason")
    return pairs


def late_arriving_changes(assignment_edits: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Edits that arrived more than ``max_delay_seconds`` late, or after a newer edit of their pair."""
    later = Window.partitionBy(*PAIR).orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = assignment_edits.withColumn("_first_newer", F.min("received_at").over(later))
    delay = F.floor(micros_between("changed_at", "received_at") / F.lit(MICROS_PER_SECOND)).cast("bigint")
    overtaken = F.coalesce(F.col("_first_newer") < F.col("received_at"), F.lit(False))
    out = rows.select("seq", "shift_id", "worker_id", "op", delay.alias("delay_seconds"), overtaken.alias("overtaken"))
    return out.filter((F.col("delay_seconds") > max_delay_seconds) | F.col("overtaken"))


def handover_events(assignment_edits: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Releases matched with the earliest take of the same shift by someone else within the window.

    Takes are bucketed by ``window_minutes`` of ``changed_at``; a release only
    probes its own bucket and the next, so each shift's releases are paired
    with nearby takes only.
    """
    width = window_minutes * 60 * MICROS_PER_SECOND
    epoch = ntz("1970-01-01 00:00:00")

    def bucket(moment: str) -> Column:
        return F.floor(micros_between(epoch, moment) / F.lit(width)).cast("bigint")

    releases = assignment_edits.filter(F.col("op") == "delete").select(
        F.col("seq").alias("release_seq"), "shift_id", F.col("worker_id").alias("from_worker_id"),
        F.col("changed_at").alias("released_at"),
    ).withColumn("_b", F.explode(F.array(bucket("released_at"), bucket("released_at") + 1)))
    takes = assignment_edits.filter(F.col("op") == "upsert").select(
        F.col("seq").alias("take_seq"), "shift_id", F.col("worker_id").alias("to_worker_id"),
        F.col("changed_at").alias("taken_at"),
    ).withColumn("_b", bucket("taken_at"))
    limit = F.timestamp_add("MINUTE", F.lit(window_minutes), F.col("released_at"))
    pairs = releases.join(takes, ["shift_id", "_b"]).filter(
        (F.col("to_worker_id") != F.col("from_worker_id"))
        & (F.col("taken_at") >= F.col("released_at")) & (F.col("taken_at") <= limit)
    )
    best = pairs.groupBy("release_seq", "shift_id", "from_worker_id", "released_at").agg(
        F.min(F.struct("taken_at", "take_seq", "to_worker_id")).alias("_m")
    )
    return best.select(
        "release_seq", "shift_id", "from_worker_id", F.col("_m.to_worker_id").alias("to_worker_id"),
        "released_at", F.col("_m.taken_at").alias("taken_at"),
    )


def assignment_churn_per_shift(assignment_edits: DataFrame, kept_shifts: DataFrame) -> DataFrame:
    """Takes, releases, distinct people and first/last edit time per kept shift."""
    edits = assignment_edits.join(kept_shifts.select("shift_id", "ward_code"), "shift_id")
    people = edits.select("shift_id", "worker_id").distinct().groupBy("shift_id").agg(F.count("*").alias("people"))
    counts = edits.groupBy("shift_id", "ward_code").agg(
        F.count(F.when(F.col("op") == "upsert", 1)).alias("takes"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("releases"),
        F.min("changed_at").alias("first_edit_at"), F.max("changed_at").alias("last_edit_at"),
    )
    return counts.join(people, "shift_id").select(
        "shift_id", "ward_code", "takes", "releases", "people", "first_edit_at", "last_edit_at"
    )


def last_minute_releases(assignment_edits: DataFrame, kept_shifts: DataFrame, notice_hours: float = 24.0) -> DataFrame:
    """Releases made less than ``notice_hours`` before the shift starts, or after it started."""
    releases = assignment_edits.filter(F.col("op") == "delete").join(
        kept_shifts.select("shift_id", "ward_code", "start_ts"), "shift_id"
    )
    out = releases.select(
        "seq", "shift_id", "worker_id", "ward_code", "start_ts", "changed_at",
        hours_between("changed_at", "start_ts").alias("hours_before"),
    )
    return out.filter(F.col("hours_before") < F.lit(float(notice_hours)))


def snapshot_diff_shifts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per shift added, removed or changed between two shift tables."""
    b = before.select("shift_id", *[F.col(c).alias(f"old_{c}") for c in DIFF_COLUMNS], F.lit(True).alias("_in_old"))
    a = after.select("shift_id", *[F.col(c).alias(f"new_{c}") for c in DIFF_COLUMNS], F.lit(True).alias("_in_new"))
    both = b.join(a, "shift_id", "full_outer")
    differs = {c: ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in DIFF_COLUMNS}
    changed_cols = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in DIFF_COLUMNS]))
    present_both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(F.size(changed_cols) > 0, "changed")
    )
    out = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        "shift_id", "change",
        F.when(present_both, changed_cols).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        "old_start_ts", "new_start_ts", "old_required_staff", "new_required_staff",
    )


def schedule_change_notices(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed for each person: shifts added, dropped or moved to another ward or time.

    Both tables hold bookings with their shift's ``ward_code, start_ts, end_ts``.
    """
    place = ["ward_code", "start_ts", "end_ts"]
    old = before.select(*PAIR, *(F.col(c).alias(f"old_{c}") for c in place))
    new = after.select(*PAIR, *(F.col(c).alias(f"new_{c}") for c in place))
    moved = F.array(*(F.col(f"old_{c}") == F.col(f"new_{c}") for c in place))
    change = (F.when(F.col("old_start_ts").isNull(), "added").when(F.col("new_start_ts").isNull(), "dropped")
              .when(F.exists(moved, lambda same: ~same), "moved"))
    both = old.join(new, PAIR, "full_outer").withColumn("change", change).filter("change IS NOT NULL")
    return both.select("worker_id", "shift_id", "change", *(f"{when}_{c}" for c in place for when in ("old", "new")))


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
CHANGE_LOG_COMPACTION_SQL_BODY = """
SELECT 'shift' AS log, shift_id, CAST(NULL AS BIGINT) AS worker_id, max(seq) AS seq, arg_max(op, seq) AS op,
       count(*) AS edits
FROM usable_shift_edits GROUP BY shift_id
UNION ALL
SELECT 'assignment', shift_id, worker_id, max(seq), arg_max(op, seq), count(*)
FROM usable_assignment_edits GROUP BY shift_id, worker_id"""

SHIFT_HISTORY_AS_OF_SQL_BODY = """
latest_edits AS (
  SELECT * FROM usable_shift_edits WHERE changed_at <= TIMESTAMP '2024-03-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY seq DESC) = 1)
SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff FROM kept_shifts
WHERE shift_id NOT IN (SELECT shift_id FROM latest_edits)
UNION ALL
SELECT shift_id, ward_code, role, start_ts, end_ts, required_staff FROM latest_edits WHERE op = 'upsert'"""

ASSIGNMENTS_AS_OF_SQL_BODY = """
latest_edits AS (
  SELECT * FROM usable_assignment_edits
  WHERE changed_at <= TIMESTAMP '2024-03-01 00:00:00' AND received_at <= TIMESTAMP '2024-03-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY shift_id, worker_id ORDER BY seq DESC) = 1)
SELECT shift_id, worker_id, assigned_at FROM kept_pairs p
WHERE NOT EXISTS (SELECT 1 FROM latest_edits l WHERE l.shift_id = p.shift_id AND l.worker_id = p.worker_id)
UNION ALL
SELECT shift_id, worker_id, changed_at FROM latest_edits
WHERE op = 'upsert' AND shift_id IN (SELECT shift_id FROM kept_shifts)
  AND worker_id IN (SELECT worker_id FROM workers)"""

LATE_ARRIVING_CHANGES_SQL_BODY = """
marked AS (
  SELECT seq, shift_id, worker_id, op,
         CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
         coalesce(min(received_at) OVER (PARTITION BY shift_id, worker_id ORDER BY seq DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < received_at,
                  false) AS overtaken
  FROM usable_assignment_edits)
SELECT * FROM marked WHERE delay_seconds > 3600 OR overtaken"""

HANDOVER_EVENTS_SQL_BODY = """
matched AS (
  SELECT r.seq AS release_seq, r.shift_id, r.worker_id AS from_worker_id, t.worker_id AS to_worker_id,
         r.changed_at AS released_at, t.changed_at AS taken_at
  FROM usable_assignment_edits r JOIN usable_assignment_edits t
    ON r.shift_id = t.shift_id AND t.worker_id <> r.worker_id
   AND t.changed_at >= r.changed_at AND t.changed_at <= r.changed_at + INTERVAL 10 MINUTE
  WHERE r.op = 'delete' AND t.op = 'upsert'
  QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY t.changed_at, t.seq) = 1)
SELECT * FROM matched"""

ASSIGNMENT_CHURN_PER_SHIFT_SQL_BODY = """
SELECT e.shift_id, s.ward_code, count(*) FILTER (WHERE e.op = 'upsert') AS takes,
       count(*) FILTER (WHERE e.op = 'delete') AS releases, count(DISTINCT e.worker_id) AS people,
       min(e.changed_at) AS first_edit_at, max(e.changed_at) AS last_edit_at
FROM usable_assignment_edits e JOIN kept_shifts s USING (shift_id) GROUP BY e.shift_id, s.ward_code"""

LAST_MINUTE_RELEASES_SQL_BODY = """
SELECT * FROM (
  SELECT e.seq, e.shift_id, e.worker_id, s.ward_code, s.start_ts, e.changed_at,
         (epoch_us(s.start_ts) - epoch_us(e.changed_at)) / 3.6e9 AS hours_before
  FROM usable_assignment_edits e JOIN kept_shifts s USING (shift_id) WHERE e.op = 'delete')
WHERE hours_before < 24"""

SNAPSHOT_DIFF_SHIFTS_SQL_BODY = """
paired AS (
  SELECT coalesce(b.shift_id, a.shift_id) AS shift_id, b.shift_id IS NOT NULL AS in_old, a.shift_id IS NOT NULL AS in_new,
         list_filter([CASE WHEN b.ward_code IS DISTINCT FROM a.ward_code THEN 'ward_code' END,
                      CASE WHEN b.role IS DISTINCT FROM a.role THEN 'role' END,
                      CASE WHEN b.start_ts IS DISTINCT FROM a.start_ts THEN 'start_ts' END,
                      CASE WHEN b.end_ts IS DISTINCT FROM a.end_ts THEN 'end_ts' END,
                      CASE WHEN b.required_staff IS DISTINCT FROM a.required_staff THEN 'required_staff' END],
                     lambda x: x IS NOT NULL) AS cols,
         b.start_ts AS old_start_ts, a.start_ts AS new_start_ts,
         b.required_staff AS old_required_staff, a.required_staff AS new_required_staff
  FROM kept_shifts b FULL OUTER JOIN merged_shifts a ON a.shift_id = b.shift_id)
SELECT shift_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN cols ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
       old_start_ts, new_start_ts, old_required_staff, new_required_staff
FROM paired WHERE NOT in_old OR NOT in_new OR len(cols) > 0"""

SCHEDULE_CHANGE_NOTICES_SQL_BODY = """
after AS (SELECT p.worker_id, p.shift_id, m.ward_code, m.start_ts, m.end_ts FROM merged_pairs p JOIN merged_shifts m USING (shift_id)),
paired AS (
  SELECT coalesce(a.worker_id, b.worker_id) AS worker_id, coalesce(a.shift_id, b.shift_id) AS shift_id,
         CASE WHEN b.shift_id IS NULL THEN 'added' WHEN a.shift_id IS NULL THEN 'dropped'
              WHEN (a.ward_code, a.start_ts, a.end_ts) <> (b.ward_code, b.start_ts, b.end_ts) THEN 'moved' END AS change,
         b.ward_code AS old_ward_code, a.ward_code AS new_ward_code, b.start_ts AS old_start_ts, a.start_ts AS new_start_ts,
         b.end_ts AS old_end_ts, a.end_ts AS new_end_ts
  FROM bookings b FULL JOIN after a ON a.worker_id = b.worker_id AND a.shift_id = b.shift_id)
SELECT * FROM paired WHERE change IS NOT NULL"""

"""How slots were filled and given up again: fill histories of open shifts, causes of releases, repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from .. import settings
from ..functions.timecols import hours_between, period_id
from .periods import period_sql
from .sequences import containing_join, interval_union

CAUSES = ("sick", "swap", "cancel")


def open_slot_fill_history(kept_shifts: DataFrame, kept_pairs: DataFrame, edits: DataFrame, workers: DataFrame) -> DataFrame:
    """Per open shift its starting state and every take and release before its start, in the order of ``seq``.

    ``staff_after`` and ``open_slots_after`` say how the shift stood after each event. An event that changes nothing has a row too.
    """
    booked = kept_pairs.groupBy("shift_id").agg(F.count("*").alias("_booked"))
    shifts = (kept_shifts.select("shift_id", "ward_code", "start_ts", "required_staff").join(booked, "shift_id", "left")
              .fillna(0, ["_booked"]).filter(F.col("_booked") < F.col("required_staff")))
    events = (edits.select("shift_id", "worker_id", "seq", "op", "changed_at").join(workers.select("worker_id"), "worker_id", "left_semi")
              .join(shifts, "shift_id").filter(F.col("changed_at") < F.col("start_ts"))
              .join(kept_pairs.select("shift_id", "worker_id", F.lit(True).alias("_at_start")),
                    ["shift_id", "worker_id"], "left"))
    present = F.col("op") == "upsert"
    before = F.coalesce(F.lag(present).over(Window.partitionBy("shift_id", "worker_id").orderBy("seq")),
                        F.col("_at_start"), F.lit(False))
    events = events.withColumn("_more", present.cast("int") - before.cast("int")).drop("_at_start")
    starts = shifts.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (("worker_id", "bigint"), ("seq", "bigint"), ("op", "string"), ("changed_at", "timestamp_ntz"))), F.lit(0).alias("_more"))
    in_order = Window.partitionBy("shift_id").orderBy(F.col("seq").asc_nulls_first())
    staff = F.col("_booked") + F.sum("_more").over(in_order)
    return starts.unionByName(events).select(
        "shift_id", (F.row_number().over(in_order) - 1).cast("bigint").alias("event_no"), "ward_code", "seq", "op",
        "worker_id", "changed_at",
        hours_between("changed_at", "start_ts").alias("hours_before"), staff.cast("bigint").alias("staff_after"),
        F.greatest(F.col("required_staff") - staff, F.lit(0)).cast("bigint").alias("open_slots_after"))


def release_causes(kept_shifts: DataFrame, edits: DataFrame, reasons: DataFrame, anchor: dt.date = settings.ANCHOR) -> DataFrame:
    """Releases per ward, period and cause, the people among them, and how many somebody else took over before the start."""
    stated = F.lower(F.regexp_replace("reason", r"^\s+|\s+$", ""))
    causes = reasons.select("seq", F.when(stated.isin(*CAUSES), stated).alias("cause")).groupBy("seq").agg(F.max("cause").alias("cause"))
    on_shift = edits.select("seq", "op", "shift_id", "worker_id", "changed_at").join(kept_shifts.select("shift_id", "ward_code", "start_ts"), "shift_id")
    # A release is taken over if the last take in time, or the last by anyone else than its taker, came after it.
    in_time = on_shift.filter((F.col("op") == "upsert") & (F.col("changed_at") < F.col("start_ts")))
    last = in_time.groupBy("shift_id", "worker_id").agg(F.max("seq").alias("_seq"))
    ranked = last.withColumn("_n", F.row_number().over(Window.partitionBy("shift_id").orderBy(F.desc("_seq")))).filter("_n <= 2")
    takers = ranked.groupBy("shift_id").agg(F.max(F.when(F.col("_n") == 1, F.col("worker_id"))).alias("_taker"),
                                            F.max("_seq").alias("_last"), F.max(F.when(F.col("_n") == 2, F.col("_seq"))).alias("_other"))
    taken = F.when(F.col("_taker") != F.col("worker_id"), F.col("_last")).otherwise(F.col("_other")) > F.col("seq")
    releases = on_shift.filter("op = 'delete'").join(takers, "shift_id", "left").join(causes, "seq", "left")
    return releases.groupBy("ward_code", period_id("start_ts", anchor).alias("period_id"), F.coalesce("cause", F.lit("unknown")).alias("cause")).agg(
        F.count("*").alias("releases"), F.countDistinct("worker_id").alias("workers"),
        F.count_if(taken).alias("refilled"))


def bookings_to_release(bookings: DataFrame) -> DataFrame:
    """The fewest bookings whose release leaves nobody on two overlapping shifts.

    Of overlapping bookings, keeping the one that ends first leaves most room for others, so going
    through a person's bookings by their end and keeping each that fits keeps as many as possible. That is
    done for each unbroken stretch of a person's bookings, which nothing outside of it touches.
    """
    stretches = interval_union(bookings, ["worker_id"]).select("worker_id", F.col("start_ts").alias("_from"),
                                                               F.col("end_ts").alias("_to"))
    placed = containing_join(bookings.select("worker_id", "shift_id", "ward_code", "start_ts", "end_ts"), stretches,
                             ["worker_id"], ("start_ts", "end_ts"), ("_from", "_to"))
    in_order = F.array_sort(F.collect_list(F.struct("end_ts", "start_ts", "shift_id", "ward_code")))
    groups = placed.groupBy("worker_id", "_from").agg(in_order.alias("rows")).filter(F.size("rows") > 1)
    none = F.filter("rows", lambda r: F.lit(False))
    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("busy"), none.alias("out"))

    def visit(done, row):
        clash = F.coalesce(row["start_ts"] < done["busy"], F.lit(False))
        return F.struct(F.when(clash, done["busy"]).otherwise(row["end_ts"]).alias("busy"),
                        F.when(clash, F.concat(done["out"], F.array(row))).otherwise(done["out"]).alias("out"))

    released = groups.select("worker_id",
                             F.explode(F.aggregate("rows", start, visit, lambda done: done["out"])).alias("r"))
    return released.select("r.shift_id", "worker_id", "r.ward_code", "r.start_ts", "r.end_ts")


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
OPEN_SLOT_FILL_HISTORY_SQL_BODY = """
open_now AS (SELECT s.*, (SELECT count(*) FROM kept_pairs p WHERE p.shift_id = s.shift_id) AS booked FROM kept_shifts s),
events AS (SELECT e.*, o.ward_code, o.start_ts, o.required_staff FROM usable_assignment_edits e JOIN open_now o USING (shift_id)
           WHERE o.booked < o.required_staff AND e.changed_at < o.start_ts AND e.worker_id IN (SELECT worker_id FROM workers)),
staffed AS (
  SELECT *, (SELECT count(*) FROM (
      SELECT worker_id FROM kept_pairs p WHERE p.shift_id = e.shift_id
        AND NOT EXISTS (SELECT 1 FROM events x WHERE x.shift_id = p.shift_id AND x.worker_id = p.worker_id AND x.seq <= e.seq)
      UNION ALL
      SELECT worker_id FROM events x WHERE x.shift_id = e.shift_id AND x.seq <= e.seq
      GROUP BY worker_id HAVING arg_max(op, seq) = 'upsert')) AS staff FROM events e)
SELECT shift_id, CAST(0 AS BIGINT) AS event_no, ward_code, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS op, CAST(NULL AS BIGINT) AS worker_id,
       CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS DOUBLE) AS hours_before, booked AS staff_after, required_staff - booked AS open_slots_after
FROM open_now WHERE booked < required_staff
UNION ALL
SELECT shift_id, row_number() OVER (PARTITION BY shift_id ORDER BY seq), ward_code, seq, op, worker_id, changed_at,
       (epoch_us(start_ts) - epoch_us(changed_at)) / 3.6e9, staff, greatest(required_staff - staff, 0) FROM staffed"""

RELEASE_CAUSES_SQL_BODY = f"""
reasons AS (SELECT DISTINCT seq, lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')) AS cause FROM release_reasons),
releases AS (SELECT e.*, s.ward_code, s.start_ts FROM usable_assignment_edits e JOIN kept_shifts s USING (shift_id) WHERE op = 'delete')
SELECT r.ward_code, {period_sql('r.start_ts')} AS period_id,
       CASE WHEN c.cause IN ('sick', 'swap', 'cancel') THEN c.cause ELSE 'unknown' END AS cause,
       count(*) AS releases, count(DISTINCT r.worker_id) AS workers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM usable_assignment_edits t WHERE t.shift_id = r.shift_id AND t.op = 'upsert'
                                      AND t.worker_id <> r.worker_id AND t.seq > r.seq AND t.changed_at < r.start_ts)) AS refilled
FROM releases r LEFT JOIN reasons c USING (seq) GROUP BY 1, 2, 3"""

"""Continuity of care: how many people consecutive shifts of a ward share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def next_starts(bookings: DataFrame) -> DataFrame:
    """``ward_code, end_ts, next_start``: the first start of a booked shift at or after each end, per ward.

    Only different times are put in order. A ward has few of them however many shifts it has.
    """
    starts = bookings.select("ward_code", F.col("start_ts").alias("at"), F.lit(True).alias("starts")).distinct()
    ends = bookings.select("ward_code", F.col("end_ts").alias("at"), F.lit(False).alias("starts")).distinct()
    onward = Window.partitionBy("ward_code").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    times = starts.union(ends).withColumn("next_start", F.min(F.when(F.col("starts"), F.col("at"))).over(onward))
    return times.filter("NOT starts AND next_start IS NOT NULL").select("ward_code", F.col("at").alias("end_ts"), "next_start")


def ward_handover_quality(bookings: DataFrame) -> DataFrame:
    """Per ward, how many shifts are followed by another, and how far their staff stay on.

    The incoming crew is everybody booked on the ward's shifts that start next after the shift's end.
    """
    people = bookings.select("ward_code", "shift_id", "worker_id", "end_ts").distinct()
    incoming = bookings.select("ward_code", F.col("start_ts").alias("next_start"), "worker_id").distinct()
    crews = incoming.groupBy("ward_code", "next_start").agg(F.count("*").alias("crew"))
    outgoing = people.join(next_starts(bookings), ["ward_code", "end_ts"])
    stayed = outgoing.join(incoming.withColumn("stays", F.lit(1)), ["ward_code", "next_start", "worker_id"], "left")
    shifts = (stayed.groupBy("ward_code", "shift_id", "next_start").agg(F.count("stays").alias("stayed"))
              .join(crews, ["ward_code", "next_start"]))
    return shifts.groupBy("ward_code").agg(
        F.count("*").alias("handovers"), F.count_if(F.col("stayed") > 0).alias("shared"),
        F.avg((F.col("stayed") > 0).cast("double")).alias("shared_rate"), F.avg(F.col("stayed") / F.col("crew")).alias("mean_carryover"))


# Reference answer in DuckDB SQL, to be wrapped by validate.with_kept.
WARD_HANDOVER_QUALITY_SQL_BODY = """
followed AS (
  SELECT b.ward_code, b.shift_id, (SELECT min(n.start_ts) FROM bookings n WHERE n.ward_code = b.ward_code AND n.start_ts >= b.end_ts) AS next_start
  FROM (SELECT DISTINCT ward_code, shift_id, end_ts FROM bookings) b),
carried AS (
  SELECT f.ward_code, f.shift_id, count(DISTINCT n.worker_id) AS crew,
         count(DISTINCT n.worker_id) FILTER (WHERE n.worker_id IN (SELECT worker_id FROM bookings o WHERE o.shift_id = f.shift_id)) AS stayed
  FROM followed f JOIN bookings n ON n.ward_code = f.ward_code AND n.start_ts = f.next_start GROUP BY f.ward_code, f.shift_id)
SELECT ward_code, count(*) AS handovers, count(*) FILTER (WHERE stayed > 0) AS shared,
       count(*) FILTER (WHERE stayed > 0) / count(*) AS shared_rate, avg(stayed / crew) AS mean_carryover
FROM carried GROUP BY ward_code"""

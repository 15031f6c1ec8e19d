"""Roster view jobs: planned shifts, open shifts, available workers, schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import settings
from ..functions.timecols import period_of
from ..operators import views
from ..operators.periods import starts_in_period
from ..roster import Roster


def planned_shifts(spark: SparkSession, data_dir: str, as_of=settings.AS_OF, scope: str = "period") -> DataFrame:
    """View 1: who is booked on which current shift."""
    r = Roster(spark, data_dir)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    return views.planned_shifts(current, r.raw("assignments"), r.workers)


def open_shifts(spark: SparkSession, data_dir: str, as_of=settings.AS_OF, scope: str = "period") -> DataFrame:
    """View 2: current shifts that still need people."""
    r = Roster(spark, data_dir)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    return views.open_shifts(current, r.raw("assignments"), r.workers)


def available_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """View 3: per timeframe, people with no overlapping booking in any period."""
    r = Roster(spark, data_dir)
    return views.available_workers(r.workers, r.timeframes, r.bookings())


def declared_available_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """View 3, strict reading: free people who also offered the whole timeframe."""
    r = Roster(spark, data_dir)
    return views.declared_available_workers(r.workers, r.timeframes, r.merged_offers(), r.bookings())


def worker_schedule(spark: SparkSession, data_dir: str, as_of=settings.AS_OF) -> DataFrame:
    """Each person's bookings in the period holding ``as_of``, numbered in time order."""
    r = Roster(spark, data_dir)
    current = r.kept_shifts(starts_in_period(period_of(as_of, r.anchor), r.anchor))
    return views.worker_schedule(views.planned_shifts(current, r.raw("assignments"), r.workers))


def merge_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's kept offers joined into maximal continuous spans."""
    return Roster(spark, data_dir).merged_offers().select("worker_id", "start_ts", "end_ts")


def register_schedule_views(spark: SparkSession, data_dir: str, as_of=settings.AS_OF,
                            scope: str = "period") -> DataFrame:
    """Register the three views as temporary views and report their row counts.

    The views are plain temporary views over the lazily built plans, so SQL on
    them is optimized together with the caller's query.
    """
    r = Roster(spark, data_dir)
    current = r.kept_shifts(views.scope_predicate(as_of, scope, r.anchor))
    views.planned_shifts(current, r.raw("assignments"), r.workers).createOrReplaceTempView("planned_shifts")
    views.open_shifts(current, r.raw("assignments"), r.workers).createOrReplaceTempView("open_shifts")
    views.available_workers(r.workers, r.timeframes, r.bookings()).createOrReplaceTempView("available_workers")
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        for name in ("planned_shifts", "open_shifts", "available_workers")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("view_name", F.col("row_count").cast("bigint"))

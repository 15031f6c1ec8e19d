"""The roster: raw tables of one data folder and the kept rows derived from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import settings
from .operators import validate
from .operators.sequences import interval_union
from .session import broadcast_if_small
from .sources.raw import read_table


class Roster:
    """Lazily built DataFrames over the raw roster tables in ``data_dir``.

    Nothing is computed until an action runs, apart from reading Parquet
    footers to check each table's schema and counting the small reference
    tables before they are broadcast.
    """

    def __init__(self, spark: SparkSession, data_dir: str, anchor: dt.date = settings.ANCHOR):
        self.spark = spark
        self.data_dir = data_dir
        self.anchor = anchor
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    @cached_property
    def wards(self) -> DataFrame:
        """Ward reference list, broadcast once its row count is known to be small."""
        return broadcast_if_small(self.raw("wards"))

    @property
    def workers(self) -> DataFrame:
        return self.raw("workers")

    @cached_property
    def timeframes(self) -> DataFrame:
        return broadcast_if_small(self.raw("timeframes"))

    # Shifts -------------------------------------------------------------
    def shift_checks(self, where: Column | None = None) -> DataFrame:
        """validate_shifts over raw shifts, optionally pre-filtered on raw start/end times.

        ``where`` is applied to the raw rows, so it reaches the Parquet scan;
        it may only use ``start_ts`` and ``end_ts``, which copies share.
        """
        shifts = self.raw("shifts")
        if where is not None:
            shifts = shifts.filter(where)
        return validate.validate_shifts(shifts, self.wards)

    def kept_shifts(self, where: Column | None = None) -> DataFrame:
        return (
            self.shift_checks(where)
            .filter(F.col("reason").isNull())
            .select(*validate.SHIFT_COLUMNS, "created_at")
        )

    # Assignments --------------------------------------------------------
    def pair_checks(self) -> DataFrame:
        return validate.validate_assignments(self.raw("assignments"), self.kept_shifts(), self.workers)

    def kept_pairs(self, kept_shifts: DataFrame | None = None) -> DataFrame:
        """Kept assignments: ``shift_id, worker_id, assigned_at``."""
        return self.bookings(kept_shifts).select("shift_id", "worker_id", "assigned_at")

    def bookings(self, kept_shifts: DataFrame | None = None) -> DataFrame:
        """Kept assignments with their shift's columns; restricted to ``kept_shifts`` if given."""
        shifts = self.kept_shifts() if kept_shifts is None else kept_shifts
        return validate.bookings(self.raw("assignments"), shifts, self.workers)

    # Availability -------------------------------------------------------
    def offer_checks(self) -> DataFrame:
        return validate.validate_availability(self.raw("availability"), self.workers)

    def kept_offers(self, where: Column | None = None) -> DataFrame:
        """Kept offers; ``where`` filters the raw rows on their times, so it reaches the scan."""
        offers = self.raw("availability")
        return validate.kept_offers(offers if where is None else offers.filter(where), self.workers)

    def merged_offers(self, where: Column | None = None) -> DataFrame:
        """Each worker's kept offers joined into maximal spans."""
        return interval_union(self.kept_offers(where), ["worker_id"])

    # Edit logs ----------------------------------------------------------
    def shift_edit_checks(self) -> DataFrame:
        return validate.check_shift_changes(self.raw("shift_changes"), self.wards)

    def usable_shift_edits(self) -> DataFrame:
        return validate.usable(self.shift_edit_checks())

    def assignment_edit_checks(self) -> DataFrame:
        return validate.check_assignment_changes(self.raw("assignment_changes"))

    def usable_assignment_edits(self) -> DataFrame:
        return validate.usable(self.assignment_edit_checks())

"""Streams of shift and assignment edits merged into the tables they edit.

Each job reads an edit stream (``spark.readStream`` over a landing folder of
Parquet files) and handles every micro-batch in ``foreachBatch``: it judges the
edits as the batch validation does, writes the unusable ones to a quarantine
folder named by the batch id, and adds the highest-``seq`` edit per key to the
table. A key's row is always that of its highest ``seq``, and deletes stay as
rows that are not present. So the final state is the same for any arrival order
and any batch boundaries, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..operators import merge, validate
from ..operators.validate import SHIFT_COLUMNS
from ..sources.schemas import STORED_ASSIGNMENTS, STORED_SHIFTS
from ..sources.tables import stored, write_once, write_table
from .batches import BatchTable, lookup_table, newest_edit

PAIR = ["shift_id", "worker_id"]
_TRACK = [StructField("seq", LongType(), True), StructField("present", BooleanType(), True)]
PAIR_STATE = StructType(list(STORED_ASSIGNMENTS.fields) + _TRACK)
SHIFT_STATE = StructType(list(STORED_SHIFTS.fields) + _TRACK)


def run_available(source: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything the source holds now in micro-batches, then stop.

    Progress is kept under ``checkpoint``; started again with the same
    folder, the query resumes after the last committed batch.
    """
    query = (source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def usable_rows(checked: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The usable rows of a checked micro-batch; those with a reason go to ``root/quarantine``.

    The checked rows are written once and read back. Spark fits the number of tasks and files of such a
    write to its size, while a cached micro-batch keeps as many as a large shuffle has.
    """
    checked = stored(checked, f"{root}/checked/batch_id={batch_id}")
    write_table(checked.filter(F.col("reason").isNotNull()), f"{root}/quarantine/batch_id={batch_id}")
    return validate.usable(checked)


class AssignmentEditStream:
    """Bookings kept current from a stream of assignment edits.

    Takes naming a shift outside ``kept_shifts`` or an unknown worker are quarantined. Without
    ``kept_shifts``, takes of any shift are accepted.
    """

    def __init__(self, spark: SparkSession, root: str, kept_shifts: DataFrame | None, workers: DataFrame):
        self.root = root.rstrip("/")
        self.kept_shifts = None if kept_shifts is None else kept_shifts.select("shift_id")
        self.workers = workers.select("worker_id").distinct()
        self.state = BatchTable(spark, f"{self.root}/bookings", PAIR_STATE, newest_edit(PAIR), "shift_id")

    def start_from(self, kept_pairs: DataFrame) -> None:
        """Start with these bookings; a resumed job keeps its own.

        The ids of kept shifts and known workers are written beside them once, so that
        micro-batches check takes against two narrow tables, and read only the shift ids they name.
        """
        if self.kept_shifts is not None:
            self.kept_ids = lookup_table(self.kept_shifts, f"{self.root}/kept_shift_ids", "shift_id")
        self.workers = write_once(self.workers, f"{self.root}/worker_ids")
        self.state.start(kept_pairs.select(*PAIR, "assigned_at", F.lit(None).cast("bigint").alias("seq"),
                                           F.lit(True).alias("present")))

    def judge(self, batch: DataFrame) -> DataFrame:
        """Batch edits, one per ``seq``, with a reason when they cannot be applied."""
        checked = validate.check_assignment_changes(batch)
        take = F.col("op") == "upsert"
        named = checked.select("shift_id").distinct()
        kept = named if self.kept_shifts is None else self.kept_ids.read(named=named).distinct()
        known_shift = kept.withColumn("_shift_known", F.lit(True))
        known_worker = self.workers.withColumn("_worker_known", F.lit(True))
        joined = checked.join(known_shift, "shift_id", "left").join(known_worker, "worker_id", "left")
        reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
                  .when(take & F.col("_shift_known").isNull(), "unknown_shift")
                  .when(take & F.col("_worker_known").isNull(), "unknown_worker"))
        return joined.withColumn("reason", reason).drop("_shift_known", "_worker_known")

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one micro-batch; returns its winning edits."""
        usable = usable_rows(self.judge(batch), self.root, batch_id)
        latest = merge.latest_edits(usable.select("seq", "op", "changed_at", *PAIR), PAIR)
        upsert = F.col("op") == "upsert"
        return self.state.add(latest.select(
            *PAIR, F.when(upsert, F.col("changed_at")).alias("assigned_at"), "seq", upsert.alias("present")), batch_id)

    def bookings(self, upto: int | None = None, named: DataFrame | None = None) -> DataFrame:
        """The bookings now, or as they were after batch ``upto``; of the shifts in ``named``, if given."""
        return self.state.read(upto, named).filter("present").select(*PAIR, "assigned_at")


class ShiftEditStream:
    """Shifts kept current from a stream of shift edits."""

    def __init__(self, spark: SparkSession, root: str, wards: DataFrame):
        self.root = root.rstrip("/")
        self.wards = wards
        self.state = BatchTable(spark, f"{self.root}/shifts", SHIFT_STATE, newest_edit(["shift_id"]), "shift_id")

    def start_from(self, kept_shifts: DataFrame) -> None:
        self.state.start(kept_shifts.select(*SHIFT_COLUMNS, F.lit(None).cast("bigint").alias("seq"),
                                            F.lit(True).alias("present")))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one micro-batch; returns its winning edits."""
        usable = usable_rows(validate.check_shift_changes(batch, self.wards), self.root, batch_id)
        latest = merge.latest_edits(usable.select("seq", "op", *SHIFT_COLUMNS), ["shift_id"])
        upsert = F.col("op") == "upsert"
        return self.state.add(latest.select(
            "shift_id", *[F.when(upsert, F.col(c)).alias(c) for c in SHIFT_COLUMNS[1:]], "seq",
            upsert.alias("present")), batch_id)

    def shifts(self, upto: int | None = None, named: DataFrame | None = None) -> DataFrame:
        """The shifts now, or as they were after batch ``upto``; those in ``named``, if given."""
        return self.state.read(upto, named).filter("present").select(*SHIFT_COLUMNS)


# Reference answers in DuckDB SQL, to be wrapped by validate.with_kept.
STREAM_BOOKINGS_CTE = """
stream_latest AS (
  SELECT * FROM usable_assignment_edits
  QUALIFY row_number() OVER (PARTITION BY shift_id, worker_id ORDER BY seq DESC) = 1),
stream_bookings AS (
  SELECT shift_id, worker_id, assigned_at FROM kept_pairs k
  WHERE NOT EXISTS (SELECT 1 FROM stream_latest l WHERE l.shift_id = k.shift_id AND l.worker_id = k.worker_id)
  UNION ALL
  SELECT shift_id, worker_id, changed_at FROM stream_latest
  WHERE op = 'upsert' AND shift_id IN (SELECT shift_id FROM kept_shifts)
    AND worker_id IN (SELECT worker_id FROM workers))"""

STREAM_ASSIGNMENT_CHANGES_SQL_BODY = STREAM_BOOKINGS_CTE + "\nSELECT * FROM stream_bookings"

STREAM_SHIFT_CHANGES_SQL_BODY = merge.MERGED_SHIFTS_CTE + "\nSELECT * FROM merged_shifts"

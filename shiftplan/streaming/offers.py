"""Each person's merged availability, kept current from a stream of offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..operators import validate
from ..operators.sequences import interval_union
from ..sources.schemas import AVAILABILITY
from ..sources.tables import write_once
from .batches import BatchTable, newest_group
from .edits import usable_rows

SPANS = StructType([f for f in AVAILABILITY.fields if f.name != "submitted_at"])


class AvailabilityOfferStream:
    """Kept offers and the merged spans of each worker.

    A micro-batch judges its offers (rejected ones go to quarantine), adds the kept ones to the offer
    table, and merges the offers of exactly the workers it names anew. A worker's spans depend only on
    the set of their kept offers, so arrival order, batch boundaries and repeats do not change them.
    """

    def __init__(self, spark: SparkSession, root: str, workers: DataFrame):
        self.root = root.rstrip("/")
        self.workers = write_once(workers.select("worker_id").distinct(), f"{self.root}/worker_ids")
        self.offers = BatchTable(spark, f"{self.root}/offers", SPANS,
                                 lambda rows: rows.dropDuplicates(SPANS.fieldNames()), "worker_id")
        self.merged = BatchTable(spark, f"{self.root}/spans", SPANS, newest_group(["worker_id"]))

    def handler(self, batch: DataFrame, batch_id: int) -> None:
        usable = usable_rows(validate.validate_availability(batch, self.workers), self.root, batch_id)
        named = self.offers.add(usable, batch_id).select("worker_id").distinct()
        self.merged.add(interval_union(self.offers.read(batch_id, named), ["worker_id"]), batch_id)

    def spans(self) -> DataFrame:
        return self.merged.read()

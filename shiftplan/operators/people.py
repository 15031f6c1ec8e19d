"""Who is who: likely duplicate worker records and wards linked by shared staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import folded_name
from ..session import shared_dir


def duplicate_worker_candidates(workers: DataFrame) -> DataFrame:
    """Pairs of workers whose folded names are equal and non-empty, lower id first.

    Names are folded once per worker (Arrow-batched, as Spark has no Unicode
    decomposition), then self-joined on the folded name; the output is every
    pair of a name group by definition.
    """
    named = workers.select("worker_id", folded_name(F.col("name")).alias("norm_name")).filter(
        F.col("norm_name").isNotNull() & (F.col("norm_name") != "")
    )
    other = named.select(F.col("worker_id").alias("other_worker_id"), F.col("norm_name").alias("_other"))
    pairs = named.join(other, (named.norm_name == other._other) & (named.worker_id < other.other_worker_id))
    return pairs.select("worker_id", "other_worker_id", "norm_name")


def ward_links(bookings: DataFrame) -> DataFrame:
    """Ward-to-ward links, as a star per worker: each of their wards to their smallest.

    A star keeps the same connected components as all pairs of a worker's
    wards, with one edge per (worker, ward) instead of one per pair, and the
    distinct edges number at most wards squared.
    """
    worked = bookings.select("worker_id", "ward_code").distinct()
    hub = worked.groupBy("worker_id").agg(F.min("ward_code").alias("hub"))
    return (
        worked.join(hub, "worker_id")
        .filter(F.col("ward_code") != F.col("hub"))
        .select(F.col("ward_code").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: each node labelled with the smallest node of its component.

    Min-label propagation: every round, each node takes the smallest label
    among itself and its neighbours, until no label changes. Lineage is cut
    with a reliable checkpoint every round, so a lost executor never replays
    earlier rounds.
    """
    shared_dir(spark)  # names the checkpoint folder of a local session that has none
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        sent = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        new = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        old = labels.withColumnRenamed("label", "_old")
        if new.join(old, "node").filter(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return new
        labels = new


def cross_cover_groups(spark: SparkSession, kept_shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each ward with a kept shift, its group's smallest ward code and the group's size."""
    nodes = kept_shifts.select(F.col("ward_code").alias("node")).distinct()
    labels = connected_components(spark, nodes, ward_links(bookings))
    sizes = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("ward_code"), F.col("label").alias("group_ward_code"), "group_size"
    )

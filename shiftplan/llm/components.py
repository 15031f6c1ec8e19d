"""Connected components of a graph whose edges and components may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F

from .staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.filter("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, Row]:
    """The edges read back from the shared folder, and figures that change if they do."""
    edges = staged(edges, "links")
    return edges, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``edges`` has two columns of one sortable type; direction, repeated edges, loops and
    rows with a null do not matter. Returns ``node, root`` for every node with an edge to
    another, the root included; no edges give no rows.

    Two steps alternate until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest node near it. The rounds grow with the logarithm of a
    component's length. Each round is written to the shared folder. Nodes with very many
    edges are pre-aggregated by minimum, and their joins have one row on the other side,
    so that adaptive execution can split them.
    """
    a, b = (F.col(c) for c in edges.columns)
    now, before = _written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                           .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    while True:
        now, after = _written(_small_star(_large_star(now)))
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Embedding whitening: uncorrelated components of unit variance, exact at any number of vectors.

Entries are rounded down to whole units first, so equal vectors are recognised and sums are exact whatever
their order. Spark sums the covariance of the distinct vectors. Its eigenvectors come from a fast solution in
single precision, which is then corrected by matrix multiplications in extended precision (Ogita and Aishima):
each step about doubles the right digits. Eigenvalues that lie closer together than the error so far cannot
be told apart by that step; their vectors are turned by a small solution within their own cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from .staging import read_table, staged

#: Units per 1.0; entries are rounded down to whole units.
UNITS = 256
#: Entries further from zero, in units, count as this: sums stay exact below 2**63.
MAX_UNITS = 2 ** 40
COMPONENTS = 4
#: Entries that a task holds as numbers at once.
BLOCK_ENTRIES = 2_000_000


def refined_eigenvectors(matrix: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision.

    The largest entry of each vector is positive.
    """
    exact, width = matrix.astype(np.longdouble), len(matrix)
    size = np.abs(exact).max(initial=0)
    if not size:
        return np.zeros(width), np.eye(width)
    exact = exact / size
    unit = np.eye(width, dtype=np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        skew = unit - vectors.T @ vectors
        inner = vectors.T @ exact @ vectors
        values = np.diag(inner) / (1 - np.diag(skew))
        error = 2 * float(np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        turn = np.where(apart, (inner + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ turn
        order = np.argsort(-values)
        for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > error) + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _turned_apart(exact, vectors[:, cluster], values[cluster].mean())
        if error < 1e-16 * width:
            break
    vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    values = ((exact @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(width)])
    return (values[order] * size).astype(float), (vectors * signs).astype(float)


def _turned_apart(matrix: np.ndarray, vectors: np.ndarray, middle: np.longdouble) -> np.ndarray:
    """Vectors of a cluster of eigenvalues around ``middle``, turned so that each has its own eigenvalue.

    The middle is taken off first: what is left are the small differences, with all their digits.
    """
    inner = vectors.T @ (matrix @ vectors - middle * vectors)
    size = np.abs(inner).max()
    if not size:
        return vectors
    return vectors @ np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1].astype(np.longdouble)


def _usable(vectors: pa.Array, width: int) -> np.ndarray:
    """Which vectors have ``width`` entries, all of them finite numbers."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(vectors.filter(pa.array(right)).flatten().cast(pa.float64()), np.nan)
    right[right] = np.isfinite(flat.to_numpy(zero_copy_only=False).reshape(-1, width)).all(axis=1)
    return right


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The first column and the whole units of the usable vectors in the second, a bounded number at a time."""
    rows = max(BLOCK_ENTRIES // width, 1)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            ids, vectors = batch.column(0).slice(at, rows), batch.column(1).slice(at, rows)
            usable = pa.array(_usable(vectors, width))
            entries = vectors.filter(usable).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            units = np.clip(np.floor(entries * UNITS), -MAX_UNITS, MAX_UNITS)
            yield ids.filter(usable), units.astype(np.int64).reshape(-1, width)


def _packed(row: np.ndarray) -> bytes:
    """The bytes of a vector in the smallest type that holds all its entries."""
    furthest = np.abs(row).max()
    return row.astype(np.int16 if furthest < 2 ** 15 else np.int32 if furthest < 2 ** 31 else np.int64).tobytes()


def distinct_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``packed``: every usable vector of ``vectors`` (one column of any name) in whole units, once."""
    def run(batches):
        for _, units in _blocks(batches, width):
            yield pa.record_batch([pa.array([_packed(row) for row in units], pa.binary())], ["packed"])

    return vectors.select(F.lit(0), vectors.columns[0]).mapInArrow(run, "packed binary").distinct()


def summed(packed: DataFrame, width: int, figures: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``figures(block)`` over blocks of distinct vectors. Tasks add up their own blocks first."""
    rows = max(BLOCK_ENTRIES // width, 1)

    def run(batches):
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                by_type = {2: [], 4: [], 8: []}
                for x in batch.column(0).slice(at, rows):
                    by_type[len(x.as_py()) // width].append(x.as_py())
                for size, found in by_type.items():
                    if found:
                        total = total + figures(np.frombuffer(b"".join(found), f"i{size}").reshape(-1, width).astype(np.int64))
        values = np.ravel(total) if np.ndim(total) else np.zeros(0, int)
        yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    found = packed.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    return np.array([r.value for r in found.collect()])


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums, and components with their eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def deviations(self, units: np.ndarray) -> np.ndarray:
        """``n`` times each vector's difference from the mean, exact."""
        return self.n * units - self.sums

    def whitened(self, units: np.ndarray) -> np.ndarray:
        return self.deviations(units) / self.n @ self.vectors / np.sqrt(self.values)


def vector_width(vectors: DataFrame) -> int:
    """The most frequent number of entries, the larger one at a tie; 0 without vectors."""
    size = F.size(vectors.columns[0]).alias("width")
    first = vectors.select(size).filter("width > 0").groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    return first.width if first else 0


def fit_whitening(packed: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components of largest variance from distinct vectors; ``None`` without vectors.

    Components without variance are left out. Only sums come to the driver: as many numbers as the
    covariance matrix has.
    """
    first = summed(packed, width, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    if not len(first):
        return None
    n, sums = int(first[0]), first[1:]
    middle = np.rint(sums / n).astype(np.int64)

    def products(units):
        near = (units - middle).astype(float)
        return near.T @ near

    rest = sums.astype(np.longdouble) / n - middle
    covariance = summed(packed, width, products, "double").reshape(width, width).astype(np.longdouble) / n - np.outer(rest, rest)
    values, vectors = refined_eigenvectors(covariance)
    some = int((values[:components] > values[0] * 1e-13).sum()) if values[0] > 0 else 0
    return Whitening(n, sums, values[:some], vectors[:, :some], values[:some] / max(float(np.trace(covariance)), 1e-300))


def identity_error(packed: DataFrame, width: int, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at its worst entry."""
    def products(units):
        z = np.concatenate([np.ones((len(units), 1)), model.whitened(units)], axis=1)
        return z.T @ z

    some = len(model.values) + 1
    total = summed(packed, width, products, "double").reshape(some, some) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(some - 1)).max(initial=0))


def whiten(rows: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened coordinates of every vector, one row each.

    Returns ``key, component, n, deviation, whitened, explained, identity_error``. ``n`` counts the distinct
    vectors, ``deviation`` is the squared length of ``n`` times the difference from the mean in whole units
    (null if it exceeds a long), ``explained`` the component's share of all variance.

    Vectors that are null, hold a null or non-finite entry, or have another length than most are left out.
    Repeated rows each return, and count once for the components. Other columns are ignored. If there are fewer
    components with any variance, as with one distinct vector, only those have rows. No rows give no rows.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = rows.select(column)
    width = vector_width(vectors)
    packed = staged(distinct_vectors(vectors, width), "distinct-vectors") if width else None
    model = fit_whitening(packed, width, components) if width else None
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    error, some = identity_error(packed, width, model), len(model.values)

    def run(batches):
        for ids, units in _blocks(batches, width):
            apart = model.deviations(units)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            count = len(units) * some
            yield pa.record_batch([
                ids.take(pa.array(np.repeat(np.arange(len(units)), some))),
                pa.array(np.tile(np.arange(1, some + 1, dtype=np.int32), len(units))),
                pa.array(np.full(count, model.n)),
                pa.array(np.repeat((apart ** 2).sum(axis=1), some), mask=~np.repeat(fits, some)),
                pa.array(model.whitened(units).ravel()),
                pa.array(np.tile(model.explained, len(units))),
                pa.array(np.full(count, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(key, column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")

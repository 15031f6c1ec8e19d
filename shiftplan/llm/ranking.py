"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model says how likely one document is preferred to another: the logistic
function of the difference of their strengths. A strength is a weighted sum of a document's
features, so the weights come from logistic loss on differences of features. Pairs are a
labelled good document and a labelled bad one. Features are a text's statistics, its words, and its pairs of
adjacent words, so that the same words in another order can score differently. A document counts as good if
its strength reaches the quantile that equals the share of bad documents among all labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .staging import read_table, staged
from .textstats import MEASURES, count_texts, measures

#: Labelled documents that the weights are learned from, at most, and pairs drawn from them.
MAX_TRAINING_ROWS = 20_000
PAIRS = 20_000
#: The score that the quantile threshold is moved to.
GOOD_FROM = 0.7
HELD_OUT = 2
#: Words share this many features by hash, and so do pairs of words.
BUCKETS = 256
#: Added to a text's length, so that the few words of a short one weigh less.
FEW_WORDS = 20
#: Up to half this many labelled documents the quantile is exact, beyond it off by at most one rank in as many.
QUANTILE_ACCURACY = 1_000_000


def word_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's words, then of its pairs of adjacent words, by bucket."""
    words = np.fromiter(map(crc32, (text or "").lower().encode("utf-8", "replace").split()), np.uint64)
    pairs = (words[:-1] * np.uint64(2_654_435_761) + words[1:]) >> np.uint64(7)
    counts = [np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS) for hashes in (words, pairs)]
    return np.sqrt(np.concatenate(counts) / (len(words) + FEW_WORDS))


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: its ``MEASURES``, then its words and pairs of words."""
    words = np.array([word_features(t.as_py()) for t in texts]).reshape(-1, 2 * BUCKETS)
    return np.concatenate([measures(count_texts(texts)), words], axis=1).astype(np.float32)


@dataclass(frozen=True)
class Preference:
    """Weights of the features, with the centre and scale of the statistics among them."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return _bent(rows, self.centre, self.scale) @ self.weights


def _bent(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features with scaled statistics, beside their distance from the centre: both too little and too much can be bad."""
    x = np.clip((rows[:, :len(centre)] - centre) / scale, -10, 10)
    return np.concatenate([x, np.abs(x), rows[:, len(centre):]], axis=1)


def fit_preference(rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, ridge: float = 1.0, steps: int = 25) -> Preference:
    """Weights from ``pairs`` random pairs of a row labelled 1 and a row labelled 0, by Newton's method.

    With one label only there is no preference: all weights are 0.
    """
    n, width = len(MEASURES), 2 * len(MEASURES) + 2 * BUCKETS
    good, bad = rows[labels == 1], rows[labels == 0]
    if not len(good) or not len(bad):
        return Preference(np.zeros(n), np.ones(n), np.zeros(width))
    centre = np.median(good[:, :n], axis=0)
    scale = np.maximum(rows[:, :n].std(axis=0), 1e-6)
    rng = np.random.default_rng(0)
    won, lost = (rng.integers(len(side), size=pairs) for side in (good, bad))
    gaps = _bent(good, centre, scale)[won] - _bent(bad, centre, scale)[lost]
    weights = np.zeros(width)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(gaps @ weights, -500, 500)))
        bend = gaps.T @ (gaps * (p * (1 - p))[:, None]) + ridge * np.eye(width)
        step = np.linalg.solve(bend, gaps.T @ (1 - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Preference(centre, scale, weights)


def labelled_features(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 quality labels of at most ``max_rows`` labelled documents.

    The sample is the rows with the smallest hash of ``doc_id``. Only this bounded sample comes to the driver. Where a
    ``doc_id`` repeats with other texts, the one with the smallest features counts, whatever the order of rows.
    """
    chosen = known_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def run(batches):
        for batch in batches:
            rows = [row.tobytes() for row in features(batch.column(1))]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
             .mapInArrow(run, f"doc_id {kind}, quality int, features binary")
             .groupBy("doc_id", "quality").agg(F.min("features").alias("features")).orderBy("doc_id").collect())
    rows = np.frombuffer(b"".join(r.features for r in found), np.float32)
    return rows.reshape(len(found), -1) if found else rows.reshape(0, len(MEASURES)), np.array([r.quality for r in found], float)


def known_labels(labels: DataFrame) -> DataFrame:
    """One 0/1 label for each labelled document; the higher one if they differ."""
    return (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
            .agg(F.max("quality").cast("int").alias("quality")))


def in_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT


def document_strengths(docs: DataFrame, model: Preference) -> DataFrame:
    """``doc_id, strength`` for every row of ``docs``; only the text decides the strength."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), model.strength(features(batch.column(1)))], ["doc_id", "strength"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, strength double")


def good_from(strengths: DataFrame, labels: DataFrame) -> float:
    """The strength between bad and good: as many labelled documents lie below it as are labelled bad.

    Reads all labelled documents. With one label only it is 0.
    """
    known = strengths.join(known_labels(labels), "doc_id")
    n, bad = known.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    if bad in (0, n):
        return 0.0
    around = [(bad - 0.5) / n, (bad + 0.5) / n]
    return sum(known.agg(F.percentile_approx("strength", around, QUANTILE_ACCURACY)).first()[0]) / 2


def score_documents(docs: DataFrame, labels: DataFrame, model: Preference) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` decide from which strength on a document is good; there the score is ``GOOD_FROM``. Reads ``doc_id`` and
    ``text``; other columns are ignored, and only the text decides the score. Null and empty texts are scored as texts
    without words. Repeated rows each return. A null ``doc_id`` is not held out. No rows give no rows. Strengths
    are written once, as the threshold needs all of them.
    """
    strengths = staged(document_strengths(docs, model), "preference-strengths")
    # The last term keeps a strength at the threshold from falling below it by rounding.
    above = F.col("strength") - F.lit(good_from(strengths, labels)) + F.lit(float(np.log(GOOD_FROM / (1 - GOOD_FROM))) + 1e-9)
    scored = strengths.withColumn("score", 1 / (1 + F.exp(-above)))
    return scored.select("doc_id", F.coalesce(in_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~in_held_out(F.col("doc_id")))
    return score_documents(docs, labels, fit_preference(*labelled_features(docs, labels, MAX_TRAINING_ROWS)))

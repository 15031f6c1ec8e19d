"""Toxic documents and their offending sentences, learned from labels of whole documents.

Nobody has labelled sentences, so a document is a bag of them (multiple-instance learning). Words that toxic
documents have more often than clean ones are telling. A sentence with telling words gets a score, the
logistic function of the evidence in it and in the text around it. A document is toxic if at least one
sentence is: the scores are combined by noisy-or, and the weights are those that best explain the labels of
the documents. Languages inflect their insults, so the start of a word can be telling as well as the word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .staging import read_table, staged

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
#: Starts of words that are counted, beside whole words, which end in a space.
START_LETTERS = range(3, 8)
#: How many standard errors a word's log odds must lie above zero, and how many words are kept at most.
CERTAIN = 3.5
MAX_WORDS = 20_000
TOXIC_FROM = 0.5
HELD_OUT = 0
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Words counted before a task hands its counts on, and words whose evidence a task remembers.
MAX_COUNTED = 500_000


def word_starts(word: str) -> list[str]:
    """The whole word with a space behind it, and its starts, in lower case."""
    word = word.lower()
    return [word + " ", *(word[:n] for n in START_LETTERS if n <= len(word))]


class Evidence(dict):
    """The evidence of each word as it is written, looked up once: that of its most telling start, or 0."""

    def __init__(self, starts: dict[str, float]):
        super().__init__()
        self.starts = starts

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_COUNTED:
            self.clear()
        self[word] = found = max(self.starts.get(start, 0.0) for start in word_starts(word))
        return found


def telling_sentences(text: str | None, evidence: Evidence) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Places of the sentences with telling words, and what a score depends on: the evidence in the sentence and
    in the document, and the document's length. A null text has none."""
    text = text or ""
    found = [evidence[w] for w in WORD.findall(text)]
    total = sum(found)
    if not total:
        return [], np.zeros((0, 4))
    spans, rows = [], []
    for sentence in SENTENCE.finditer(text):
        here = sum(evidence[w] for w in WORD.findall(sentence[0]))
        if here:
            spans.append(sentence.span())
            rows.append((1.0, np.log(here), np.log(total), np.log(len(found))))
    return spans, np.array(rows)


@dataclass(frozen=True)
class Toxicity:
    """Telling starts of words with their evidence, weights of a sentence's score, and how often a document
    without any telling word is toxic."""

    starts: dict[str, float]
    weights: np.ndarray
    leak: float

    def sentence_scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))

    def document_score(self, sentences: np.ndarray) -> float:
        """Noisy-or: the chance that at least one sentence is toxic, or the document for another reason."""
        return float(1 - (1 - self.leak) * np.prod(1 - sentences))


def fit_noisy_or(bags: list[np.ndarray], labels: np.ndarray, leak: float, ridge: float = 0.01, steps: int = 500) -> np.ndarray:
    """Weights of the sentences' features that make the documents' labels most likely.

    ``bags`` has one array for each document, with a row of features for each telling sentence. Steps
    follow the gradient, each weight at its own pace (Adam).
    """
    width = 4
    labels = labels.astype(float)
    weights = np.zeros(width)
    if not bags:
        return weights
    rows, bag = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    centre, scale = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-3)
    centre[0], scale[0] = 0, 1
    rows = (rows - centre) / scale
    mean, square = np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        clean = np.log1p(-leak) + np.bincount(bag, np.log1p(-np.minimum(score, 1 - 1e-12)), len(bags))
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        pull = labels * np.exp(clean) / toxic - (1 - labels)
        slope = (pull[bag] * score) @ rows / len(bags) - ridge * weights * (np.arange(width) > 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    weights = weights / scale
    weights[0] -= weights[1:] @ centre[1:]
    return weights


def training_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of at most ``max_rows`` labelled documents, those with the smallest hash of ``doc_id``.

    A label that repeats counts as toxic if one of its rows does; a repeated ``doc_id`` counts once, with the
    text that has the smallest hash.
    """
    chosen = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("toxic"), F.min_by("text", F.xxhash64("text")).alias("text"))
            .select("text", "toxic"))


def telling_starts(texts: DataFrame) -> dict[str, float]:
    """Starts of words that toxic texts have more often than clean ones, with their log odds less two standard errors."""
    def run(batches):
        counts = {0: Counter(), 1: Counter()}

        def taken():
            for toxic, found in counts.items():
                yield pa.record_batch([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                                       pa.array(list(found.values()), pa.int64())], ["start", "toxic", "texts"])
                found.clear()

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = set(WORD.findall(text.as_py() or ""))
                counts[toxic.as_py()].update({start for word in words for start in word_starts(word)})
                if len(counts[0]) + len(counts[1]) > MAX_COUNTED:
                    yield from taken()
        yield from taken()

    n = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    counted = (texts.mapInArrow(run, "start string, toxic int, texts long").groupBy("start")
               .agg(*(F.sum(F.when(F.col("toxic") == toxic, F.col("texts")).otherwise(0)).alias(name)
                      for toxic, name in ((1, "toxic"), (0, "clean")))))
    odds = (F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    kept = (counted.select("start", odds.alias("odds"), error.alias("error")).filter(F.col("odds") > CERTAIN * F.col("error"))
            .orderBy(F.desc(F.col("odds") / F.col("error")), "start").limit(MAX_WORDS))
    return {r.start: r.odds - 2 * r.error for r in kept.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Toxicity:
    """Learn from ``labels`` (``doc_id, toxic``) which sentences of ``docs`` make a document toxic.

    Only features of telling sentences come to the driver, from at most ``max_rows`` documents. Without toxic
    labels, no word is telling and every document scores near 0.
    """
    texts = staged(training_texts(docs, labels, max_rows), "toxicity-training")
    starts = telling_starts(texts)

    def run(batches):
        evidence = Evidence(starts)
        for batch in batches:
            rows = [telling_sentences(t.as_py(), evidence)[1].ravel() for t in batch.column(0)]
            yield pa.record_batch([batch.column(1), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "rows"])

    found = texts.mapInArrow(run, "toxic int, rows array<double>").groupBy("toxic", "rows").count().orderBy("toxic", "rows").collect()
    bags = [np.array(r.rows).reshape(-1, 4) for r in found for _ in range(r["count"]) if r.rows]
    labels = np.array([r.toxic for r in found for _ in range(r["count"]) if r.rows])
    plain = {r.toxic: r["count"] for r in found if not r.rows}
    leak = (plain.get(1, 0) + 0.01) / (sum(plain.values()) + 1)
    return Toxicity(starts, fit_noisy_or(bags, labels, min(leak, 0.2)), min(leak, 0.2))


def in_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == HELD_OUT


def score_documents(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, held_out, score, predicted, sentences`` for every row of ``docs``.

    ``sentences`` locates the offending sentences of a toxic document: start, end and score of each whose score
    is at least half the highest, in code points, end exclusive. Other documents have an empty list.

    Reads ``doc_id`` and ``text``; other columns are ignored, and only the text decides the score. Null and empty
    texts score as texts without telling words. Repeated rows each return. A null ``doc_id`` is not held out. No
    rows give no rows.
    """
    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches):
        evidence = Evidence(model.starts)
        for batch in batches:
            scores, places = [], []
            for text in batch.column(1):
                spans, rows = telling_sentences(text.as_py(), evidence)
                found = model.sentence_scores(rows)
                scores.append(model.document_score(found))
                places.append([{"start": a, "end": b, "score": s} for (a, b), s in zip(spans, found.tolist())
                               if scores[-1] >= TOXIC_FROM and 2 * s >= found.max()])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(places, place)],
                                  ["doc_id", "score", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>")
    return scored.select("doc_id", F.coalesce(in_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~in_held_out(F.col("doc_id")))
    return score_documents(docs, fit_toxicity(docs, labels))

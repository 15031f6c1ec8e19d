"""Rules on document statistics: two fixed ones, then boosted trees that learn the rest.

A document fails at once if it has under ten words, or if over a fifth of its words lie in
phrases that repeat. All others are scored by gradient-boosted trees over the same statistics,
learned from labelled documents. More symbols, capitals, exclamation marks or repetition never
raise a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .boosting import Trees, fit_trees
from .staging import read_table
from .textstats import COUNTS, MEASURES, count_texts, labelled_measures, measures

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents that the trees are fitted on, at most.
MAX_TRAINING_ROWS = 20_000
KEEP_FROM = 0.5
FALLING = {"symbols_per_word", "dup_line_share", "repeat_share", "upper_share", "exclaims_per_word"}


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees that give the probability of ``labels.quality`` being 1, from at most ``max_rows`` labelled rows."""
    rows, quality = labelled_measures(docs, labels, max_rows)
    return fit_trees(rows, quality, [-1 if name in FALLING else 0 for name in MEASURES])


def judge(texts: pa.Array, model: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, failure of the fixed rules, and the trees' score for each text."""
    counts = count_texts(texts)
    words, repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return counts, failed, model.score(measures(counts))


def apply_rules(docs: DataFrame, model: Trees) -> DataFrame:
    """The statistics and the verdict for every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, the counts,
    ``base_failed``, ``kept`` and the trees' ``score``. Null and empty texts have no words and
    fail. Repeated rows and null ids each return; no rows give no rows.
    """
    base = COUNTS[:5]

    def run(batches):
        for batch in batches:
            counts, failed, score = judge(batch.column(1), model)
            yield pa.record_batch([batch.column(0), *counts.T[:len(base)], failed, ~failed & (score >= KEEP_FROM),
                                   score],
                                  ["doc_id", *base, "base_failed", "kept", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in base)}, base_failed boolean, kept boolean, score double")


def keep_good_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` without the rows that fail a rule, all columns as they are."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            _, failed, score = judge(batch.column(at), model)
            yield batch.filter(pa.array(~failed & (score >= KEEP_FROM)))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, fit_rules(docs, read_table(spark, data_dir, "labels")))

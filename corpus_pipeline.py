"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage reads what the one before it kept. The first four return the columns of the documents;
the last returns ``doc_id`` and token ``ids``. A stage without documents returns none. Rows that repeat
another in id and text are one document: they stay or go together. Columns beside ``doc_id`` and ``text``
pass through the first four stages, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftplan.llm import bpe, decontaminate, line_templates, quality_rules, simhash
from shiftplan.llm.staging import read_table, staged


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which are learned from the labelled ones.

    Null and empty texts have too few words and go. A document without an id is judged by its text.
    """
    return quality_rules.keep_good_documents(docs,
                                             quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels")))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; one that had nothing else goes.

    Null and empty texts have no lines to lose and stay.
    """
    left = line_templates.drop_recurring_lines(docs).filter("dropped_lines = 0 OR text RLIKE '[^ \\t-\\r]'")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Null and empty texts are near-duplicates of each other. Documents without an id stay.
    """
    return simhash.drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question. Null and empty texts hold none and stay."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; null and empty texts have none."""
    return bpe.encode_texts(docs, bpe.rank_file())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("token ids", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. Every stage is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

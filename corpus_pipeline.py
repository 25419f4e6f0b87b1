"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  All but the last return
the columns of documents, whatever else these hold beside doc_id, text and
n_chars.  A null text is empty: it is harmless, free of passages and secrets, and
one group of near-duplicates with all texts that have no word.  Of rows that
repeat an id each is judged by its own text.  An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.decontamination import find_leaks
from tickroute.llm.packing import pack
from tickroute.llm.secrets import find_secrets, redacted
from tickroute.llm.simhash import one_of_each_group
from tickroute.llm.storage import written
from tickroute.llm.toxicity import score_toxicity


def with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of ``docs``, whose further columns it sees under names that clash with none of its own."""
    named = docs.toDF(*(c if c in ("doc_id", "text", "n_chars") else f"further_{i}" for i, c in enumerate(docs.columns)))
    return stage(named).select(*named.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model finds harmless."""
    labels = read_table(spark, sf_dir, "labels")
    return with_own_columns(docs, lambda own: score_toxicity(own, own, labels).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return with_own_columns(docs, one_of_each_group)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_own_columns(docs, lambda own: find_leaks(own, benchmark).where(F.size("hit_spans") == 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""

    def redact(own: DataFrame) -> DataFrame:
        changed = find_secrets(own).withColumn("text", redacted(F.col("text"), F.col("secrets")))
        length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return changed.withColumn("n_chars", length.cast("long"))

    return with_own_columns(docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

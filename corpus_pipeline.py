"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns of `documents`; the last one returns the packed pieces. `run` writes
every stage's result as Parquet, so that the next stage starts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate.llm import decontamination, near_duplicates, packing, pii, quality
from tabgate.llm.columns import free_name, read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.judge(docs).where("rejected_by is null").select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark.

    Documents are matched by their text's digest, which works for missing and repeated ids too.
    """
    digest = free_name(docs.columns, "digest")
    keyed = docs.withColumn(digest, F.md5("text"))
    leaks = decontamination.find_leaks(keyed, read_table(spark, data_dir, "benchmark"), doc_id=digest)
    return keyed.join(stored(leaks.select(digest).distinct(), "leaks"), digest, "left_anti").select(docs.columns)


def personal_data_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data_redaction", personal_data_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

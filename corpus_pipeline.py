"""Prepare a corpus for training: filter, deduplicate, redact and pack documents.

STAGES names the steps in order. Each takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read again as the next step's documents. All but the last return the
columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.repeats import drop_repeats
from runlens.llm.secrets import redact_secrets
from runlens.llm.slack_packing import packed_documents
from runlens.llm.storage import stored
from runlens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, across=True)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_repeats(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

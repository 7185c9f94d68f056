"""Working tables on shared storage, which cut lineage and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, given as the struct ``document``, with their new ``text``; n_chars, where there is one, is counted anew."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))

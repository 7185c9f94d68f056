"""Embeddings as numpy matrices, packed into blocks that tasks can multiply."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return vec_id and ``vector`` (doubles) of the rows that have an id and a vector of finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return vectors.where("vec_id is not null and size(vector) > 0").where(F.forall("vector", number))


def most_common_length(vectors: DataFrame) -> tuple[int, int]:
    """The length that most vectors have, and how many have it."""
    most = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    return (most.length, most.n) if most else (0, 0)


def usable_vectors(df: DataFrame) -> DataFrame:
    """Finite vectors of the length that most have; the others can't be compared with them."""
    vectors = finite_vectors(df)
    return vectors.where(F.size("vector") == most_common_length(vectors)[0])


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

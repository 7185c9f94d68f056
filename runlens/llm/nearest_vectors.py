"""Exact top-k search by inner product, over an index of distances to pivots.

All vectors get one more component that makes them equally long; the largest inner product is
then the smallest distance, and the triangle inequality holds. A vector is keyed by its nearest
pivot and its distance from it, which sorts each pivot's vectors into rings (annuli). For a query,
a ring can't hold anything nearer than the gap between the ring and the query's own distance from
the pivot. Rings are searched in the order of that bound: first as many as hold k vectors, whose
k-th best score is a radius, then only those that the bound doesn't put beyond it. So no hit is
missed.

Pivots come from a bounded sample; every vector is indexed. A ring that holds very many vectors is
dealt over blocks by a hash, and queries travel in blocks too, so tasks multiply two matrices of
bounded size. Vectors that are null, or hold null or non-finite components, take no part; neither
do rows without an id. Repeated rows count as separate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.vectors import matrix_of, usable_vectors

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
SLACK = 1e-6


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen before."""
    chosen, gap = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that gives all of them the length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))])


def distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (one**2).sum(1)[:, None] + (two**2).sum(1) - 2 * one @ two.T))


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best columns of every row, ties to the smaller id, without each row's own id."""
    order = np.argsort(ids, kind="stable")
    scores, ids = np.where(ids[order] == own[:, None], -np.inf, scores[:, order]), ids[order]
    top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(scores, top, 1)
    row, place = np.nonzero(found > -np.inf)
    return row, ids[top[row, place]], found[row, place]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32, rings: int = 32, sample: int = 4096) -> DataFrame:
    """Return query_id, rank, vec_id and score of the ``k`` largest inner products of every query.

    Both tables have vec_id and ``vector``, of whole numbers as doubles. The index is fitted on
    ``sample`` vectors, and has at most ``pivots`` times ``rings`` rings.
    """
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    centres = choose_pivots(lengthened(matrix_of(chosen["vector"]), longest), pivots)
    width = 2 * longest / rings or 1.0

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = distances(lengthened(matrix_of(batch["vector"]), longest), centres)
                pivot = gaps.argmin(1)
                gap = gaps[np.arange(len(gaps)), pivot]
                columns = [batch["vec_id"], batch["vector"], pa.array(pivot * (rings + 1) + (gap / width).astype(int)), pa.array(gap)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "ring", "gap"])

    keyed = stored(vectors.select("vec_id", "vector").mapInArrow(key, "vec_id long, vector array<double>, ring long, gap double"), "keyed-vectors")
    found = keyed.groupBy("ring").agg(F.count("*"), F.min("gap"), F.max("gap")).orderBy("ring").collect()  # at most pivots * (rings + 1)
    ring, size, near, far = (np.array(x) for x in zip(*found))
    parts = -(-size // BLOCK_ROWS)
    part_of = F.element_at(F.array(*map(F.lit, parts.tolist())), F.array_position(F.array(*map(F.lit, ring.tolist())), F.col("ring")).cast("int"))

    def pack(name: str):
        return lambda rows: pa.table({
            name: rows[name].slice(0, 1), "ids": pa.array([rows["vec_id"].to_numpy().tobytes()]), "rows": pa.array([matrix_of(rows["vector"]).tobytes()]),
        })

    blocks = keyed.select("vec_id", "vector", (F.col("ring") * 2**32 + F.pmod(F.xxhash64("vec_id", F.lit(1)), part_of)).cast("long").alias("block"))
    blocks = stored(blocks.groupBy("block").applyInArrow(pack("block"), "block long, ids binary, rows binary"), "vector-blocks")
    asked = 1 + queries.count() // QUERY_ROWS
    dealt = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(asked)).alias("asked"))
    dealt = stored(dealt.groupBy("asked").applyInArrow(pack("asked"), "asked long, ids binary, rows binary"), "query-blocks")

    def bounds(rows: np.ndarray) -> np.ndarray:
        """The least distance at which each ring can hold a vector, a row per query."""
        gaps = distances(lengthened(rows, 0.0), centres)[:, ring // (rings + 1)]
        return np.maximum(0, np.maximum(near - gaps, gaps - far))

    def wanted(first: bool):
        """Pairs of query block and vector block to multiply: the first rings, or those the radius leaves."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = np.frombuffer(batch["rows"][i].as_py(), float).reshape(-1, centres.shape[1] - 1)
                    least = bounds(rows)
                    order = np.argsort(least, axis=1, kind="stable")
                    before = np.cumsum(size[order], axis=1) - size[order]
                    needed = np.zeros(least.shape, bool)
                    np.put_along_axis(needed, order, before <= k, 1)  # one more than k: a query doesn't count
                    if not first:
                        scores = dict(zip(np.frombuffer(batch["known_ids"][i].as_py() or b"", np.int64).tolist(), np.frombuffer(batch["known"][i].as_py() or b"", float)))
                        kth = np.array([scores.get(x, -np.inf) for x in np.frombuffer(batch["ids"][i].as_py(), np.int64).tolist()])
                        radius = np.sqrt(np.maximum(0, (rows**2).sum(1) + longest**2 - 2 * kth))
                        needed = (least <= radius[:, None] * (1 + SLACK) + SLACK) & ~needed
                    for r in np.flatnonzero(needed.any(0)):
                        ids = np.frombuffer(batch["ids"][i].as_py(), np.int64)[needed[:, r]]
                        block = ring[r] * 2**32 + np.arange(parts[r])
                        n = len(block)
                        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array([ids.tobytes()] * n), pa.array([rows[needed[:, r]].tobytes()] * n)], ["block", "query_ids", "queries"])

        return choose

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, ids = (np.frombuffer(batch[c][i].as_py(), np.int64) for c in ("query_ids", "ids"))
                queries_, rows = (np.frombuffer(batch[c][i].as_py(), float).reshape(len(n), -1) for c, n in (("queries", asked), ("rows", ids)))
                row, vec, score = best(queries_ @ rows.T, ids, asked, k)
                yield pa.RecordBatch.from_arrays([pa.array(asked[row]), pa.array(vec), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    def hits(dealt: DataFrame, first: bool) -> DataFrame:
        pairs = dealt.mapInArrow(wanted(first), "block long, query_ids binary, queries binary")
        joined = pairs.join(blocks, "block").select("query_ids", "queries", "ids", "rows")
        return joined.mapInArrow(multiply, "query_id long, vec_id long, score long")

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near_hits = stored(hits(dealt, True).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).drop("rank"), "first-hits")
    known = near_hits.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("kth")).where(F.col("n") >= k)
    known = known.select(F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(asked)).alias("asked"), F.col("query_id").alias("vec_id"), F.array("kth").alias("vector"))
    known = known.groupBy("asked").applyInArrow(pack("asked"), "asked long, ids binary, rows binary").select("asked", F.col("ids").alias("known_ids"), F.col("rows").alias("known"))
    all_hits = near_hits.union(hits(dealt.join(known, "asked", "left"), False))
    return all_hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_report(spark, data_dir: str) -> DataFrame:
    """The 10 best other vectors for every hundredth one, by inner products of the components in 1024ths."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    vectors = stored(vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector")), "whole-vectors")
    return search(vectors, vectors.where("vec_id % 100 = 0"))

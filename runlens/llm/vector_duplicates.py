"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Equal vectors are merged first. K-means on the unit sphere, fitted on a bounded sample, gives
every vector the cell of its nearest centre. Two vectors that are close enough may still lie in
different cells, but then both lie near the plane between the two centres. One of the two cells is
the host: the other's vectors are guests there if they lie near enough to the plane. So every two
vectors that may be linked meet, in one cell and once. A cell's vectors are dealt over blocks of bounded size, and blocks
are multiplied in pairs.

Only vectors of one length can be compared. Those of the most common length are dealt over cells as
above; each other length is a cell of its own.

A product of two blocks gives each vector its number of links, and a spanning forest of the links
instead of every pair. Vectors that are null, zero or hold null or non-finite components link with
nothing. Rows with the same vec_id count as one node; rows without a vec_id keep null results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.vectors import finite_vectors, matrix_of, most_common_length
from runlens.operators.components import smallest_reachable

CELL_ROWS, BLOCK_ROWS = 4096, 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def spherical_centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """K-means under cosine similarity; a centre that loses all its vectors stays where it is."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        cell = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        size = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def forest(close: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what the matrix ``close`` links: every id with the smallest it reaches."""
    close = close[(rows := close.any(1))][:, (columns := close.any(0))]
    one, two = one[rows], two[columns]
    low, high, most = one.copy(), two.copy(), np.iinfo(np.int64).max
    while len(one):
        reached = np.minimum(high, np.where(close, low[:, None], most).min(0))
        back = np.minimum(low, np.where(close, reached, most).min(1))
        if (reached == high).all() and (back == low).all():
            break
        low, high = back, reached
    return np.concatenate([one, two]), np.concatenate([low, high])


def vector_links(df: DataFrame, cosine: float = 0.95, sample: int = 10_000) -> DataFrame:
    """Return vec_id, n_links and component_id for every row: the vectors at a cosine of ``cosine`` or more,
    and the smallest vec_id that links lead to."""
    vectors = finite_vectors(df).where(F.exists("vector", lambda x: x != 0)).distinct()
    same = stored(vectors.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("id")), "different-vectors")
    length, count = most_common_length(same)
    chosen = same.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    everyone = df.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not chosen.num_rows:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centres = spherical_centres(unit(matrix_of(chosen["vector"])), max(1, min(512, count // CELL_ROWS)))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    own, other = np.indices(apart.shape)
    hosts = (own == other) | ((other < own) == ((own + other) % 2 == 1))  # of two cells, one; each hosts about half of the others

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for the vector's own cell, and one as a guest for each cell that a link of it may lie in."""
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            other = batch.filter(pc.not_equal(sizes, length))
            if other.num_rows:
                cell = pc.negate(pc.list_value_length(other["vector"])).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([*other.columns, cell, pa.array(np.zeros(other.num_rows, bool))], [*other.schema.names, "cell", "guest"])
            batch = batch.filter(pc.equal(sizes, length))
            if batch.num_rows:
                rows = unit(matrix_of(batch["vector"]))
                near = rows @ centres.T
                own = near.argmax(1)
                meets = near.max(1)[:, None] - near <= reach * apart[own] + 1e-9
                row, cell = np.nonzero(meets & hosts[own])
                take = pa.array(row)
                columns = [batch["id"].take(take), batch["copies"].take(take), batch["vector"].take(take), pa.array(cell), pa.array(own[row] != cell)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "vector", "cell", "guest"])

    placed = stored(same.select("id", "copies", "vector").mapInArrow(place, "id long, copies long, vector array<double>, cell long, guest boolean"), "placed-vectors")
    sizes = placed.groupBy("cell", "guest").agg(F.count("*").alias("n"))
    dealt = placed.join(F.broadcast(sizes), ["cell", "guest"])  # at most two rows for each of 512 cells, and one for each other length
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_ROWS)))

    def pack(rows: pa.Table) -> pa.Table:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        return pa.table({
            **{c: rows[c].slice(0, 1) for c in ("cell", "guest", "block")}, "ids": pa.array([ids.tobytes()]),
            "copies": pa.array([copies.tobytes()]), "rows": pa.array([unit(matrix_of(rows["vector"])).tobytes()]),
        })

    blocks = dealt.groupBy("cell", "guest", "block").applyInArrow(pack, "cell long, guest boolean, block long, ids binary, copies binary, rows binary")
    blocks = stored(blocks, "vector-blocks")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one, two, copies, other_copies = (np.frombuffer(batch[c][i].as_py(), np.int64) for c in ("ids", "other_ids", "copies", "other_copies"))
                left, right = (np.frombuffer(batch[c][i].as_py(), float).reshape(len(n), -1) for c, n in (("rows", one), ("other_rows", two)))
                close = (left @ right.T >= cosine) | (one[:, None] == two)
                row, column = np.nonzero(close)
                ids, links = one, np.bincount(row, other_copies[column], len(one))
                if not np.array_equal(one, two):  # within one block, the rows have counted every link already
                    ids, links = np.concatenate([one, two]), np.concatenate([links, np.bincount(column, copies[row], len(two))])
                node, low = forest(close, one, two)
                counted = np.concatenate([links, np.zeros(len(node))]).astype(np.int64)
                ids, low = np.concatenate([ids, node]), np.concatenate([ids, low])
                tells = (counted > 0) | (ids != low)  # the others change neither sums nor links
                yield pa.RecordBatch.from_arrays([pa.array(x[tells]) for x in (ids, counted, low)], ["id", "n", "low"])

    other = blocks.select("cell", *(F.col(c).alias(f"other_{c}") for c in ("guest", "block", "ids", "copies", "rows")))
    pairs = blocks.where("not guest").join(other, "cell").where("other_guest or other_block >= block")
    pairs = pairs.select("ids", "copies", "rows", "other_ids", "other_copies", "other_rows")
    met = stored(pairs.mapInArrow(multiply, "id long, n long, low long"), "vector-links")
    counts = met.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))  # a vector meets itself once
    copies = stored(vectors.join(same, "vector").select("vec_id", "id"), "vector-copies")
    links = met.select(F.col("id").alias("a"), F.col("low").alias("b")).where("a != b").union(copies.where("vec_id != id").select("vec_id", "id"))
    found = copies.join(counts, "id").groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return (
        everyone.join(found, "vec_id", "left").join(smallest_reachable(links).withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def vector_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is its group's representative."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn("kept", F.col("vec_id") == F.col("component_id"))

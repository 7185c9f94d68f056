"""Packed training matrices: best-fit-decreasing with a segment tree over capacities.

Documents are cut into pieces of at most one matrix row, losslessly. The pieces of a shard are
taken from long to short; each goes into the row whose remaining capacity fits it most tightly,
which a segment tree over capacities finds in a few steps. A shard is a run of pieces of one
Spark partition, large enough that the last rows' waste doesn't matter, and becomes one matrix
of ids with its cumulative segment lengths and its position numbers, which start again from 0 in
every segment. Shards are independent, so nothing is shuffled and no task holds more than one.

Null and empty texts are documents of a single separator. An empty table gives no matrices.
Repeated rows are packed as often as they occur; extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.pieces import SEPARATOR, token_pieces

MATRIX = (
    "n_rows int, ids binary, segment_ends array<int>, positions binary,"
    " doc_ids array<long>, pieces array<int>, starts array<long>"
)


class Capacities:
    """Open rows by remaining capacity, under a segment tree that knows which capacities occur."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        at = capacity + self.leaves
        while at and not self.any[at]:
            self.any[at] = True
            at //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of the smallest capacity that is at least ``need``."""
        at = need + self.leaves
        while not self.any[at]:
            while at & 1:  # a right child: what lies to its right hangs higher up
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.any[2 * at])
        capacity = at - self.leaves
        row = self.rows[capacity].pop()
        if not self.rows[capacity]:
            self.any[at] = False
            while at > 1:
                at //= 2
                self.any[at] = self.any[2 * at] or self.any[2 * at + 1]
        return capacity, row


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Rows of places in ``lengths``; no row's lengths exceed ``size`` together."""
    open_rows, rows = Capacities(size), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        found = open_rows.take(int(lengths[i]))
        capacity, row = found or (size, len(rows))
        if not found:
            rows.append([])
        rows[row].append(i)
        if capacity > lengths[i]:
            open_rows.put(int(capacity - lengths[i]), row)
    return rows


def matrix(pieces: list[dict], size: int) -> dict:
    """One matrix: ids and positions as little-endian 16-bit numbers, row by row.

    Every row's segments fill it from the left; a row that isn't full ends with a padding segment
    of separators, whose doc_id, piece and start are null.
    """
    lengths = np.array([p["length"] for p in pieces])
    rows = best_fit(lengths, size)
    ids, positions = np.full((len(rows), size), SEPARATOR, np.uint16), np.zeros((len(rows), size), np.uint16)
    ends, order = [], []
    for n, row in enumerate(rows):
        at = 0
        for i in row:
            end = at + lengths[i]
            ids[n, at:end] = np.frombuffer(pieces[i]["ids"], np.uint32)
            positions[n, at:end] = np.arange(end - at)
            ends.append(n * size + end)
            order.append(pieces[i])
            at = end
        if at < size:
            positions[n, at:] = np.arange(size - at)
            ends.append((n + 1) * size)
            order.append({"doc_id": None, "piece": None, "start": None})
    return {
        "n_rows": len(rows), "ids": ids.tobytes(), "segment_ends": ends, "positions": positions.tobytes(),
        "doc_ids": [p["doc_id"] for p in order], "pieces": [p["piece"] for p in order], "starts": [p["start"] for p in order],
    }


def packed_matrices(docs: DataFrame, size: int = 2048, shard_rows: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Return one row per matrix of about ``shard_rows`` x ``size`` ids, ready to be written."""
    kinds = pa.schema([
        ("n_rows", pa.int32()), ("ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32())), ("starts", pa.list_(pa.int64())),
    ])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens = [], 0
        for batch in batches:
            for piece in batch.to_pylist():
                shard.append(piece)
                tokens += piece["length"]
                if tokens >= shard_rows * size:
                    yield pa.RecordBatch.from_pylist([matrix(shard, size)], kinds)
                    shard, tokens = [], 0
        if shard:
            yield pa.RecordBatch.from_pylist([matrix(shard, size)], kinds)

    return token_pieces(docs, size, vocabulary).mapInArrow(fill, MATRIX)


def write_matrices(docs: DataFrame, path: str, size: int = 2048, shard_rows: int = 512) -> None:
    """Write the matrices of a corpus as a table of binary columns to a new folder."""
    packed_matrices(docs, size, shard_rows).write.parquet(path)


def matrix_report(spark, data_dir: str) -> DataFrame:
    """The packed matrices of all documents."""
    return packed_matrices(spark.read.parquet(f"{data_dir}/documents.parquet"))

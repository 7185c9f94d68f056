"""Pack pieces of documents into as few training sequences as possible, by minimum bin slack.

Each sequence starts with the longest piece left. A subset-sum over the lengths that are still
available, kept as the bits of one integer, finds the combination that fills the rest best, and
its pieces are taken. Which pieces have a length doesn't matter, only how many: the search runs on
the counts by length, and a combination is used as often as the counts allow. So the search sees
at most ``size`` numbers however many documents there are, and everything done for each piece is
a Spark job.

Pieces of a length are numbered by joining their place within a slice of the data with the
slice's offset, so a length that many pieces have isn't sorted in one task.

An empty table gives no rows. Null lengths are not allowed; all other columns travel along.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.pieces import token_pieces
from runlens.llm.storage import stored


class Uses(NamedTuple):
    """Which pieces of one length go where: numbers ``first`` to ``last`` (exclusive), ``each`` in a sequence."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; long ones are used first."""
    limit, reached, layers = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        most, step, before = min(counts[length], room // length), 1, reached
        while most > 0:  # 1, 2, 4, ... pieces and the rest reach any number of them
            step = min(step, most)
            reached |= reached << (length * step) & limit
            most, step = most - step, step * 2
        if reached != before:
            layers.append((length, before))
        if reached >> room & 1:
            break
    left, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> left & 1:
            left -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[Uses]:
    """Fill sequences of ``size`` one combination after the other until nothing is left."""
    left, done, uses, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: v - (k == longest) for k, v in left.items() if v > (k == longest)}
        chosen = fullest(size - longest, rest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, each in chosen.items():
            uses.append(Uses(length, done[length], done[length] + each * times, each, sequence, offset))
            done[length] += each * times
            left[length] -= each * times
            offset += each * length
            if not left[length]:
                del left[length]
        sequence += times
    return uses


def pack(pieces: DataFrame, size: int = 2048, slice_rows: int = 50_000) -> DataFrame:
    """Return the pieces with sequence_id and offset, their places in sequences of at most ``size``.

    ``pieces`` has doc_id, piece and length. It is read more than once, so it should be a stored
    table. Pieces of one length are numbered in slices of about ``slice_rows`` rows of the data.
    """
    slices = 1 + pieces.count() // slice_rows
    dealt = pieces.withColumn("__slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = stored(dealt.groupBy("length", "__slice").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    uses = sorted(plan_sequences(counts, size))
    table = np.array(uses, np.int64).reshape(-1, len(Uses._fields))
    keys = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["__number"].to_numpy()
            length_, first, _, each, sequence, offset = table[np.searchsorted(keys, length << 44 | number, "right") - 1].T
            turn = number - first
            found = [pa.array(sequence + turn // each), pa.array(offset + turn % each * length_)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *found], [*names, "sequence_id", "offset"])

    names = pieces.columns
    before = F.sum("n").over(Window.partitionBy("length").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "__slice", F.coalesce(before, F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__slice").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("__within", within).join(starts, ["length", "__slice"])
    numbered = numbered.select(*names, (F.col("__before") + F.col("__within") - 1).cast("long").alias("__number"))
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, schema)


def packing_report(spark, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(pieces)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Return the pieces of all documents with their ids and their places in training sequences."""
    return pack(stored(token_pieces(docs), "pieces"))

"""Near-duplicate chunks at scale.

Near duplicates use MinHash with banding (locality-sensitive hashing). Equal texts are hashed once.
Candidates are texts that fall into the same bucket of some band. As templates make most texts a
little alike, nearly all candidates are less alike than asked. A few bits for each text tell how
different two texts are at least, which rules these out inside the bucket. Only the rest are rows,
and get the exact Jaccard index from their texts, so every returned pair is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.storage import stored

SHINGLE = 5
BANDS = 20
ROWS = 5
BITS = 2048
_PRIME = (1 << 61) - 1


def shingles(text: str, k: int = SHINGLE) -> set[str]:
    """Distinct ``k``-character substrings; a shorter text is its own single shingle."""
    return {text[i : i + k] for i in range(max(1, len(text) - k + 1))}


def sketches(texts: DataFrame, bands: int = BANDS, rows: int = ROWS, seed: int = 7) -> DataFrame:
    """``(id, text)`` with the text's number of shingles, a bit for each hash of one modulo ``BITS``, and its bucket in each band."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, _PRIME, size=bands * rows, dtype=np.uint64)
    b = rng.integers(0, _PRIME, size=bands * rows, dtype=np.uint64)

    def sketch(text: str) -> tuple:
        items = shingles(text)
        h = np.fromiter((xxhash.xxh64_intdigest(s.encode("utf-8")) >> 3 for s in items), dtype=np.uint64, count=len(items))
        # (a * h + b) mod p, evaluated per hash function; overflow wraps consistently.
        least = ((a[:, None] * h[None, :] + b[:, None]) % np.uint64(_PRIME)).min(axis=1).reshape(bands, rows)
        bits = np.zeros(BITS, bool)
        bits[h % np.uint64(BITS)] = True
        return len(items), np.packbits(bits).tobytes(), [xxhash.xxh64_intdigest(m.tobytes(), seed=band) - 2**63 for band, m in enumerate(least)]

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, pd.DataFrame([sketch(t) for t in batch["text"]], columns=["size", "bits", "buckets"], index=batch.index)], axis=1)

    return texts.select("id", "text").mapInPandas(sketched, "id binary, text string, size int, bits binary, buckets array<long>")


def alike(bucket: np.ndarray, size: np.ndarray, bits: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs in one bucket that can have a Jaccard index of ``threshold``; ``bucket`` is sorted.

    A bit that only one of two sets has stands for a shingle that the other one lacks. With d such
    shingles, the index of sets with s shingles in all is (s - d) / (s + d).
    """
    first = np.arange(len(bucket))
    for gap in range(1, len(bucket)):
        first = first[first < len(bucket) - gap]
        first = first[bucket[first] == bucket[first + gap]]
        if not len(first):
            return
        second = first + gap
        differ = np.bitwise_count(bits[first] ^ bits[second]).sum(axis=1, dtype=np.int64)
        total = size[first] + size[second]
        near = total - differ >= threshold * (total + differ) - 1e-6
        if near.any():
            yield first[near], second[near]


def candidates(sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of ids that share a bucket and can be as alike as ``threshold``."""
    dealt = sketched.select(F.explode("buckets").alias("bucket"), "id", "size", "bits")
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(rows), -1)
        ids = rows["id"].combine_chunks()
        for first, second in alike(rows["bucket"].to_numpy(), rows["size"].to_numpy().astype(np.int64), bits, threshold):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), ids.take(pa.array(second))], ["a", "b"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []  # the rows of the last bucket, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch["bucket"].to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            if waiting and (last or bucket[0] != waiting[-1]["bucket"][0].as_py()):
                yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif last:
                yield from pairs(pa.Table.from_batches([batch.slice(0, last)]))
            waiting.append(batch.slice(last))
        if waiting:
            yield from pairs(pa.Table.from_batches(waiting))

    found = dealt.mapInArrow(met, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


@F.pandas_udf(T.DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """The exact Jaccard index of two texts' shingles."""
    sets = ((shingles(x), shingles(y)) for x, y in zip(a, b))
    return pd.Series([len(x & y) / len(x | y) for x, y in sets], dtype=float)


def near_duplicate_pairs(chunks: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS,
                         seed: int = 7) -> DataFrame:
    """Unordered pairs of chunks whose shingle sets have Jaccard index >= ``threshold``.

    ``chunks`` has ``source_file, chunk_index, content``; letter case and the kind of white space don't
    matter. Returns ``source_file_a, chunk_index_a, source_file_b, chunk_index_b, jaccard`` with a before b.
    """
    norm = F.regexp_replace(F.lower("content"), r"(?U)\s+", " ")
    chunks = chunks.select("source_file", "chunk_index", norm.alias("text")).withColumn("id", F.unhex(F.md5("text")))
    sketched = stored(sketches(chunks.select("id", "text").dropDuplicates(["id"]), bands, rows, seed), "chunk-sketches")
    text = lambda name: sketched.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    similar = candidates(sketched, threshold).join(text("a"), "a").join(text("b"), "b").select("a", "b", jaccard("text_a", "text_b").alias("jaccard"))
    similar = similar.filter(F.col("jaccard") >= threshold)
    members = chunks.select("id", "source_file", "chunk_index")
    m1 = members.select(F.col("id").alias("a"), F.col("source_file").alias("f1"), F.col("chunk_index").alias("i1"))
    m2 = members.select(F.col("id").alias("b"), F.col("source_file").alias("f2"), F.col("chunk_index").alias("i2"))
    across = similar.join(m1, "a").join(m2, "b").select("f1", "i1", "f2", "i2", "jaccard")
    first = (F.col("f1") < F.col("f2")) | ((F.col("f1") == F.col("f2")) & (F.col("i1") < F.col("i2")))
    # Chunks with equal texts are exact pairs with Jaccard 1.
    same = m1.join(m2, F.col("a") == F.col("b")).filter(first).select("f1", "i1", "f2", "i2", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(same)
    return pairs.select(
        F.when(first, F.col("f1")).otherwise(F.col("f2")).alias("source_file_a"),
        F.when(first, F.col("i1")).otherwise(F.col("i2")).alias("chunk_index_a"),
        F.when(first, F.col("f2")).otherwise(F.col("f1")).alias("source_file_b"),
        F.when(first, F.col("i2")).otherwise(F.col("i1")).alias("chunk_index_b"),
        "jaccard",
    )

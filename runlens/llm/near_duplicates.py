"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is the set of its distinct five-word shingles. Documents with equal sets are merged
first. The rest are filed under bands of their MinHash signatures; documents that share a band
are candidates. A candidate pair's signatures are compared in batches, and the pair is dropped
as soon as the posterior probability that it is similar enough falls below the chosen miss
probability. What survives is checked on the full shingle sets, so no false link remains.

Within a band's bucket not all pairs are formed. First all documents are compared with one of
them, the centre, which settles most buckets: their documents now belong to one component. The
rest of the buckets are compared in blocks of bounded size, in which no two documents are compared
that are known to be connected, and which give back no more links than they have documents.

Null and empty texts, and those without words, have an empty set and link with nothing. Rows
with the same doc_id count as one document; rows without a doc_id are left out of the links and
keep a null component. Extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.arrays import text_slices
from runlens.llm.shingles import MinHash, set_key, shingle_sets
from runlens.llm.storage import stored
from runlens.operators.components import smallest_reachable


def sketch_documents(docs: DataFrame, hashes: int) -> DataFrame:
    """doc_id, size of the shingle set, a 128-bit key of the set, and its MinHash signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = MinHash(hashes)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part["text"])
                columns = [
                    part["doc_id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([set_key(x) for x in sets], pa.binary()),
                    pa.array([x.tobytes() for x in signatures.of(sets)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    kinds = "doc_id long, n_shingles long, set_key binary, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, kinds)


def with_signatures(texts: DataFrame, hashes: int) -> DataFrame:
    """set_id, text and MinHash signature of each row of ``texts``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = MinHash(hashes)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = pa.array([x.tobytes() for x in signatures.of(shingle_sets(part["text"]))], pa.binary())
                yield pa.RecordBatch.from_arrays([part["set_id"], part["text"], found], ["set_id", "text", "signature"])

    return texts.select("set_id", "text").mapInArrow(sign, "set_id long, text string, signature binary")


def probably_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``, and a few others, so that the join that follows shuffles little.

    Each id sets one bit in one of 2**20 words, so at most that many rows are broadcast. The more
    ids there are, the more other rows pass.
    """
    word = F.expr(f"pmod(shiftrightunsigned(xxhash64({key}), 6), {2**20})")
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    marked = rows.withColumn("word", word).join(F.broadcast(marks), "word")
    return marked.where(bit.bitwiseAND(F.col("marks")) != 0).select(rows.columns)


def fewest_matches(similarity: float, miss: float, hashes: int, step: int) -> dict[int, int]:
    """For each number of compared hashes, the matches below which a pair is dropped.

    Under a uniform prior, m matches in n leave a similarity of at least t with the probability
    that a binomial of n + 1 draws at t has at most m successes.
    """
    least = {}
    for n in range(step, hashes + 1, step):
        reached, m = 0.0, 0
        while True:
            reached += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if reached >= miss:
                break
            m += 1
        least[n] = m
    return least


def promising(one: np.ndarray, two: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Places at which the signatures ``one`` and ``two`` leave the pair a chance of being similar enough."""
    left, matches, before = np.arange(len(one)), np.zeros(len(one), int), 0
    for n, fewest in least.items():
        matches[left] += (one[left, before:n] == two[left, before:n]).sum(1)
        left, before = left[matches[left] >= fewest], n
    return left


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def signatures_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int, least: dict[int, int]) -> DataFrame:
    """The pairs (a, b) of sets that pass the signature test and then the exact one."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).take(pa.array(promising(signatures_of(batch["one"]), signatures_of(batch["two"]), least)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "one"):
                keep = [similar(one, two, percent) for one, two in zip(shingle_sets(part["one"]), shingle_sets(part["two"]))]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        one = texts.select(F.col("set_id").alias("a"), F.col(column).alias("one"))
        return pairs.join(one, "a").join(one.toDF("b", "two"), "b").select("a", "b", "one", "two")

    likely = stored(with_both(pairs, "signature").mapInArrow(prune, "a long, b long"), "candidate-pairs")
    return with_both(likely, "text").mapInArrow(verify, "a long, b long")


def links_in_blocks(members: DataFrame, texts: DataFrame, percent: int, least: dict[int, int], block_rows: int) -> DataFrame:
    """Links (a, b) that connect the components of each bucket as far as its documents are similar.

    ``members`` has bucket, set_id and component. A component with more than ``block_rows`` sets in
    a bucket has blocks of its own, which aren't compared with each other.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    small = F.sum(F.when(F.col("size") <= block_rows, F.col("size")).otherwise(0)).over(Window.partitionBy("bucket"))
    sizes = sizes.withColumn("large", F.col("size") > block_rows).withColumn("small", small)
    part = F.when(F.col("large"), F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / block_rows))).otherwise(
        F.pmod(F.xxhash64("component"), F.greatest(F.lit(1), F.ceil(F.col("small") / block_rows)))
    )
    dealt = members.join(sizes, ["bucket", "component"]).select("bucket", "set_id", "component", F.when(F.col("large"), F.col("component")).alias("whole"), part.alias("part"))
    rows = dealt.join(texts, "set_id")
    one = F.struct("set_id", "component", "signature", "text")
    blocks = rows.groupBy("bucket", "whole", "part").agg(F.collect_list(one).alias("rows"))  # about block_rows each
    blocks = stored(blocks.withColumn("block", F.xxhash64("whole", "part")), "bucket-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one, two = (batch[c].slice(i, 1).flatten() for c in ("rows", "others"))
                left, right = signatures_of(one.field("signature")), signatures_of(two.field("signature"))
                left_sets, right_sets = shingle_sets(one.field("text")), shingle_sets(two.field("text"))
                left_ids, right_ids = one.field("set_id").to_pylist(), two.field("set_id").to_pylist()
                known = dict(zip(left_ids + right_ids, one.field("component").to_pylist() + two.field("component").to_pylist()))
                links = []
                for x, own in enumerate(left_ids):
                    for y in promising(np.broadcast_to(left[x], right.shape), right, least).tolist():
                        low, high = sorted((known[own], known[right_ids[y]]))
                        if low != high and similar(left_sets[x], right_sets[y], percent):
                            links.append((own, right_ids[y]))
                            known = {k: low if v == high else v for k, v in known.items()}
                a, b = zip(*links) if links else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    other = blocks.select("bucket", F.col("whole").alias("other_whole"), F.col("block").alias("other"), F.col("rows").alias("others"))
    pairs = blocks.join(other, "bucket").where("block <= other and (whole is null or other_whole is null or whole != other_whole)")
    return pairs.select("rows", "others").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, percent: int = 85, bands: int = 32, rows: int = 8, miss: float = 1e-6, block_rows: int = 256
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets; the
    component is the smallest doc_id that links lead to. With 32 bands of 8 rows, a pair at the
    threshold misses all bands about 4 times in 100,000, and a more similar one less often.
    """
    least = fewest_matches(percent / 100, miss, bands * rows, 4 * rows)
    cut = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * (4 * rows) + 1, F.lit(4 * rows))))
    sketches = stored(sketch_documents(docs, bands * rows).select("doc_id", "n_shingles", "set_key", cut.alias("buckets")), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = stored(
        filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "buckets")).alias("x")).select("set_key", F.col("x.doc_id").alias("set_id"), "x.buckets"),
        "shingle-sets",
    )
    filed = sets.select("set_id", F.explode("buckets").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_id").alias("centre")).where("n > 1")
    members = stored(filed.join(shared.drop("n"), "bucket"), "buckets")
    candidates = members.select("set_id").distinct()
    texts = probably_among(docs.select(F.col("doc_id").cast("long").alias("set_id"), "text"), candidates, "set_id")
    texts = texts.join(candidates, "set_id").dropDuplicates(["set_id"])
    texts = stored(with_signatures(texts, bands * rows), "candidate-texts")

    pairs = members.where("set_id != centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(linked_pairs(pairs, texts, percent, least), "centre-links")
    components = smallest_reachable(links).withColumnRenamed("node", "set_id")
    left = members.where("set_id != centre").select("bucket", "set_id").join(components, "set_id", "left")  # the centre has met everyone
    left = stored(left.select("bucket", "set_id", F.coalesce("component", "set_id").alias("component")), "left-in-buckets")
    mixed = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    links = links.union(stored(links_in_blocks(left.join(mixed, "bucket"), texts, percent, least, block_rows), "block-links"))

    copies = filled.select("doc_id", "set_key").join(sets.select("set_key", "set_id"), "set_key").select(F.col("doc_id").alias("a"), F.col("set_id").alias("b"))
    components = smallest_reachable(copies.union(links)).withColumnRenamed("node", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def duplicate_report(spark, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, bands: int = 32, rows: int = 6, across: bool = False) -> DataFrame:
    """Return one document of each group of near copies, the one with the smallest doc_id, in all its columns.

    Rows that repeat a doc_id with its text count once; other texts under the same doc_id are
    documents of their own. Documents without an id are compared with each other only, unless
    ``across`` is set: then one is also dropped for a near copy that has an id. With 32 bands of 6
    rows, a pair at 80 percent misses all bands about 6 times in 100,000.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    ids = stored(keyed.groupBy("__key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "document-keys")
    components = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), percent, bands, rows)
    members = components.select(F.col("doc_id").alias("__key"), "component_id").distinct().join(ids, "__key")
    unnamed = F.col("doc_id").isNull()
    groups = members.groupBy("component_id", (unnamed & F.lit(not across)).alias("apart"))
    kept = stored(groups.agg(F.min(F.struct(unnamed.alias("unnamed"), "doc_id", "__key")).alias("x")).select("x.__key"), "kept-keys")
    repeated = ids.where("n > 1").select("__key")
    gone = stored(ids.select("__key").join(kept, "__key", "left_anti").union(repeated).distinct(), "near-copies")
    once = keyed.join(gone, "__key", "left_anti")
    first = keyed.join(repeated.join(kept, "__key"), "__key", "left_semi").dropDuplicates(["__key"])
    return once.select(docs.columns).union(first.select(docs.columns))

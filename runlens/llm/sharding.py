"""Deal documents out to shards by a weighted hash tree of regions, racks and shards.

A document descends the tree from the top. At each level every child draws a number from the
document's key and its own place in the tree, divided by its weight, and the smallest draw wins. A
subtree weighs as much as its shards together, so each shard gets its share of the documents.

A child's draws don't depend on its neighbours. When weights change, documents move only into or
out of the subtrees that weigh more or less than before; all others stay where they are. A shard
that joins as a region of its own takes documents from everywhere, and nothing else moves.

The key is the doc_id, and the text where that is null, so rows with the same doc_id share a shard.
Null texts have no bytes and the checksum 0. Every row has a slot of its own, repeated rows too.
An empty table gives an empty result; extra columns don't matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.arrays import mix
from runlens.llm.storage import stored

#: A subtree: its children by number, each a subtree again or, for a shard, its weight.
Tree = dict[int, "Tree | float"]

ROW_HEADER_BYTES = 16


def regular_tree(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> Tree:
    """Equal shards, numbered from 0, in racks and regions that are filled one after the other."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region and rack of its own."""
    return {**tree, max(tree, default=-1) + 1: {0: {shard: weight}}}


def weight_of(node: Tree | float) -> float:
    return sum(map(weight_of, node.values())) if isinstance(node, dict) else node


def descend(keys: np.ndarray, tree: Tree, place: int = 0) -> np.ndarray:
    """The shard of each key. ``place`` tells the tree's own place in a larger one."""
    children = [(number, child, weight_of(child)) for number, child in tree.items()]
    children = [x for x in children if x[2] > 0]
    places = mix(np.array([number + 1 for number, _, _ in children], np.uint64) + np.uint64(place))
    draws = np.empty((len(children), len(keys)))
    for draw, own, (_, _, weight) in zip(draws, places, children):
        even = ((mix(keys ^ own) >> np.uint64(11)).astype(float) + 0.5) / 2**53
        draw[:] = -np.log(even) / weight
    winner, shards = draws.argmin(0), np.empty(len(keys), np.int64)
    for i, (number, child, _) in enumerate(children):
        won = winner == i
        shards[won] = descend(keys[won], child, int(places[i])) if isinstance(child, dict) else number
    return shards


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a 64-bit key descends to. A tree without weight is an error."""
    if weight_of(tree) <= 0:
        raise ValueError("the tree has no shard with a weight above 0")

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(descend(mix(keys.to_numpy().view(np.uint64)), tree))

    return find(key)


def document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def write_shards(docs: DataFrame, tree: Tree, folder: str) -> None:
    """Write the documents, in all their columns, to one folder ``shard=<number>`` for each shard."""
    docs.withColumn("shard", shard_of(document_key(), tree)).write.partitionBy("shard").parquet(folder)


def placed_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Return doc_id, size, text_crc32, shard, slot and grown_shard, the shard under the tree ``grown``.

    Slots number each shard's documents from 0 without gaps. Rows are numbered within the task that
    read them, and tasks follow one another, so that no shard is ever ordered as a whole.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("key"),
        (F.octet_length(text) + ROW_HEADER_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = rows.select("*", shard_of(F.col("key"), tree).alias("shard"), shard_of(F.col("key"), grown).alias("grown_shard"), F.shiftright("row", 33).alias("task"))
    placed = stored(placed.drop("key"), "placed-documents")
    counts = placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(firsts, ["shard", "task"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"), "grown_shard")


def shard_report(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and the shard that it would have with one more of them.

    The document's id and the number of shards decide, and the additional shard takes documents
    only into itself.
    """
    tree = regular_tree(shards)
    placed = placed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tree, with_new_region(tree, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

"""Connected components of a graph given as links, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import fresh_dir


def _stored(links: DataFrame) -> DataFrame:
    """Links written to shared storage, so that each round starts from a table and not from all rounds before."""
    path = fresh_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return node and ``component``, the smallest node reachable from it, for every node of the links (a, b).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest it
    knows, until nothing moves. Links of one node are never gathered: the smallest is found by a
    partial aggregate and joined back, so a node with very many links is split like any other key.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = _stored(hung.select("x.*").where("a > b").distinct())
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now

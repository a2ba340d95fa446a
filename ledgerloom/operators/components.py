"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``edges`` (a, b: whole numbers).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.  Trees
    flatten to stars in a few rounds.  Each round is written below ``folder``, which
    cuts the lineage and lets a lost executor's work be repeated from there."""
    spark = edges.sparkSession
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))

    def save(links: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        links.write.parquet(f"{folder}/{name}")
        saved = spark.read.parquet(f"{folder}/{name}")
        # Two sums of hashes tell whether a round changed the set of links.
        state = saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND(0xFFFFFFFF)),
                          F.sum(F.xxhash64("b", "a").bitwiseAND(0xFFFFFFFF))).first()
        return saved, tuple(state)

    ordered = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct()
    links, state = save(ordered, "links-0")
    step = 0
    while True:
        step += 1
        both = links.select(F.explode(F.array(pair(F.col("a"), F.col("b")), pair(F.col("b"), F.col("a")))).alias("e")).select("e.*")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(pair(F.col("a"), F.col("m")), pair(F.col("b"), F.col("m")))).alias("e"))
                 .select("e.*").where(F.col("a") != F.col("b")).distinct())
        links, new = save(small, f"links-{step}")
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())

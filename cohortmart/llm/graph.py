"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node, root (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node sends its larger
    neighbours to its smallest neighbour, then its smaller ones. Every step
    keeps the number of links at most and its result is written, so lineage
    stays short and a lost executor costs one step.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if large else pairs
        # Written, so that both sides of the join are plain shuffles and Spark can split a node with very many links.
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")).checkpoint()
        moved = both.join(least, "a")
        if large:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a > b").distinct()

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.checkpoint()
        return pairs, tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while state[0]:
        pairs, now = written(star(star(pairs, large=True), large=False))
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())

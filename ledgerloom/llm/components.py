"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node: (node, root), for nodes with an edge.

    ``edges`` has two bigint columns, a and b, in any order and with repeats. Rounds of large-star
    and small-star steps turn every component into a star around its smallest node, in a
    logarithmic number of rounds. A node's neighbours are never gathered in one place: each step
    is one aggregate (partial sums first) and one join. Every round is written under
    ``folder``, so a lost executor repeats one round at most.
    """
    stars = materialize(_down(edges), folder, "edges-0")
    rounds, mark = 0, None
    while True:
        rounds += 1
        both = stars.union(stars.select("b", "a"))  # large star: hang larger neighbours on the smallest
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = _down(large)
        least = large.groupBy("a").agg(F.min("b").alias("root"))  # small star: a node and its smaller ones
        small = large.join(least, "a").select("a", "b", "root")
        small = small.select("a", F.col("root").alias("b")).union(small.select(F.col("b").alias("a"), F.col("root").alias("b")))
        stars = materialize(_down(small), folder, f"edges-{rounds}")
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        mark = seen


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

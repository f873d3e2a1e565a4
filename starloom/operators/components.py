"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.snapshots import discard, written


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b): rows (id, component_id), the smallest id reachable.

    Links may repeat, point either way or join a node to itself; a node without
    links is not listed.  Each round first ties the larger neighbours of every
    node to its smallest neighbour and then does the same among the smaller
    ones, which keeps components and flattens them to stars in a number of
    rounds that grows with the logarithm of their size.  Minima are taken
    before rows move, and the joins are plain inner joins, so a node with very
    many links is split over tasks.
    """
    larger = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(links.select(*larger("a", "b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is its own minimum keeps its links as they are; others hand them on and stay tied to their minimum.
        tied = tied.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).where("a > b").distinct()
        smallest = tied.groupBy("a").agg(F.min("b").alias("m"))
        moved = tied.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        old, edges = edges, written(smallest.select("a", F.col("m").alias("b")).unionByName(moved).distinct(), "links")
        discard(old)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)

"""Connected components of an undirected graph given as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond": every node links its larger
neighbours to its smallest one, then its smaller neighbours to the smallest.
Edges never outgrow the input, each component ends as a star around its
smallest node, and the rounds needed grow with the logarithm of the graph,
also for long chains.  The loop runs until no edge changes.

A node's smallest neighbour is found by partial aggregation and stored, so the
join that follows reads both sides from files and adaptive execution can split
a node that holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailsmith.session import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node in ``edges``; component = smallest node id.

    Edges are undirected and may repeat; a node that only has a self-loop is
    its own component.  Edges with a null end are left out.
    """
    given = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                   .filter("a IS NOT NULL AND b IS NOT NULL").distinct(), "component-edges")
    star = given.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before = None
    while True:
        star = stored(_small_star(_large_star(star)), "component-round")
        # Equal sets of edges have equal sums; the sum of 64-bit hashes stands for the set.
        now = star.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = star.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    ends = given.select(F.explode(F.array("a", "b")).alias("node"))
    return (found.unionByName(ends.select("node", F.col("node").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = stored(both.groupBy("node").agg(F.min("other").alias("m"))
                   .select("node", F.least("node", "m").alias("least")), "component-least")
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    edges = stored(edges, "component-links")
    least = stored(edges.groupBy("hi").agg(F.min("lo").alias("least")), "component-least")
    joined = edges.join(least, "hi")
    return (joined.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).filter("hi <> lo")
            .unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())

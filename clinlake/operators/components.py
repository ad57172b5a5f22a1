"""Connected components of a large graph with DataFrames.

Implements the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014).  Each round
is a few aggregations and joins on the edge list, and the number of rounds
grows with the logarithm of the graph size, not with the length of the
longest chain.  A node with a huge degree costs one partial aggregate per
task and a skewed join that adaptive execution splits; no step lists all
pairs of a group.  Every round is written to the shared work folder, so the
lineage stays short and a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest
    neighbour (itself included)."""
    both = _undirected(edges)
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.join(mins, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    out = moved.unionByName(centre).filter(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame],
                         max_rounds: int = 1000) -> DataFrame:
    """Component label of every node: the smallest node id in its component.

    ``edges`` has string columns ``u`` and ``v``; ``save(df, name)`` writes a
    DataFrame to shared storage and reads it back.  Returns ``node, label``.
    Runs until the edge set stops changing; ``max_rounds`` only guards
    against a bug, far above the logarithmic number of rounds needed.
    """
    current = save(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct(),
        "round-0",
    )
    for i in range(1, max_rounds + 1):
        nxt = save(small_star(large_star(current)), f"round-{i}")
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = _undirected(current)
    labels = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).select(
        F.col("u").alias("node"), "label"
    )
    # A node whose only edge is to itself is a component of its own.
    nodes = _undirected(edges).select(F.col("u").alias("node")).distinct()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))

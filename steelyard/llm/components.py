"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.llm.texts import written, written_as


def local_components(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a few links held in memory, and the smallest node each can reach."""
    nodes, at = np.unique(np.r_[u, v], return_inverse=True)
    a, b = at[:len(u)], at[len(u):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = np.minimum(new, new[new])
        new = np.minimum(new[label], new)
        if (new == label).all():
            return nodes, nodes[label]
        label = new


@written_as("components")
def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id, component_id.

    ``links`` has the columns a and b. Large-star and small-star steps by turns
    hang every node below the smallest one near it, until all links point at
    their component's smallest node, so no node hangs below two others or below
    one that hangs itself. The minima of a step are written out
    before they are joined, so Spark can split a node with very many links.
    """
    both = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = written(both, "links")
    while True:
        each = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = written(each.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")), "lows")
        large = written(each.join(low, "u").filter("v > u AND v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "links")
        low = written(large.groupBy("u").agg(F.min("v").alias("low")), "lows")
        small = large.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0")
        if open_ends.isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))

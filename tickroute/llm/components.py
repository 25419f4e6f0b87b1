"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickroute.llm.storage import written


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within one task reduced to (node, smallest node of its component), without the roots."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (root[left], root[right], left, right):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, root: each linked node with the smallest node it reaches.

    ``links`` has two columns of one ordered type; direction, repeats, nulls
    and links of a node to itself do not matter.  Roots are listed with
    themselves.  Nodes without a link to another node are not listed.

    Each round links every node's larger neighbours to the smallest node
    around it, then its smaller ones, so paths shorten by half and hubs are
    aggregated before they are shuffled.  The rounds end when each component
    is a star around its smallest node.
    """
    a, b = links.columns
    pair = [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    edges = written(links.where(F.col(a) != F.col(b)).select(*pair).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).union(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())

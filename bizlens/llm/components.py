"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges ``a[i] - b[i]`` by one edge from each node to the smallest node it reaches.

    The components stay the same while the number of edges falls to at most one per node, so a
    dense group found inside one task leaves it as a star and not as all its pairs.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(u):
        least = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, u, least)
        np.minimum.at(label, v, least)
        np.minimum.at(label, before[u], least)
        np.minimum.at(label, before[v], least)
        label = label[label]
        if np.array_equal(label, before):
            break
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node``, ``component`` for every node of ``edges`` (long columns ``a``, ``b``).

    ``component`` is the smallest node that the node reaches. Alternates two contractions until
    nothing changes: every neighbour above a node moves to the smallest node around it, then every
    neighbour below does. Both are a minimum per node and a join, so a node with very many edges is
    combined before the shuffle and its join can be split. Null ends and loops are ignored; an empty
    edge table gives no rows.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            moved.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
            .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components of graphs that live in a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.session import materialize


def local_components(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the smallest name in its component; ``a`` and ``b`` index
    ``names``. Labels are lowered along the links and then followed to their
    ends, so few passes are needed even for long chains."""
    order = np.argsort(names, kind="stable")
    rank = np.empty(len(names), dtype=np.int64)
    rank[order] = np.arange(len(names))
    label = np.arange(len(names))
    a, b = rank[a], rank[b]
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return names[order[label[rank]]]


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long), where
    component is the smallest node that can be reached.

    Alternating star contraction: each round hangs the larger neighbours of
    every node below its smallest neighbour, then the smaller ones, until all
    links point to the roots. The number of rounds grows with the logarithm of
    the graph, and every step is an aggregate and a join over links; the table
    of links never leaves the cluster. Every round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges = materialize(edges, "component-links")
    state = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*").filter("u > v").distinct()
        edges = materialize(small, "component-links")
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

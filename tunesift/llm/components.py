"""Connected components: inside one task on arrays, and across tasks on a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] in place; label[x] points to the least item of x's set."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        differ = low != high
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(label, high[differ], low[differ])
        while not np.array_equal(further := label[label], label):
            label[:] = further


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the least node reached.

    Each round ties every node to the least node among its neighbours, first for larger
    neighbours, then for smaller ones, until all that is left are stars around each least node.
    A hub's links are spread over tasks by joins against one row per node. Every round
    is checkpointed, so a lost executor costs one round at most.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while state["n"]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b <> m")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = (smaller.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint())
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _state(links: DataFrame) -> dict:
    """Count and order-free sums of hashes: equal for equal sets of links."""
    return links.agg(F.count("*").alias("n"),
                     F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40))).alias("x"),
                     F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 40))).alias("y")).first().asDict()

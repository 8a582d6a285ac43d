"""Groups of linked rows: connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestats.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with its component, the smallest node it can reach.

    Alternates between linking all larger, then all smaller neighbours of a node to its
    smallest one, until the edges form stars. Each round's edges are written to the shared
    checkpoint folder; a node with very many neighbours only takes part in joins and partial
    minima, which can be split.
    """
    work_dir(edges.sparkSession)

    def hook(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))

    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hook(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = hook(larger)
        stars = smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def nearest_reach(linked: np.ndarray) -> np.ndarray:
    """For each node of a small symmetric adjacency matrix the smallest node that it reaches."""
    reach = np.arange(len(linked))
    seen = ~linked.any(axis=1)
    for node in np.flatnonzero(~seen):
        frontier = np.array([] if seen[node] else [node], np.int64)
        seen[node] = True
        while len(frontier):
            reach[frontier] = node
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~seen)
            seen[frontier] = True
    return reach


def resolve_groups(classes: DataFrame, found: DataFrame) -> DataFrame:
    """``classes`` (key, least_id, copies) with ``n_links``, ``group_id`` and ``group_key``.

    ``found`` has partial results: a class's links to rows of others, and a class it is linked
    with, ``reach``. Links to equal rows count too; the group is the smallest id that links lead to,
    null being the largest, and the smallest key with that id.
    """
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("key").alias("a"), F.col("reach").alias("b")))
    grouped = (
        classes.join(links, "key", "left").join(components.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    first = F.min(F.struct(F.col("least_id").isNull(), F.col("least_id").alias("group_id"), F.col("key").alias("group_key")))
    least = grouped.groupBy("component").agg(first.alias("first")).select("component", "first.group_id", "first.group_key")
    return grouped.join(least, "component").withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))).drop("links", "component")

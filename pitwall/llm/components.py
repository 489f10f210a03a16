"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and itself; only larger neighbours, or only smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = both.where("b > a" if larger else "b < a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        tied = tied.unionByName(smallest.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (id, component) for each linked id: the smallest id within reach.

    Links have no direction; repeats, and links of an id with itself, change
    nothing. Alternates between tying larger and smaller neighbours to the
    smallest one until nothing changes. Every round is cut off from the one
    before by a checkpoint in the session's shared folder.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()

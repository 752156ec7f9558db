"""Connected components of a large graph of links, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has the integer columns ``a`` and ``b``. Each round points every
    id's larger neighbours, then its smaller ones, at the smallest id around it
    (alternating large and small stars), which keeps the graph connected and
    ends when every component is one star. Rows never exceed the number of
    links, the number of rounds grows with the logarithm of the longest path,
    and every round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    summary, before = _summary(edges), None
    while summary != before:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        summary, before = _summary(edges), summary
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots).distinct()


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links ``a > b`` with each id's larger (or smaller) neighbours moved to its smallest neighbour."""
    around = edges.select(F.col("a").alias("id"), F.col("b").alias("other"))
    if larger:
        around = around.union(edges.select(F.col("b").alias("id"), F.col("a").alias("other")))
    least = around.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    moved = around.join(least, "id")
    kept = moved.filter("other > id") if larger else moved
    found = kept.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        found = found.union(least.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return found.filter("a <> b").distinct()


def _summary(edges: DataFrame) -> tuple:
    """The number of links and an order-free sum of their hashes."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())

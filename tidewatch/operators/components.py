"""Connected components of members linked directly or transitively by shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.plans.scratch import materialize


def link_groups(pairs: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Return ``group_id`` (the group's smallest member), ``n_members`` and ``n_shared`` per member.

    Each member is linked only to the smallest member with the same value, so a value shared by
    millions needs one edge per member rather than one per pair.
    """
    pairs = materialize(pairs.select(member_col, value_col).distinct())
    min_members = materialize(
        pairs.groupBy(value_col).agg(F.min(member_col).alias("low"))
    )
    edges = pairs.join(min_members, value_col).select(
        F.col(member_col).alias("high"), "low"
    )
    roots = connected_components(edges).toDF(member_col, "group_id")

    members = pairs.select(member_col, F.lit(0).alias("owned"))
    labelled = materialize(
        members.union(min_members.select("low", F.lit(1)))
        .groupBy(member_col)
        .agg(F.sum("owned").alias("owned"))
        .join(roots, member_col, "left")
        .withColumn("group_id", F.coalesce("group_id", member_col))
    )
    group_sizes = materialize(
        labelled.groupBy("group_id").agg(
            F.count("*").alias("n_members"), F.sum("owned").alias("n_shared")
        )
    )
    return labelled.join(group_sizes, "group_id").select(
        member_col, "group_id", "n_members", "n_shared"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(high, low)`` edges so each node points directly to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations. Minima use
    partial aggregation and are materialized so that Spark can split the skewed join on a hub node.
    """
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while True:
        nodes = materialize(_summarize_neighbourhoods(edges))
        if nodes.filter("unsettled").isEmpty():
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges, nodes))))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's neighbourhood minimum and whether it is neither a star centre nor leaf."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    min_node = F.min("low")
    return endpoints.groupBy("node").agg(
        min_node.alias("least"),
        ((min_node < F.col("node")) & (F.count("*") > 1)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(nodes, F.col("low") == F.col("node"))
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    return (
        edges.join(min_neighbours, "high")
        .select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )

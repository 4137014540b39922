"""Graph traversal and connected components on DataFrames, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.lookup import Lookup, fits_broadcast, estimate_row_bytes
from skyledger.session import checkpoint_and_measure, checkpoint_as_table


def build_ancestor_chains(
    nodes_df: DataFrame, key_col: str, parent_col: str
) -> DataFrame:
    """Return each node's ``chain``: its own key followed by its ancestors' keys. Keys must be unique.

    A chain ends at a parent that is null, unknown or already in the chain (a cycle). Uses pointer jumping:
    each pass appends the next ancestor's chain, doubling the length.
    """
    chains_df = nodes_df.select(
        key_col, array(key_col).alias("chain"), col(parent_col).alias("next")
    )
    extended_chain = array_union("chain", coalesce("further", array()))
    next_ancestor = when(~array_contains(extended_chain, col("beyond")), col("beyond"))
    size_bytes = F.sum(estimate_row_bytes(chains_df))
    while True:
        chains_df, metrics = checkpoint_and_measure(
            chains_df, checkpoint_as_table, unfinished=count("next"), size=size_bytes
        )
        if not metrics["unfinished"]:
            return chains_df.drop("next")
        can_broadcast = fits_broadcast(nodes_df.sparkSession, metrics["size"])
        ancestor_lookup = Lookup(
            chains_df.toDF("next", "further", "beyond"), ("next",), can_broadcast
        )
        chains_df = ancestor_lookup.join(chains_df, key_col, "left").select(
            key_col, extended_chain.alias("chain"), next_ancestor.alias("next")
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomized contraction: each pass merges every node into the lowest-hash node among itself and its
    neighbours. The hash is reseeded on every pass, so any graph, including a long path, shrinks by a constant
    factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mapping_dfs = []
    edges_df, metrics = checkpoint_and_measure(
        edges_df.select("a", "b"), remaining=count("*")
    )
    labels_df = edges_df.toDF("node", "component").limit(0)
    while metrics["remaining"]:
        leader_lookup = Lookup.of(
            _find_min_neighbours(edges_df, seed=len(mapping_dfs)), "node"
        )
        mapping_dfs.append(leader_lookup.rows)
        half_mapped_df = leader_lookup.join(
            edges_df.toDF("node", "other"), "other"
        ).selectExpr("other as node", "leader as other")
        contracted_df = (
            leader_lookup.join(half_mapped_df, "other")
            .filter(col("leader") != col("other"))
            .select(
                least("leader", "other").alias("a"),
                greatest("leader", "other").alias("b"),
            )
        )
        edges_df, metrics = checkpoint_and_measure(
            contracted_df.distinct(), checkpoint_as_table, remaining=count("*")
        )
    for mapping_df in reversed(mapping_dfs):
        joined_df = mapping_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels_df


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
        )

    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lower"),
    )
    return endpoints_df.groupBy("node").agg(F.min("lower")["node"].alias("leader"))

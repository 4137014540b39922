"""Compute subtree sums over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* every leaf into its parent, then *compresses* chains by splicing out single-child nodes. The forest
shrinks by a constant factor per round regardless of its shape, so the number of rounds is logarithmic and the total
work is linear in the number of nodes. Replaying the rounds in reverse computes the total for every node.

Each active node tracks an ``own`` sum (itself plus all nodes raked into it) and an ``edge`` sum (the nodes spliced out
between it and its current parent, ``up``). Its total is its own sum plus its children's edge sums and totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.operators.frames import union_all
from skyledger.session import checkpoint_and_measure, checkpoint_as_table

NODE_KEY = ["id", "depth"]


@dataclass(frozen=True)
class ContractionRound:
    """The nodes removed in one contraction round.

    Attributes:
        raked: Leaf nodes with their subtree totals.
        spliced: Single-child nodes with their ``child_id``, ``child_depth`` and the amounts to add to that
            child's totals to get their own.
    """

    raked: DataFrame
    spliced: DataFrame


def compute_subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum each integer column in ``value_cols`` over every node and its descendants.

    Nodes are keyed by ``id`` and ``depth``. Each row must have its child count in ``n_children`` and, unless it is
    a root at depth 0, the ``parent_id`` of a node one level up. Null values are treated as 0.
    """
    rounds, resolved = contract_forest(nodes, value_cols)
    for contraction in reversed(rounds):
        child_totals = resolved.toDF(
            "child_id", "child_depth", *(f"below_{name}" for name in value_cols)
        )
        totals = ((col(name) + col(f"below_{name}")).alias(name) for name in value_cols)
        restored = contraction.spliced.join(
            child_totals, ["child_id", "child_depth"]
        ).select(*NODE_KEY, *totals)
        resolved = union_all(
            [resolved, checkpoint_as_table(restored), contraction.raked]
        )
    return resolved


def contract_forest(
    nodes: DataFrame, value_cols: Sequence[str]
) -> tuple[list[ContractionRound], DataFrame]:
    """Contract the forest to its roots and return the contraction rounds and the roots with their totals.

    See ``compute_subtree_totals`` for the input schema.
    """
    active = nodes.select(
        *NODE_KEY,
        col("parent_id").alias("up_id"),
        (col("depth") - 1).alias("up_depth"),
        "n_children",
        *(zeroifnull(name).cast("long").alias(f"own_{name}") for name in value_cols),
        *(lit(0).cast("long").alias(f"edge_{name}") for name in value_cols),
    )
    rounds: list[ContractionRound] = []
    while True:
        active, metrics = checkpoint_and_measure(
            active, checkpoint_as_table, inner=count_if(col("n_children") > 0)
        )
        leaves = active.filter("n_children = 0").select(
            *NODE_KEY, *(col(f"own_{name}").alias(name) for name in value_cols)
        )
        if not metrics["inner"]:
            return rounds, leaves
        raked = checkpoint_as_table(
            _rake(active, value_cols).withColumn("is_spliced", _is_spliced(len(rounds)))
        )
        deltas = (
            (col(f"own_{name}") + col(f"child_edge_{name}")).alias(name)
            for name in value_cols
        )
        rounds.append(
            ContractionRound(
                leaves,
                raked.filter("is_spliced").select(
                    *NODE_KEY, "child_id", "child_depth", *deltas
                ),
            )
        )
        active = _compress(raked, value_cols)


def _rake(active: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents and return the internal nodes.

    The ``child_*`` columns are only valid for nodes with exactly one remaining child. Partial aggregation avoids
    skew: a parent with millions of children receives only one row per task.
    """
    is_internal = col("n_children") > 0
    child_stats = active.groupBy(
        col("up_id").alias("to_id"), col("up_depth").alias("to_depth")
    ).agg(
        count_if(is_internal).alias("n_children"),
        *(
            F.max(when(is_internal, col(name))).alias(f"child_{name}")
            for name in NODE_KEY
        ),
        *(
            F.max(when(is_internal, col(f"edge_{name}"))).alias(f"child_edge_{name}")
            for name in value_cols
        ),
        *(
            F.sum(when(~is_internal, _own_plus_edge_total(name)).otherwise(0)).alias(
                f"raked_{name}"
            )
            for name in value_cols
        ),
    )
    child_stats = child_stats.withColumnsRenamed({"to_id": "id", "to_depth": "depth"})
    updated_sums = {
        f"own_{name}": col(f"own_{name}") + col(f"raked_{name}") for name in value_cols
    }
    internal_nodes = (
        active.filter(is_internal).drop("n_children").join(child_stats, NODE_KEY)
    )
    return internal_nodes.withColumns(updated_sums).drop(
        *(f"raked_{name}" for name in value_cols)
    )


def _is_spliced(round_number: int) -> Column:
    """Return a predicate that selects the single-child nodes to splice out in this round.

    A node is selected if its depth takes priority over those of its parent and child, so adjacent nodes are never
    removed together. Odd depths come first, then odd multiples of 2, of 4 and so on, which halves a chain in every
    round. Ties are broken by a hash salted with the round number.
    """

    def priority(depth_col: str) -> Column:
        lowest_bit = col(depth_col).bitwiseAND(-col(depth_col))
        return struct(
            lowest_bit.alias("bit"),
            xxhash64(depth_col, lit(round_number)).alias("hash"),
        )

    precedes_parent = (col("up_depth") == 0) | (
        priority("depth") < priority("up_depth")
    )
    return (
        (col("n_children") == 1)
        & (col("depth") > 0)
        & precedes_parent
        & (priority("depth") < priority("child_depth"))
    )


def _compress(raked: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Remove spliced nodes, reparenting each one's child and adding the removed sums to that child's edge sums."""
    parent_updates = raked.filter("is_spliced").select(
        *(col(f"child_{name}").alias(name) for name in NODE_KEY),
        *(col(f"up_{name}").alias(f"new_{name}") for name in NODE_KEY),
        *(_own_plus_edge_total(name).alias(f"skipped_{name}") for name in value_cols),
    )
    return (
        raked.filter("not is_spliced")
        .join(parent_updates, NODE_KEY, "left")
        .select(
            *NODE_KEY,
            *(
                coalesce(f"new_{name}", f"up_{name}").alias(f"up_{name}")
                for name in NODE_KEY
            ),
            "n_children",
            *(f"own_{name}" for name in value_cols),
            *(
                (col(f"edge_{name}") + zeroifnull(f"skipped_{name}")).alias(
                    f"edge_{name}"
                )
                for name in value_cols
            ),
        )
    )


def _own_plus_edge_total(value_col: str) -> Column:
    return col(f"own_{value_col}") + col(f"edge_{value_col}")

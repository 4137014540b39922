"""Merge conversations with common prefixes into a trie, and count the tokens saved by sharing each prefix.

Building the trie shuffles no text. Each turn is hashed map-side, and a prefix is identified by summing 128 bits of
SHA-256 over its turns and their positions. A parallel prefix sum computes this for conversations of any length.

``get_distinct_turns`` and ``find_branch_points`` together encode all conversations, storing each prefix only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sha2,
    shiftright,
    sort_array,
    substring,
    unhex,
    when,
    zeroifnull,
)

from skyledger.llm.batches import Batches, map_batches
from skyledger.llm.corpus import NON_WHITESPACE_PATTERN
from skyledger.llm.tree_contraction import compute_subtree_totals
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

# Each lane sums 32 bits of the turn hashes.
LANES = tuple(f"lane{index}" for index in range(4))
# Log2 of the chunk ("stretch") size, which caps the turns per window partition and the ids per collected list.
STRETCH_BITS = 16
# Conversations up to this length are sorted in one task, longer ones with a distributed sort. The result is the same.
SHORT_TURNS = 256
DIGESTS_AT_ONCE = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest id among their members.

    A node represents a prefix of turns, and its *members* are the conversations that start with that prefix.

    Attributes:
        nodes: one row per node, with ``parent_conv_id``; ``n_words``, the word count of its last turn; ``n_convs``, its
            member count; ``n_children``; ``n_leaves``, the leaf count of its subtree; and ``saved_tokens``, the words
            saved by deduplication in that subtree. A subtree includes its root.
        ends: one row per conversation, with its id as ``member`` and the key of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. Turns are equal if both role and text match.

    The root has depth 0 and no text. Conversations with no turns end at the root and can be passed in ``conv_ids``.
    A null role or text is treated as empty, and long texts are not truncated. Null turn numbers sort first, and ties
    are broken by role and then by the SHA-256 of the text. Duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped and other columns are ignored. With no conversations, the trie is empty and has no root.
    """
    prefixes = checkpoint_as_table(_compute_prefix_digests(turns))
    members = (
        turns.select("conv_id")
        if conv_ids is None
        else turns.select("conv_id").union(conv_ids.select("conv_id"))
    )
    roots = (
        members.select(col("conv_id").cast("long"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "depth": lit(0),
                "node": _digest_sums(*(lit(0) for _ in LANES)),
                "n_words": lit(0),
            }
        )
    )
    prefixes = union_all([prefixes, roots])
    by_node = prefixes.groupBy("node", "parent", "depth", "n_words")
    nodes = checkpoint_as_table(
        by_node.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    )
    # A node missing from this lookup has a single member, so its child or end row already has the right conv_id.
    shared_nodes = Lookup.of(
        nodes.filter("n_convs > 1").select("node", col("conv_id").alias("smallest")),
        "node",
    )
    min_conv_id = coalesce("smallest", "conv_id")

    terminal_nodes = prefixes.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), max_by("node", "depth").alias("node")
    )
    ends = shared_nodes.join(terminal_nodes, "conv_id", "left").withColumns(
        {"member": col("conv_id"), "conv_id": min_conv_id}
    )
    linked_nodes = shared_nodes.join(
        nodes.withColumn("node", col("parent")), "conv_id", "left"
    ).select(
        "conv_id",
        "depth",
        when(col("depth") > 0, min_conv_id).alias("parent_conv_id"),
        "n_words",
        "n_convs",
    )
    return PrefixTrie(
        _with_subtree_totals(checkpoint_as_table(linked_nodes)),
        ends.select("member", "conv_id", "depth"),
    )


def with_node_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the ascending, comma-separated decimal ids that end there.

    The ids are sorted and concatenated in parallel chunks, which are then streamed through the hash.
    """
    member_list = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).alias("members")
    chunks = trie.ends.groupBy(
        "conv_id", "depth", shiftright("member", STRETCH_BITS).alias("stretch")
    ).agg(member_list)
    sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "stretch"
    )
    digests = map_batches(
        sorted_chunks, _digest_members, "conv_id long, depth long, ends_sha256 string"
    )
    joined = trie.nodes.join(digests, ["conv_id", "depth"], "left")
    return joined.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def get_distinct_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return each non-root node with the ``role`` and ``text`` of its last turn, from the input to ``build_trie``.

    Training on these rows counts each prefix once, however many conversations share it; weight by ``n_convs`` to
    restore the original frequencies. Nulls, ties and duplicates are handled as in ``build_trie``.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    cleaned = turns.select(col("conv_id").cast("long"), "turn", role, text).filter(
        "conv_id is not null"
    )
    numbered = with_turn_depth(
        cleaned.withColumn("content", sha2("text", 256)), "role", "content"
    )
    return trie.nodes.join(
        numbered.select("conv_id", "depth", "role", "text"), ["conv_id", "depth"]
    )


def find_branch_points(trie: PrefixTrie) -> DataFrame:
    """Find where each conversation diverges from all conversations with smaller ids.

    The first ``shared_turns`` of its ``n_turns`` match ``base_conv_id``, which is null if no turns are shared.
    The rest come from ``get_distinct_turns``, so a duplicate or prefix of an earlier conversation has no unique turns.
    """
    branch_points = (
        trie.nodes.filter("depth > 0")
        .groupBy("conv_id")
        .agg(
            (F.min("depth") - 1).alias("shared"),
            min_by("parent_conv_id", "depth").alias("base"),
        )
    )
    ends = trie.ends.selectExpr(
        "member as conv_id", "depth as n_turns", "conv_id as last_owner"
    )
    shared_turns = coalesce("shared", "n_turns")
    base_conv_id = when(shared_turns > 0, coalesce("base", "last_owner"))
    return ends.join(branch_points, "conv_id", "left").select(
        "conv_id",
        "n_turns",
        shared_turns.alias("shared_turns"),
        base_conv_id.alias("base_conv_id"),
    )


def with_turn_depth(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add a 1-based ``depth`` within each ``conv_id``, ordered by ``turn`` (nulls first) and then ``tiebreakers``."""
    short_turns, long_turns = _number_turns_by_length(turns, *tiebreakers)
    return (
        short_turns
        if long_turns is None
        else short_turns.unionByName(long_turns.drop("place"))
    )


def _number_turns_by_length(
    turns: DataFrame, *tiebreakers: str
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``depth`` separately for short conversations, in one shuffle, and for long ones (None if there are none).

    Only the ids are read to split them. Long conversations also get a ``place`` column that increases with depth.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = Lookup.of(
        turn_counts.filter(col("count") > SHORT_TURNS).select("conv_id"), "conv_id"
    )
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", *tiebreakers))
        .cast("long")
    )
    if long_ids.rows.isEmpty():
        return turns.withColumn("depth", depth), None
    short_turns, long_turns = (
        long_ids.join(turns, "turn", how) for how in ("left_anti", "left_semi")
    )
    sort_cols = ("conv_id", "turn", *tiebreakers)
    sorted_turns = (
        checkpoint_as_table(long_turns)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed = checkpoint_as_table(
        sorted_turns.withColumn("place", monotonically_increasing_id())
    )
    return short_turns.withColumn("depth", depth), _with_cumulative_sums(
        indexed, {"depth": lit(1)}
    )


def _with_cumulative_sums(turns: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add per-conversation cumulative sums: the running sum within a chunk plus the totals of preceding chunks."""
    turns = turns.withColumn("stretch", shiftright("place", STRETCH_BITS))
    totals = turns.groupBy("conv_id", "stretch").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "conv_id",
        "stretch",
        *(F.sum(name).over(preceding_window).alias(name) for name in values),
    )
    joined = Lookup.of(offsets.dropna(), "conv_id", "stretch").join(
        turns, "place", "left"
    )
    running_window = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: zeroifnull(name) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return joined.withColumns(sums).drop("stretch")


def _compute_prefix_digests(turns: DataFrame) -> DataFrame:
    """Return, for each turn, the digest of the prefix including it (``node``) and excluding it (``parent``)."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed = turns.select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        unhex(sha2(text, 256)).alias("content"),
        regexp_count(text, lit(NON_WHITESPACE_PATTERN)).cast("long").alias("n_words"),
    )
    short_turns, long_turns = _number_turns_by_length(
        hashed.filter("conv_id is not null"), "role", "content"
    )
    lanes = {f"sum_{lane}": col(lane) for lane in LANES}
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = [
        _with_hash_lanes(short_turns).withColumns(
            {name: F.sum(lane).over(running_window) for name, lane in lanes.items()}
        )
    ]
    if long_turns is not None:
        summed.append(
            _with_cumulative_sums(
                checkpoint_as_table(_with_hash_lanes(long_turns)), lanes
            )
        )
    return union_all(summed).select(
        "conv_id",
        "depth",
        "n_words",
        _digest_sums(*(col(f"sum_{lane}") for lane in LANES)).alias("node"),
        _digest_sums(*(col(f"sum_{lane}") - col(lane) for lane in LANES)).alias(
            "parent"
        ),
    )


def _with_hash_lanes(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and content with a hash of its depth, content and role, split into ``LANES``."""
    hashed = turns.withColumn(
        "hash", sha2(concat_ws(" ", "depth", F.hex("content"), "role"), 256)
    )
    lane_cols = {
        lane: conv(substring("hash", 8 * i + 1, 8), 16, 10).cast("long")
        for i, lane in enumerate(LANES)
    }
    return hashed.withColumns(lane_cols).drop("turn", "role", "content", "hash")


def _digest_sums(*sums: Column) -> Column:
    return unhex(md5(concat_ws(" ", *sums)))


def _with_subtree_totals(nodes: DataFrame) -> DataFrame:
    parent_key = (
        col("parent_conv_id").alias("conv_id"),
        (col("depth") - 1).alias("depth"),
    )
    child_counts = (
        nodes.select(*parent_key)
        .groupBy("conv_id", "depth")
        .agg(count("*").alias("n_children"))
    )
    nodes = checkpoint_as_table(
        nodes.join(child_counts, ["conv_id", "depth"], "left").fillna(0, "n_children")
    )
    forest = nodes.selectExpr(
        "conv_id as id",
        "depth",
        "parent_conv_id as parent_id",
        "n_children",
        "bigint(n_children = 0) as n_leaves",
        "(n_convs - 1) * n_words as saved_tokens",
    )
    totals = compute_subtree_totals(forest, ["n_leaves", "saved_tokens"])
    return nodes.join(totals.withColumnRenamed("id", "conv_id"), ["conv_id", "depth"])


def _digest_members(batches: Batches) -> Batches:
    def hash_chunks(chunks: Iterable[dict]) -> str:
        hasher = hashlib.sha256()
        for index, chunk in enumerate(chunks):
            hasher.update(b"," * bool(index) + chunk["members"].encode())
        return hasher.hexdigest()

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    nodes = groupby(rows, lambda row: (row["conv_id"], row["depth"]))
    for output_rows in batched(
        ((*node, hash_chunks(chunks)) for node, chunks in nodes), DIGESTS_AT_ONCE
    ):
        yield pa.record_batch(
            list(zip(*output_rows, strict=True)), ["conv_id", "depth", "ends_sha256"]
        )

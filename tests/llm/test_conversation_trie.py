"""Test the prefix trie and tree contraction against pure-Python references, using synthetic conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from skyledger.llm import conversation_trie
from skyledger.llm.conversation_trie import (
    build_trie,
    with_node_digests,
    get_distinct_turns,
    find_branch_points,
)
from skyledger.llm.tree_contraction import contract_forest, compute_subtree_totals
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows

SCHEMA = "conv_id long, turn long, role string, text string"
FOREST_SCHEMA = "id long, depth long, parent_id long, n_children long, weight long"


def group_conversations(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in (row for row in rows if row[0] is not None):
        sort_key = (
            turn is not None,
            turn or 0,
            role or "",
            hashlib.sha256((text or "").encode()).digest(),
        )
        turns_by_conv[conv_id].append((sort_key, (role or "", text or "")))
    return {
        conv_id: tuple(turn for _, turn in sorted(keyed_turns))
        for conv_id, keyed_turns in turns_by_conv.items()
    }


def brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[turns[:depth]].append(conv_id)
    child_counts = {
        path: sum(bool(other) and other[:-1] == path for other in ids_by_path)
        for path in ids_by_path
    }
    word_counts = {
        path: len(split_on_whitespace(path[-1][1])) if path else 0
        for path in ids_by_path
    }
    expected = []
    for path, ids in ids_by_path.items():
        subtree = [other for other in ids_by_path if other[: len(path)] == path]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == path
        )
        node_fields = (
            ids[0],
            len(path),
            ids_by_path[path[:-1]][0] if path else None,
            word_counts[path],
            len(ids),
            child_counts[path],
        )
        n_leaves = sum(not child_counts[node] for node in subtree)
        words_saved = sum(
            (len(ids_by_path[node]) - 1) * word_counts[node] for node in subtree
        )
        expected.append(
            (
                *node_fields,
                n_leaves,
                words_saved,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return expected


def make_branching_rows() -> list[tuple]:
    rng = random.Random(3)
    replies = ["hi", "hi  there\tyou", "", None, "é\u3000ü\n"]
    rows = [
        (
            conv_id,
            10 * turn,
            rng.choice(["user", "user", None]),
            rng.choice(replies[: 2 + turn]),
        )
        for conv_id in range(-20, 60)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (conv_id, turn, "user", "the same")
        for conv_id in range(95, 135)
        for turn in range(2)
    ]
    rows += [
        (200, None, "b", "x"),
        (200, 0, "a", "y"),
        (200, 0, "a", "z"),
        (200, 0, "a", "z"),
        (None, 0, "a", "b"),
    ]
    rows += [
        (201, 0, "a", "b c"),
        (202, 0, "a b", "c"),
        (203, 0, "x", "1"),
        (203, 1, "x", "2"),
    ]
    rows += [
        (204, 0, "x", "2"),
        (204, 1, "x", "1"),
        *((1 << 62 | i, 0, "u", generate_text(1, 50_000)) for i in (0, 1)),
    ]
    return rng.sample(rows, len(rows))


def make_forest(parents: list[int | None], weights: list[int]) -> list[tuple]:
    depths: list[int] = []
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    return [
        (node, depths[node], parent, parents.count(node), weights[node])
        for node, parent in enumerate(parents)
    ]


def test_trie_matches_brute_force_with_edge_cases_and_conflicting_columns(frame):
    rows = make_branching_rows()
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "depth",
        "node",
        "parent",
        "place",
        "stretch",
    ]
    trie = build_trie(
        frame(SCHEMA, rows)
        .selectExpr("*", *(f"1 as {name}" for name in extra_columns))
        .repartition(3)
    )
    conversations = group_conversations(rows)
    assert_rows(with_node_digests(trie), brute_force(conversations))
    end_node_ids = {
        conv_id: min(
            other
            for other in conversations
            if conversations[other][: len(turns)] == turns
        )
        for conv_id, turns in conversations.items()
    }
    assert_rows(
        trie.ends,
        [
            (conv_id, end_node_ids[conv_id], len(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_long_conversations_span_chunks_and_empty_ones_end_at_root(
    frame, monkeypatch, nothing_fits_broadcast
):
    monkeypatch.setattr(conversation_trie, "STRETCH_BITS", 2)
    # Conversations above and below this length threshold share prefixes; the one with tied turn numbers is above it.
    monkeypatch.setattr(conversation_trie, "SHORT_TURNS", 2)
    long_rows = [
        (300 + i, turn, "u", f"w {min(turn, 9 * i + 9)}")
        for i in range(3)
        for turn in range(30)
    ]
    rows = [*make_branching_rows(), *long_rows]
    trie = build_trie(
        frame(SCHEMA, rows),
        frame("conv_id long", [(-99,), (7,), (400,), (400,), (None,)]),
    )
    assert_rows(
        with_node_digests(trie),
        brute_force({-99: (), 400: ()} | group_conversations(rows)),
    )


def test_empty_input_produces_no_nodes(frame):
    assert_rows(with_node_digests(build_trie(frame(SCHEMA, []))), [])


def test_subtree_totals_for_chain_star_and_caterpillar_trees(frame):
    rng = random.Random(8)
    parents = [None, None, None, *[1] * 60]
    parents += [
        rng.choice([node - 1] * 6 + [node - 2, rng.randrange(1, node)])
        for node in range(63, 600)
    ]
    weights = [rng.randint(-5, 10**12) for _ in parents]
    rows = make_forest(parents, weights)
    totals = weights.copy()
    for node in reversed(range(len(parents))):
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    assert_rows(
        compute_subtree_totals(frame(FOREST_SCHEMA, rows), ["weight"]),
        [(*row[:2], totals[row[0]]) for row in rows],
    )


def test_chain_contracts_in_logarithmic_rounds(frame):
    rounds, roots = contract_forest(
        frame(FOREST_SCHEMA, make_forest([None, *range(1000)], [1] * 1001)), ["weight"]
    )
    assert len(rounds) <= 12
    assert_rows(roots, [(0, 0, 1001)])


def test_branch_points_and_distinct_turns_reconstruct_all_conversations(frame):
    rows = make_branching_rows()
    turns_df = frame(SCHEMA, rows).selectExpr(
        "*", "'x' as depth", "'y' as content", "0 as place"
    )
    trie = build_trie(turns_df, frame("conv_id long", [(-50,), (70,)]))
    expected = group_conversations(rows) | {-50: (), 70: ()}
    suffixes = defaultdict(list)
    reconstructed = {None: ()}
    distinct_turns = sorted(get_distinct_turns(trie, turns_df).collect())
    for node in distinct_turns:
        suffixes[node.conv_id].append((node.role, node.text))
    for conv_id, n_turns, shared_turns, base_conv_id in sorted(
        find_branch_points(trie).collect()
    ):
        reconstructed[conv_id] = (
            *reconstructed[base_conv_id][:shared_turns],
            *suffixes[conv_id],
        )
        assert len(reconstructed[conv_id]) == n_turns and (base_conv_id is None) == (
            shared_turns == 0
        )
    assert reconstructed == {None: (), **expected}
    assert len(distinct_turns) == len(
        {path[: depth + 1] for path in expected.values() for depth in range(len(path))}
    )
    assert sum(node.n_convs for node in distinct_turns) == sum(
        map(len, expected.values())
    )

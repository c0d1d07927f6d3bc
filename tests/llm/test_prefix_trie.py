"""Test the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ghg_ledger.llm.prefix_trie import NODE_COLUMNS, PrefixTrie
from ghg_ledger.llm.range_minimum import SparseTable
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows
from tests.support import collect_rows


def group_conversations_by_prefix(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        coalesced_turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[coalesced_turns[:depth]].append(conv_id)
    return ids_by_prefix


def compute_reference_nodes(conversations):
    ids_by_prefix, child_counts, leaf_counts, saved_tokens = (
        group_conversations_by_prefix(conversations),
        *(defaultdict(int) for _ in range(3)),
    )
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, depth = ids_by_prefix[prefix], len(prefix)
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_tokens[prefix] += (len(ids) - 1) * len(prefix[-1][1])
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_tokens[prefix[:-1]] += saved_tokens[prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == depth
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        node_stats = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        yield ids[0], depth, parent_id, *node_stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def create_turns_df(spark, rows):
    extra_columns = [
        f"'extra' AS {name}"
        for name in ("position", "block", "lcp", "sequence", "sizes", "depth", "turns")
    ]
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.coalesce(3).selectExpr("*", *extra_columns)


def build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * position - 9 if position else None, role, text)
        for conv_id, turns in conversations.items()
        for position, (role, text) in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    conv_ids_df = create_literal_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return PrefixTrie(create_turns_df(spark, rows), conv_ids_df, **options)


def generate_branching_conversations():
    rng = Random(5)
    turn_pool = [
        ("user", "hello"),
        ("user", "é🌳"),
        ("assistant", "hello"),
        (None, None),
        ("", ""),
        ("us", "erhello"),
    ]
    sequences = [
        rng.choices(turn_pool, [6, 2, 1, 1, 1, 1], k=rng.randrange(7))
        for _ in range(240)
    ]
    long_sequence = [("user", f"turn {number}") for number in range(300)]
    sequences += [[turn_pool[0], turn_pool[2]]] * 120 + [
        long_sequence,
        long_sequence[:200],
        [*long_sequence[:250], turn_pool[1]],
    ]
    sequences += [
        [turn_pool[0], ("tool", text)]
        for text in [*EDGE_CASE_TEXTS, "x" * 300_000, "x" * 300_000]
    ]
    return dict(
        zip(
            [*rng.sample(range(-50, 10_000), len(sequences) - 1), 2**62],
            sequences,
            strict=True,
        )
    )


@pytest.mark.parametrize("block_rows", [1, 7, 2048])
def test_nodes_match_reference_for_any_block_size(spark, block_rows):
    conversations = generate_branching_conversations()
    trie = build_trie(spark, conversations, block_rows=block_rows)
    nodes = trie.nodes().toArrow()
    assert collect_rows(nodes, *NODE_COLUMNS) == sort_rows(
        compute_reference_nodes(conversations)
    )

    ordered_ids = [
        conv_id for _, conv_id in collect_rows(trie.order(), "position", "conv_id")
    ]
    intervals = (
        sorted(ordered_ids[start : start + size])
        for start, size in collect_rows(nodes, "first", "n_convs")
    )
    assert sorted(intervals) == sorted(
        group_conversations_by_prefix(conversations).values()
    )


@pytest.mark.parametrize("conversations", [{}, {4: [], 10: []}])
def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(
    spark, conversations
):
    assert collect_rows(
        build_trie(spark, conversations).nodes(), *NODE_COLUMNS
    ) == list(compute_reference_nodes(conversations))


def test_breaks_turn_ties_deterministically_keeps_duplicates_and_ignores_null_ids(
    spark,
):
    tied_turns = [
        (0, "user", "ab"),
        (0, "user", "cd"),
        (1, "assistant", "efg"),
        (1, "assistant", "efg"),
    ]
    rows = [
        *((1, *turn) for turn in tied_turns),
        *((2, *turn) for turn in reversed(tied_turns)),
        (None, 0, "user", "lost"),
    ]
    nodes_df = PrefixTrie(create_turns_df(spark, rows)).nodes()
    expected = [(0, 2, 10), (1, 2, 10), (2, 2, 8), (3, 2, 6), (4, 2, 3)]
    assert collect_rows(nodes_df, "depth", "n_convs", "saved_tokens") == expected


@given(st.lists(st.integers(-1, 3), min_size=1, max_size=40), st.integers(0, 3))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    size = len(values)
    starts, stops = np.triu_indices(size + 1, 1)
    assert table.minimum(starts, stops).tolist() == [
        min(values[a:b]) for a, b in zip(starts, stops, strict=True)
    ]
    below_threshold = [i for i, value in enumerate(values) if value < threshold]
    assert table.reach_right(positions, threshold).tolist() == [
        min([size, *(i for i in below_threshold if i >= pos)]) for pos in positions
    ]
    assert table.reach_left(positions, threshold).tolist() == [
        max([0, *(i + 1 for i in below_threshold if i < pos)]) for pos in positions
    ]

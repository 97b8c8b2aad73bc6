from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from cohortmill.llm import tree_contraction
from cohortmill.llm.prefix_trie import TurnColumns, build_trie, number_turns
from cohortmill.llm.queries import summarise_shared_prefixes
from cohortmill.llm.tree_contraction import subtree_totals
from tests.llm.made_up import ODD_TEXTS, words_of
from tests.support import (
    fail_first_task_attempt,
    largest_partition_share,
    collect_sorted_rows,
    spy_on_calls,
)

# All conversations in this module are synthetic test data.
TURNS = "conv_id bigint, turn bigint, role string, text string"


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return the ordered `(role, text)` turns for each conversation."""
    sortable_rows = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        node_saved_tokens = (
            (len(ids) - 1) * len(words_of(prefix[-1][1])) if prefix else 0
        )
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += node_saved_tokens
    rows = []
    for prefix, ids in ids_by_prefix.items():
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_ids_hash = sha256(
            ",".join(
                str(c) for c in ids if len(conversations[c]) == len(prefix)
            ).encode()
        ).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                leaf_counts[prefix],
                saved_tokens[prefix],
                terminal_ids_hash,
            )
        )
    return sorted(rows, key=lambda row: row[:2])


def test_subtree_totals_converge_in_few_steps_for_chains_caterpillars_stars_and_random_trees(
    table, rng, monkeypatch
):
    parent_fns = [
        lambda i: i - 1,
        lambda i: i - 2 + i % 2,
        lambda i: 0,
        lambda i: rng.randrange(max(i - 4, 0), i),
    ]
    parents = [
        root + parent_fn(i) if i else None
        for root, parent_fn in zip(range(0, 2000, 500), parent_fns)
        for i in range(500)
    ]
    weights = [rng.choice([None, -3, 1, 2**40]) for _ in parents]
    depths = []
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    totals = [[1, weight or 0] for weight in weights]
    for node in reversed(range(len(parents))):
        if parents[node] is not None:
            totals[parents[node]] = [
                a + b for a, b in zip(totals[parents[node]], totals[node])
            ]

    rows = [
        (node, parent, depths[node], 1, weights[node])
        for node, parent in enumerate(parents)
    ]
    nodes_df = table(
        [*rows, (5000, 4999, 7, 1, 2)],
        "node int, parent int, depth int, size int, held0 bigint",
    )
    stored_calls = spy_on_calls(monkeypatch, tree_contraction, "stored")
    actual = collect_sorted_rows(
        subtree_totals(nodes_df.coalesce(2), ["size", "held0"])
    )
    assert actual == [
        *((node, *total) for node, total in enumerate(totals)),
        (5000, 1, 2),
    ]
    assert len(stored_calls) <= 14


def test_subtree_totals_rejects_cycles(table):
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(
            table([(1, 1, 4, 1)], "node int, parent int, depth int, size int"), ["size"]
        )


def test_trie_matches_brute_force_for_edge_case_conversations(table, rng):
    messages = [
        ("user", "hi"),
        ("user", "hi there"),
        ("use", "rhi"),
        ("bot", "hi"),
        (None, None),
        ("", ""),
    ]
    rows = [
        (c, turn, *rng.choice(messages))
        for c in range(-5, 90)
        for turn in rng.sample(range(9), rng.randint(1, 6))
    ]
    rows += [
        (c, turn, "user", "the same thing")
        for c in range(1000, 90_000, 997)
        for turn in (0, 1)
    ]
    rows += [
        (c, turn, "user", text)
        for c in (200, 201)
        for turn, text in enumerate([*ODD_TEXTS, "w " * 200_000])
    ]
    rows += [
        (3, None, "bot", "b"),
        (3, None, "bot", "a"),
        (3, None, "abe", "z"),
        (None, 0, "user", "hi"),
        *rows[:20],
    ]
    rng.shuffle(rows)
    turns_df = table(
        [(*row, "x", "y") for row in rows], f"{TURNS}, depth string, node string"
    )
    result_df = summarise_shared_prefixes(
        fail_first_task_attempt(turns_df.coalesce(2)),
        table([(-9,), (-9,), (3,), (None,)], "conv_id bigint"),
    )
    assert collect_sorted_rows(result_df) == brute_force(
        group_turns_by_conversation(rows) | {-9: []}
    )


def test_number_turns_spreads_skewed_conversation_across_partitions(table):
    rows = [(1, i // 2000, "user", "again") for i in range(4000)] + [
        (c, 0, "user", "hi") for c in range(2, 500)
    ]
    numbered_df = number_turns(table(rows, TURNS), turns_per_task=100)
    assert collect_sorted_rows(numbered_df) == [
        (c, depth, *turn)
        for c, turns in group_turns_by_conversation(rows).items()
        for depth, turn in enumerate(turns, 1)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_trie_is_unchanged_when_conversations_are_split_across_tasks(table):
    rows = [
        (c, turn, "user", word)
        for c, words in enumerate(["ab", "ab", "ba", "a"])
        for turn, word in enumerate(words)
    ]
    turns_df = table(rows, "chat bigint, at bigint, who string, what string")
    trie = build_trie(turns_df, names=TurnColumns(*turns_df.columns), turns_per_task=1)
    columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    assert collect_sorted_rows(trie.nodes.select(*columns)) == [
        row[:-1] for row in brute_force(group_turns_by_conversation(rows))
    ]


def test_empty_input_returns_no_nodes(table):
    assert summarise_shared_prefixes(table([], TURNS)).collect() == []

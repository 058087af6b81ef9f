"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from aneroid.llm import prefix_trie
from aneroid.llm.prefix_trie import build_trie, number_turns
from aneroid.llm.queries import trie_report
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words
from tests.support import collect_rows, sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = "depth node count tie digest weight n_words _bucket".split()


def make_conversations_df(spark, rows):
    return table(spark, TURN_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def brute_force(rows, empty_conv_ids=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }
    ids_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_node[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_node if node]
    for node, ids in ids_by_node.items():
        subtree = [prefix for prefix in ids_by_node if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        yield (
            *(ids[0], len(node), ids_by_node[node[:-1]][0] if node else None, len(ids)),
            parents.count(node),
            sum(prefix not in parents for prefix in subtree),
            sum(
                (len(ids_by_node[prefix]) - 1) * len(split_words(prefix[-1][1]))
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_edge_case_rows():
    rng = random.Random(11)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "user", None]),
            rng.choice(["a b", "a b", "c"]),
        )
        for conv_id in [*range(-30, 90), 2**40, 2**62]
        for turn in range(rng.randrange(1, 7))
    ]
    rows += [(conv_id, 0, "user", "a common question") for conv_id in range(95, 200)]
    long_text = "word " * 100_000
    for conv_id in (300, 301):
        rows += [
            (conv_id, turn, "tool", long_text if turn == 9 else "x y")
            for turn in range(40)
        ]
        rows += [(conv_id, 50, "user", long_text + str(conv_id))]
    for conv_id in (400, 401, None):
        tied_turns = list(product([conv_id], (None, 3), "ba", EDGE_CASE_TEXTS))
        rows += rng.sample(tied_turns, len(tied_turns))
    rows += [
        (500, 0, "ab", "c"),
        (501, 0, "a", "bc"),
        (502, 0, "", ""),
        (503, 7, None, None),
    ]
    swapped_turns = [
        (600, 0, "u", "p"),
        (600, 1, "u", "q"),
        (601, 0, "u", "q"),
        (601, 1, "u", "p"),
    ]
    return rows + swapped_turns + rows[:5]


@pytest.mark.parametrize("bits", [2, 12])
def test_nodes_match_brute_force_across_chunk_sizes(spark, monkeypatch, bits):
    monkeypatch.setattr(prefix_trie, "_STRETCH_BITS", bits)
    monkeypatch.setattr(prefix_trie, "_PIECE_BITS", bits)
    conv_ids_df = table(spark, "conv_id long", [(-99,), (1000,), (5,), (None,)])
    trie = build_trie(
        number_turns(make_conversations_df(spark, generate_edge_case_rows())),
        conv_ids_df,
    )
    expected = sorted(brute_force(generate_edge_case_rows(), [-99, 1000]))
    assert sorted_rows(trie_report(trie)) == expected
    assert trie.end_lists.agg(F.max(F.size("conv_ids"))).first()[0] <= 2**bits


def test_with_turns_joins_nodes_to_source_turns(spark):
    rows = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi"), (2, 5, "user", "Hello")]
    turns = number_turns(make_conversations_df(spark, rows))
    assert sorted_rows(
        build_trie(turns).with_turns(turns), "depth", "text", "n_convs"
    ) == [
        (0, None, 2),
        (1, "Hello", 2),
        (2, "Hi", 1),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        collect_rows(
            trie_report(build_trie(number_turns(make_conversations_df(spark, []))))
        )
        == []
    )

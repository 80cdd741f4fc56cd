"""The trie of conversations against one made of Python dictionaries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from vitrine.llm.prefix_trie import Parentheses, gather_turns, prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members: dict = {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(number)

    def node(path: tuple) -> tuple:
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = sorted(c for c in members[path] if conversations[c] == path)
        return (
            min(members[path]),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(members[path]),
            sum(len(p) == len(path) + 1 for p in below),
            sum(p not in inner for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )

    return sorted(map(node, members), key=repr)


@pytest.mark.parametrize("shard_turns", [1, 9, 1 << 18])
def test_nodes_equal_those_of_a_plain_trie(spark, shard_turns):
    # Made-up turns over few texts; one conversation is very common, one very long, one has no turns.
    random = np.random.default_rng(2)
    talks = {i: tuple(("user", "añb"[: x + 1]) for x in random.integers(0, 3, random.integers(1, 6))) for i in range(60)}
    talks |= {i: (("user", "hello"), ("assistant", "")) for i in range(-40, 0)} | {1 << 40: (("user", "x"),) * 70, 70: ()}
    made = spark.createDataFrame([(c, list(t)) for c, t in talks.items()], "conv_id long, turns array<struct<role string, text string>>")
    got = prefix_trie(made.repartition(3), shard_turns).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == plain_nodes(talks)


def test_turns_are_gathered_in_order(spark):
    # Made-up chat turns.
    rows = [(1, 2, "b", "y"), (1, None, None, "x"), (1, 2, "b", None), (1, 2, "a", "z"), (None, 1, "a", "b"), (2, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert got == {1: [("", "x"), ("a", "z"), ("b", ""), ("b", "y")], 2: [("a", "b")]}
    assert prefix_trie(gather_turns(turns.limit(0))).count() == 0


def test_parentheses_close_after_their_subtree():
    random = np.random.default_rng(6)
    depths = [0]
    for _ in range(5000):
        depths.append(int(random.integers(max(1, depths[-1] - 300 * (random.random() < 0.01)), depths[-1] + 2)))
    tree = Parentheses(np.array(depths))
    after = np.arange(len(depths)) + (tree.closes() - tree.opens + 1) // 2
    for node in range(0, len(depths), 7):
        assert after[node] == next((i for i in range(node + 1, len(depths)) if depths[i] <= depths[node]), len(depths))

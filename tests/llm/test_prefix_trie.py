"""The trie of conversations equals one built in plain Python, whatever the size of components."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rentlens.llm.prefix_trie import locate, prefix_trie, subtree_sums, with_endings


def test_sums_of_random_trees():
    rng = random.Random(2)
    for size in (1, 2, 3, 10, 60):
        for shape in (1, 3, size):
            parents = [-1] + [rng.randrange(max(0, node - shape), node) for node in range(1, size)]
            values = [(rng.randrange(10), 1) for _ in parents]
            expected = [list(value) for value in values]
            for node in range(size - 1, 0, -1):
                for i in (0, 1):
                    expected[parents[node]][i] += expected[node][i]
            assert subtree_sums(parents, values) == [tuple(total) for total in expected]


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        children[node[:-1]] += len(node) > 0
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                     sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def trie_rows(spark, conversations, most):
    """Turns are made up; conversations without any are known by id only."""
    rows = [(conv, place, role, text, "own") for conv, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "No conversation", "")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(conv,) for conv in conversations] * 2, "conv_id long")
    located = locate(turns)
    trie = with_endings(prefix_trie(located, ids, most=most), located, ids)
    return sorted(tuple(row) for row in trie.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect())


@pytest.mark.parametrize("most", [1, 4, 1000])
def test_trie_equals_a_plain_one(spark, most):
    rng = random.Random(4)
    conversations = {conv * 700: [("user", rng.choice(["Hi", "Hé"]))] * (conv % 3) + [
        (rng.choice(["user", ""]), rng.choice("ab")) for _ in range(rng.randint(0, 6))] for conv in range(30)}
    conversations[99] = [("user", f"Turn {turn}") for turn in range(25)]
    assert trie_rows(spark, conversations, most) == plain_trie(conversations)


def test_nothing_but_ids_and_nothing_at_all(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(7,), (8,), (None,)], "conv_id long")
    located = locate(empty)
    row, = with_endings(prefix_trie(located, ids), located, ids).collect()
    assert (row.conv_id, row.n_convs, row.n_leaves, row.ends_sha256) == (7, 2, 1, sha256(b"7,8").hexdigest())
    assert prefix_trie(located, ids.where(F.lit(False))).count() == 0

"""The prefix trie against one built turn by turn.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from idsift.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, content string, at long, `a.b` string"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    found = []
    for start, members in nodes.items():
        below = [n for n in nodes if n[: len(start)] == start]
        parents = {n[:-1] for n in nodes if n}
        found.append((
            members[0], len(start), nodes[start[:-1]][0] if start else None, len(members),
            sum(len(n) == len(start) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest()))
    return sorted(found, key=str)


def test_trie_matches_one_built_turn_by_turn(spark):
    rng = random.Random(11)
    said = [("user", "hi"), ("assistant", "Grüße"), ("user", ""), ("", "hi")]
    conversations = {i: rng.choices(said, k=rng.randrange(9)) for i in range(60)}
    conversations |= {i: [said[0]] * 3 for i in range(100, 140)}  # copies
    conversations[200] = [("user", f"turn {k}") for k in range(37)]
    conversations[201] = conversations[200][:32]
    rows = []
    for conv_id, turns in conversations.items():
        numbers = [None, *range(5, 5 + len(turns))]
        rows += [(conv_id, n, role or None, text or None, "x", 1, "y") for n, (role, text) in zip(numbers, turns)]
    rows.append((None, 1, "user", "of no conversation", "x", 1, "y"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert sorted((tuple(r) for r in got), key=str) == trie_of(conversations)


def test_equal_turn_numbers_and_repeated_rows_are_ordered_by_content(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, d, 2) for d in range(4)]


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).count() == 0
    (root,) = prefix_trie(empty, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.n_leaves) == (7, 0, 1)

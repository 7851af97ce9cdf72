"""The prefix trie of conversations against one built from plain Python lists."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from salesline.llm.conversation_trie import by_medians, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def nodes_of(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for i in sorted(conversations):
        turns = tuple(conversations[i])
        ends[turns].append(i)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            for total, more in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                total[path[:-1]] += more
    digest = lambda path: sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    return sorted(
        (m[0], len(p), -1 if not p else members[p[:-1]][0], len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()
    )


@pytest.fixture(params=[True, False], ids=["one range", "many ranges"])
def ranges(spark, request):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, str(request.param).lower())
    yield
    spark.conf.unset(key)


def test_trie(spark, ranges):
    # Made-up turns: a few texts, so that many conversations begin alike.
    pick = random.Random(4)
    said = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "hi", "é漢😀", "x" * 5_000]))
    conversations = {i: [said() for _ in range(pick.randrange(6))] for i in range(-20, 300)}
    conversations |= {i: [("user", "hello"), ("assistant", "yes")] for i in range(1_000, 4_000)}
    conversations |= {5_000: [("user", "hello")] * 700, 5_001: [("user", "hello")] * 650 + [("user", "bye")]}
    rows = [(i, k, r, t, "clash") for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in [*conversations, 7, None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids).fillna(-1, "parent_conv_id").collect()
    # The root's missing parent is written as -1, which is also an id here, but never the root's.
    assert sorted(tuple(r) for r in found) == nodes_of(conversations)


def test_missing_values(spark):
    rows = [(1, None, None, "a", ""), (1, 2, "user", None, ""), (2, 5, "", "a", ""), (2, 6, "user", "", ""), (None, 1, "user", "lost", "")]
    table = spark.createDataFrame(rows, TURNS)
    found = prefix_trie(table, table).fillna(-1, "parent_conv_id").collect()
    assert sorted(tuple(r) for r in found) == nodes_of({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")]})
    assert prefix_trie(table.limit(0), table.limit(0)).collect() == []


def test_medians_give_every_place_once():
    assert list(by_medians(5)) == [2, 1, 4, 0, 3]
    assert all(sorted(by_medians(n)) == list(range(n)) for n in range(20))

"""The trie in shards equals one built by looking at every prefix of every conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from eventlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def trie_by_prefixes(conversations):
    """The rows for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_made_up_conversations(spark):
    r = random.Random(4)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", "")]
    for segment, shard in ((2, 40), (3, 15), (1000, 60), (1000, 10**6)):
        made = {i: [r.choice(turns[: r.randrange(1, 5)]) for _ in range(r.choice([0, 1, 2, 3, 7]))] for i in range(60)}
        made |= {i: made[7] for i in range(100, 140)} | {200: turns * 6, 201: turns * 6, 202: turns * 5}
        rows = [(c, i or None, role or None, text or None) for c, own in made.items() for i, (role, text) in enumerate(own)]
        r.shuffle(rows)
        table = spark.createDataFrame(rows, TURNS).withColumn("key", F.lit("own")).withColumn("depth", F.lit(None).cast("int"))
        ids = spark.createDataFrame([(c,) for c in made] * 2, "conv_id long")
        found = prefix_trie(table, ids, segment, shard)
        assert sorted(map(tuple, found.collect()), key=str) == trie_by_prefixes(made)


def test_odd_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    # Made-up turns: repeated rows are further turns, turns without an order come first.
    rows = [(1, 5, "user", "x"), (1, 5, "user", "x"), (1, None, None, "long " * 20_000), (2, 0, "", "long " * 20_000)]
    expected = trie_by_prefixes({1: [("", "long " * 20_000), ("user", "x"), ("user", "x")], 2: [("", "long " * 20_000)]})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS)).collect()), key=str) == expected

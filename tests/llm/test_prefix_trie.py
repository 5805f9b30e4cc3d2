"""Shared openings of conversations against a plain dictionary of prefixes. The chat turns are made up."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from casewatch.llm.prefix_trie import PrefixTrie, turn_lists, two_fattest


def plain(conversations):
    """Nodes of a trie with one node per distinct prefix, from {conv_id: [(role, text)]}."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    return sorted([(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()], key=str)


def result(trie):
    return sorted([tuple(r)[1:] for r in trie.nodes().collect()], key=str)


def test_two_fattest_number(spark):
    pairs = [(a, b) for b in range(1, 40) for a in range(b)]
    got = spark.createDataFrame(pairs, "a int, b int").select(two_fattest(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [max(range(a + 1, b + 1), key=lambda f: f & -f) for a, b in pairs]


def test_batches_equal_a_plain_trie(spark):
    rng = random.Random(5)
    conversations = {}
    for conv in range(160):
        opening = [("user", "hello")] * rng.choice([0, 1, 1, 1, 5, 9])
        conversations[conv] = opening + [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 12]))]
    rows = [(c, t, role or None, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string, hi int").repartition(5)
    lists = turn_lists(turns)
    none = spark.createDataFrame([(c,) for c, t in conversations.items() if not t], "conv_id long")
    lists = lists.unionByName(none, allowMissingColumns=True).withColumn("turns", F.coalesce("turns", F.array().cast(lists.schema["turns"].dataType)))
    trie, so_far = PrefixTrie.empty(spark), {}
    for batch in range(3):
        trie = trie.insert(lists.where(F.col("conv_id") % 3 == batch))
        so_far |= {c: t for c, t in conversations.items() if c % 3 == batch}
        assert result(trie) == plain(so_far)


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "y"), (1, None, "z", "x"), (1, 2, "a", "z"), (1, 2, "a", "z"), (None, 1, "a", "b"), (2, 0, "z", "x"), (2, 1, "a", "z")]
    trie = PrefixTrie.empty(spark).insert(turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert result(trie) == plain({1: [("z", "x"), ("a", "z"), ("a", "z"), ("b", "y")], 2: [("z", "x"), ("a", "z")]})


def test_no_conversations(spark):
    empty = turn_lists(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert result(PrefixTrie.empty(spark)) == result(PrefixTrie.empty(spark).insert(empty)) == []

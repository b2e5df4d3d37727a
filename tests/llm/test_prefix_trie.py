"""The prefix trie equals one built step by step in plain Python."""

import random

from crashcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, depth long, word string, size long, x string, k int"


def plain_trie(conversations):
    """Nodes and ends from a dictionary of prefixes."""
    members, ends = {}, set()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = set()
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below)
        spared = sum((len(members[p]) - 1) * (p[-1][1] or 0) for p in below if p)
        nodes.add((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(children), leaves, spared))
    for conv, turns in conversations.items():
        ends.add((min(members[tuple(turns)]), len(turns), conv))
    return nodes, ends


def check(spark, conversations):
    rows = [(conv, depth, *turn, "own", 0) for conv, turns in conversations.items() for depth, turn in enumerate(turns, 1)]
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, ["word"], "size")
    found = [tuple(r) for r in nodes.collect()], [tuple(r) for r in ends.collect()]
    wanted = plain_trie(conversations)
    assert tuple(map(set, found)) == wanted and tuple(map(len, found)) == tuple(map(len, wanted))


def test_trie_of_branching_conversations(spark):
    chosen = random.Random(1)
    size = {w: len(w) for w in ("a", "bb", "")} | {None: None}
    conversations = {}
    for conv in range(60):
        copied = conversations[chosen.choice(list(conversations))] if conversations else []
        own = [(w, size[w]) for w in chosen.choices(list(size), k=chosen.randrange(9))]
        conversations[conv * 3 % 61] = copied[:chosen.randrange(len(copied) + 1)] + own
    conversations |= {100: [], 101: conversations[3], 102: conversations[3]}
    check(spark, conversations)


def test_one_long_conversation_and_its_copy(spark):
    long = [(str(i % 3), 1) for i in range(150)]
    check(spark, {5: long, 6: long[:97], 7: long})


def test_conversations_without_turns(spark):
    check(spark, {4: [], 9: []})
    check(spark, {})

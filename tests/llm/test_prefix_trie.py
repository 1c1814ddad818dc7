"""The trie of conversation openings against a plain statement, with invented turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventflow.llm import prefix_trie


def nodes_of(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].add(opening)
    rows = []
    for opening in sorted(members, key=len, reverse=True):
        ids = sorted(members[opening])
        leaves[opening] = sum(leaves[c] for c in children[opening]) or 1
        saved[opening] = sum(saved[c] for c in children[opening]) + (len(ids) - 1) * (len(opening[-1][1].split()) if opening else 0)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((ids[0], len(opening), parent, len(ids), len(children[opening]), leaves[opening], saved[opening], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("portion_bytes", [1, 200, 4 << 20])
def test_openings(spark, portion_bytes):
    draw = random.Random(3)
    texts = ["yes", "no no", "", "tell me more", "x " * 500, *(f"number {i}" for i in range(300))]
    conversations = {i: tuple((draw.choice(["user", "assistant"]), draw.choice(texts[: draw.choice([2, 5, 300])])) for _ in range(draw.randrange(6))) for i in range(-5, 700)}
    # A third have the same turns, some go on from there, and one is long.
    conversations |= {i: conversations[3] for i in range(700, 1000)} | {i: (*conversations[3], ("user", str(i % 7))) for i in range(1000, 1040)}
    conversations[2000] = (("user", "again and again"),) * 700
    rows = [(c, t, role or None, text or None, "mine") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "mine")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, ids, portion_bytes=portion_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == nodes_of(conversations)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b")]
    found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == nodes_of({1: (("user", "a"), ("user", "b"), ("user", "b"))})
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_radix_tree_keeps_all_strings():
    draw = random.Random(1)
    for width in (2, 5, 17, 49, 256):
        root, strings = prefix_trie.Node(b""), set()
        for _ in range(2000):
            string = bytes(draw.randrange(width) for _ in range(draw.randrange(5)))
            prefix_trie.insert(root, string).ends.append(string)
            strings.add(string)
        found, waiting = set(), [(b"", root)]
        while waiting:
            start, node = waiting.pop()
            assert all(end == start + node.path for end in node.ends)
            found |= {*node.ends}
            waiting += [(start + node.path + bytes([byte]), child) for byte, child in node.items()]
        assert found == strings

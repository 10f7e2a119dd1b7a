"""The tree of conversations against one built from plain Python prefixes.  All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

pytest.importorskip("roastmart.llm.threads", reason="the corpus operators are not installed")

from roastmart.llm import threads
from roastmart.llm.radix import Node
from roastmart.llm.threads import conversation_tree, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_tree_equals_plain_prefixes(spark, monkeypatch):
    rng = random.Random(5)
    # Two texts a turn, so that most beginnings are shared; ids reach over several blocks.
    made = {i * 37 - 600: [("user" if t % 2 else "assistant", rng.choice(["", "ja", "😀 nein"])) for t in range(rng.randrange(1, 7))] for i in range(400)}
    made |= {90_000 + i: [("user", "one opening")] * 2 for i in range(600)}
    monkeypatch.setattr(threads, "TURNS", 40)
    rows = [(c, t, *turn) for c, turns in made.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = conversation_tree(turn_paths(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(map(tuple, found), key=repr) == expected(made)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 3, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "x")]
    extra = spark.createDataFrame([(*r, "n") for r in rows], SCHEMA + ", n_convs string")
    found = sorted(map(tuple, conversation_tree(turn_paths(extra)).collect()), key=repr)
    assert found == expected({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})


def test_conversations_without_turns(spark):
    paths = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<struct<id:string,chars:int>>")
    ends = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(r) for r in conversation_tree(paths).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert conversation_tree(paths.limit(0)).collect() == []


@pytest.mark.parametrize("letters", [b"ab", bytes(range(256))])
def test_radix_tree_holds_its_keys_in_order(letters):
    rng = random.Random(3)
    keys = {bytes(rng.choices(letters, k=rng.randrange(6))): i for i in range(3000)}
    root = Node()
    for key, value in keys.items():
        root.insert(key, value)
    found, stack = [], [(root, b"")]
    while stack:
        node, before = stack.pop()
        if node.value is not None:
            found.append((before + node.label, node.value))
        stack += [(child, before + node.label) for child in reversed(list(node.children))]
    assert found == sorted(keys.items())

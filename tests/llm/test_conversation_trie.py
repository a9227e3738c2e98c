"""The tree of conversation beginnings against a dictionary of all prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import conversation_trie
from shoplens.llm.double_array import DoubleArray


def made_up_turns() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        # A few texts, so that many beginnings are shared; one conversation is much longer.
        for turn in range(40 if conv == 12 else rng.randint(1, 10)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]) if turn > 3 else "user", f"é{rng.randint(0, 1)}" if turn else "hi", 0))
    rows += [(5 * 9999 + 3, 0, "user", "its family has no first conversation", 0), rows[0]]
    return rows + [(7, None, None, "before all", 0), (8, 1, "user", None, 0), (None, 1, "user", "of no conversation", 0)]


def brute_force(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in own:
        head = zlib.crc32(str(conv).encode()) % 9
        turns = tuple(t[2:] for t in sorted(own.get(conv - conv % 5, []))[:head] + sorted(own[conv])[head:])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return [
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, convs in list(members.items())
    ]


@pytest.mark.parametrize(("segment", "shard"), [(1024, 1 << 16), (3, 20), (1024, 30)])
def test_nodes_match_brute_force_however_they_are_cut(spark, monkeypatch, segment, shard):
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 8)
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string, depth int")
    found = [tuple(r) for r in conversation_trie.prefix_tree(turns, segment, shard).collect()]
    assert sorted(found, key=repr) == sorted(brute_force(made_up_turns()), key=repr)


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_tree(none).count() == 0


def test_double_array_holds_its_sequences_and_no_others():
    rng = random.Random(4)
    sequences = [[rng.randint(1, 50) for _ in range(rng.randint(0, 6))] for _ in range(500)] + [[], [7]]
    trie, cells = DoubleArray(sequences), {}
    for sequence in sequences:
        at = np.zeros(1, np.int64)
        for depth, number in enumerate(sequence, 1):
            at = trie.walk(at, np.array([number]))
            assert cells.setdefault(int(at[0]), sequence[:depth]) == sequence[:depth]
    assert len(cells) == len({tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)})
    with pytest.raises((KeyError, IndexError)):
        trie.walk(np.zeros(1, np.int64), np.array([51]))

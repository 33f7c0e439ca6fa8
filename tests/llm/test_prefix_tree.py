"""The prefix tree against plain Python over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fxlake.llm import prefix_tree as module
from fxlake.llm.prefix_tree import ends_digests, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, shard int"


def _by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        parent = members[path[:-1]][0] if path else None
        nodes[ids[0], len(path)] = (parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return nodes


@pytest.mark.parametrize("shard_turns", [7, 20_000])
def test_tree_matches_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    rng = random.Random(2)
    # Made-up turns; few different ones, so that conversations share their starts.
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["", "é", "hello"])) for _ in range(rng.choice([0, 1, 2, 4, 6]))] for i in range(-5, 90)}
    conversations |= {i: [("user", "hello")] * 3 for i in range(200, 260)}
    rows = [
        (i, turn or None, role or None, text or None, "clash", 1)
        for i, own in conversations.items()
        for turn, (role, text) in enumerate(own)
    ]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    nodes, ends = prefix_tree(spark.createDataFrame([*rows, (None, 1, "user", "x", "", 0)], SCHEMA), ids)
    digests = {bytes(r.node): r.digest for r in ends_digests(ends).collect()}
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digests.get(bytes(r.node)))
        for r in nodes.collect()
    }
    assert got == _by_hand(conversations)


def test_no_conversations(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends_digests(ends).collect() == []


def test_turns_with_equal_numbers_and_repeated_rows(spark):
    rows = [(1, 3, "user", "b", "", 0), (1, 3, "user", "a", "", 0), (2, 3, "user", "a", "", 0), (2, 3, "user", "b", "", 0), (3, 3, "user", "a", "", 0), (3, 3, "user", "a", "", 0)]
    nodes, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.depth, r.n_convs) for r in nodes.collect())
    assert got[0] == (0, 3) and got[-2:] == [(2, 1), (2, 2)]

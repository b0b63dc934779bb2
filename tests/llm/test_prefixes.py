"""The prefix tree against a plain one built from dictionaries.  All turns are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm.prefixes import SlotTable, distinct_keys, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def said(conv, *texts, role="user"):
    return [(conv, i, role, t, "clashing column") for i, t in enumerate(texts)]


def plain_tree(rows, extra=()):
    """{(smallest conversation, depth): (parent's, conversations, children, leaves, saved)}."""
    turns = {c: [] for c in extra}
    for conv, turn, role, text, _ in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = {}

    def visit(node):
        below = [visit(n) for n in members if n and n[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves, saved = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = (parent, len(members[node]), len(below), leaves, saved)
        return leaves, saved

    if paths:
        visit(())
    return found, {c: len(p) for c, p in paths.items()}


def tree(nodes):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in nodes.collect()}


ROWS = [
    *said(5, "hello", "hi", "bye"),
    *said(3, "hello", "hi", "what now"),
    *said(9, "hello", "hi"),
    *said(4, "hello", "hi", "bye"),  # a copy of 5
    *said(7, "ab", "c"),
    *said(8, "a", "bc"),
    *said(6, "hello", role="system"),
    (2, None, None, None, ""),  # a null turn comes first, null texts are empty
    (2, 1, "user", "hello", ""),
    (1, 1, "user", "again", ""),
    (1, 1, "user", "again", ""),  # the same row twice: said twice
    (None, 1, "user", "nobody", ""),
    *said(10, *["x" * 3000] * 40),
]


@pytest.mark.parametrize("block_rows", [200_000, 1])
def test_tree_equals_a_plain_one(spark, block_rows):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # so that conversations span blocks
    try:
        ids = spark.createDataFrame([(r[0],) for r in ROWS] + [(11,)], "conv_id long")
        nodes, ends = prefix_tree(spark.createDataFrame(ROWS, TURNS), conversations=ids, block_rows=block_rows)
        expected, lengths = plain_tree([r for r in ROWS if r[0] is not None], extra=[11])
        assert tree(nodes) == expected
        digests = {(r.p1, r.p2): r.depth for r in nodes.collect()}
        assert {r.conv_id: digests[r.p1, r.p2] for r in ends.collect()} == lengths
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_no_conversation_gives_no_node(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0


def test_slots_are_distinct_and_unknown_keys_have_none():
    random = np.random.default_rng(1)
    keys = distinct_keys(random.integers(0, 2**63, (5000, 2), dtype=np.uint64))
    keys = distinct_keys(np.concatenate([keys, np.stack([keys[:, 0], keys[::-1, 1]], axis=1)]))  # halves in common
    table = SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert (table.keys[table.find(keys)] == keys).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert len(SlotTable(keys[:0]).find(keys)) == len(keys)

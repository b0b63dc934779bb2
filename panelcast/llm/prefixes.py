"""Prefix tree over conversations: which openings many conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node.  A node is known by the digest of
its turns, so the tree never has to hold texts.  Figures of a node's subtree are
sums over the conversations below it, which are worked out in two steps:

* Tasks take whole conversations, block by block.  The distinct digests of a block
  get the slots of a minimal perfect hash table.  Values are scattered into flat
  arrays by slot and then added to the parents' slots, deepest nodes first.
* The blocks' sums are added up by digest.

A very common opening thus leaves each block as one row, and a conversation longer
than a block hands its sums on to the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import materialize, salted_join

NODE = ["p1", "p2"]
PARENT = ["q1", "q2"]


class SlotTable:
    """A minimal perfect hash over distinct pairs of 64-bit numbers.

    Each level has two places for every key that is left.  Keys alone in their place
    take the next free slot; the others go on to the next level.  Slots keep their
    key, so a lookup tells a key that isn't in the table from one that is.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        taken = 0
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            mine = slots[places]
            self.keys[mine[mine >= 0]] = keys[mine >= 0]
            taken += int(alone.sum())
            keys = keys[mine < 0]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ keys[:, 1] ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that aren't in the table."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            slot = slots[self._places(keys[left], level, len(slots))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        hit = np.flatnonzero(found >= 0)
        found[hit[(self.keys[found[hit]] != keys[hit]).any(axis=1)]] = -1
        return found


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = keys[np.lexsort(keys.T)]
    return keys[np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]] if len(keys) else keys


def subtree_sums(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """(nodes, left over): per distinct node of a block, the sums of ``x`` and ``y`` and the smallest
    ``conv`` in its subtree; left over is what belongs to parents outside the block."""
    table = SlotTable(distinct_keys(rows["key"]))
    slot = table.find(rows["key"])
    size = len(table.keys)
    x = np.bincount(slot, rows["x"], size).astype(np.int64)
    y = np.zeros(size, np.int64)
    np.add.at(y, slot, rows["y"])
    conv = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(conv, slot, rows["conv"])
    depth, parent, above = np.zeros(size, np.int64), np.full(size, -1), np.zeros_like(table.keys)
    real = rows["depth"] >= 0  # sums handed on from an earlier block know their node only
    depth[slot[real]] = rows["depth"][real]
    above[slot[real]] = rows["parent"][real]
    parent = np.where(depth > 0, table.find(above), -1)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(x, parent[level], x[level])
        np.add.at(y, parent[level], y[level])
        np.minimum.at(conv, parent[level], conv[level])
    nodes = {"key": table.keys, "parent": above, "depth": depth, "conv": conv, "x": x, "y": y}
    cut = (depth > 0) & (parent < 0)
    over = {"key": above[cut], "parent": above[cut], "depth": np.full(int(cut.sum()), -1), "conv": conv[cut], "x": x[cut], "y": y[cut]}
    return nodes, over


def add_up(rows: DataFrame, block_rows: int) -> DataFrame:
    """(p1, p2, q1, q2, depth, conv, x, y): sums over each node's subtree.

    ``rows`` has the nodes on each conversation's path with the values to add there.
    A task holds ``block_rows`` rows at once, give or take a batch.
    """
    names = [*NODE, *PARENT, "depth", "conv", "x", "y"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        over, held = None, []

        def flushed() -> pa.RecordBatch:
            nonlocal over
            table = {c: np.concatenate([b[c].to_numpy() for b in held]) for c in names}
            block = {c: table[c] for c in ("depth", "conv", "x", "y")}
            block["key"] = np.stack([table[c].view(np.uint64) for c in NODE], axis=1)
            block["parent"] = np.stack([table[c].view(np.uint64) for c in PARENT], axis=1)
            if over is not None:
                block = {c: np.concatenate([v, over[c]]) for c, v in block.items()}
            nodes, over = subtree_sums(block)
            held.clear()
            keys = [nodes[k][:, i].view(np.int64) for k in ("key", "parent") for i in (0, 1)]
            return pa.record_batch([pa.array(v) for v in (*keys, *(nodes[c] for c in names[4:]))], names=names)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block_rows:
                yield flushed()
        if held:
            yield flushed()

    sorted_rows = rows.select(*names).repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
    blocks = sorted_rows.mapInArrow(scan, ", ".join(f"{c} long" for c in names))
    facts = [F.max(c).alias(c) for c in [*PARENT, "depth"]]
    return blocks.groupBy(*NODE).agg(*facts, F.min("conv").alias("conv"), F.sum("x").alias("x"), F.sum("y").alias("y"))


def conversation_paths(
    turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, conversations: DataFrame | None
) -> DataFrame:
    """(conv, depth, p1, p2, q1, q2, n, ends): the node of every conversation at every depth, from the root on.

    The digest of a prefix is the exclusive or of its turns' hashes, each mixed with
    its place, so it is a running value over the conversation and needs no list.
    """
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    conv = F.col(conv_col).cast("long").alias("conv")
    said = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).cast("long").alias("n")]
    rows = turns.select(conv, F.lit(1).alias("root"), F.col(turn_col).alias("turn"), *said)
    roots = (turns if conversations is None else conversations).select(conv).distinct()
    rows = rows.unionByName(roots.withColumn("root", F.lit(0)), allowMissingColumns=True).where("conv is not null")
    order = Window.partitionBy("conv").orderBy("root", F.asc_nulls_first("turn"), "a", "b")
    rows = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    own = {"s1": F.xxhash64("depth", "a", "b"), "s2": F.xxhash64("b", "a", "depth")}
    rows = rows.withColumns({k: F.when(F.col("root") == 1, v).otherwise(0) for k, v in own.items()})
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"p1": F.bit_xor("s1").over(so_far), "p2": F.bit_xor("s2").over(so_far), "next": F.lead("depth").over(order)})
    parents = [F.col(p).bitwiseXOR(F.col(s)).alias(q) for p, s, q in (("p1", "s1", "q1"), ("p2", "s2", "q2"))]
    return rows.select("conv", "depth", *NODE, *parents, F.coalesce("n", F.lit(0)).alias("n"), F.col("next").isNull().alias("ends"))


def prefix_tree(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    conversations: DataFrame | None = None,
    block_rows: int = 200_000,
) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the tree of all conversations' openings.

    ``nodes``: one row for each distinct sequence of first turns, from the root
    without a turn on.  (p1, p2) is its digest, ``conv_id`` the smallest conversation
    that starts with it, ``depth`` its number of turns, ``parent_conv_id`` the parent's
    ``conv_id``, ``n_convs`` the conversations that start with it, ``n_children`` its
    children, ``n_leaves`` the nodes without children in its subtree, and
    ``saved_chars`` the characters that needn't be stored or computed again when each
    node of the subtree is kept once.  ``ends``: (p1, p2, conv_id), the node at which each
    conversation ends.

    Turns are ordered by ``turn_col``, null first, then by content, so repeated rows
    are repeated turns.  Null roles and texts are empty ones.  ``conversations`` adds
    conversations without turns.  Ids are whole numbers; rows without one take no
    part.  Other columns are ignored.  Without any conversation there is no node.
    """
    paths = materialize(conversation_paths(turns, conv_col, turn_col, role_col, text_col, conversations))
    counted = add_up(paths.withColumns({"x": F.col("ends").cast("long"), "y": F.lit(0).cast("long")}), block_rows)
    children = counted.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.select(*[F.col(q).alias(p) for q, p in zip(PARENT, NODE, strict=True)], "n_children")
    nodes = counted.select(*NODE, *PARENT, "depth", "conv", F.col("x").alias("n_convs")).join(children, NODE, "left").na.fill(0, ["n_children"])
    # A node's last turn has the length that it has in the conversation the node is named after.
    nodes = materialize(nodes.join(paths.select("conv", "depth", "n"), ["conv", "depth"]))

    zero = F.lit(0).cast("long")
    values = nodes.withColumns({"x": (F.col("n_children") == 0).cast("long"), "y": (F.col("n_convs") - 1) * F.col("n")})
    on_path = [*NODE, *PARENT, "depth", "conv", "x", "y"]
    below = add_up(values.select(*on_path).unionByName(paths.withColumns({"x": zero, "y": zero}).select(*on_path)), block_rows)
    below = below.select(*NODE, F.col("x").alias("n_leaves"), F.col("y").alias("saved_chars"))

    parents = nodes.where("n_children > 0").select(*[F.col(p).alias(q) for p, q in zip(NODE, PARENT, strict=True)], F.col("conv").alias("above"))
    named = salted_join(nodes, parents, PARENT, "conv").join(below, NODE)
    result = named.select(
        *NODE,
        F.col("conv").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars",
    )
    return result, paths.where("ends").select(*NODE, F.col("conv").alias("conv_id"))

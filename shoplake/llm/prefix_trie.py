"""The prefix trie of many conversations: which first turns they share, and what storing shared turns once would save.

A conversation is known by its path, the digests and sizes of its turns in order, so paths sort as the turns do. Equal
conversations are counted first. Their paths are then dealt into ranges, and each range builds its own ternary search
tree over the turns, numbered by a dictionary of the range. Only prefixes of a range's first and last path can go on in
another range. These boundary nodes are merged afterwards; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import written

#: Bytes of a turn in a path: its MD5 digest and the size of its text.
DIGEST, SIZE = 16, 4
TURN = DIGEST + SIZE


def with_path(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sequence) of conversations (conv_id, turns: array of role and text); equal turns have equal values."""
    def code(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        # With the role's length in front, another split of the same characters is another turn.
        return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 2 * SIZE, "0"))

    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    paths = conversations.select("conv_id", F.unhex(F.array_join(F.transform(turns, code), "")).alias("path"))
    return paths.withColumn("sequence", F.unhex(F.md5("path")))


class SearchTree:
    """A trie whose siblings are kept in binary search trees. Node 0 is the root; a node is always behind its parent."""

    def __init__(self):
        self.turn, self.parent, self.depth, self.low, self.high, self.down = [-1], [-1], [0], [-1], [-1], [-1]
        self.members, self.first = [0], [None]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.low, -1),
                              (self.high, -1), (self.down, -1), (self.members, 0), (self.first, None)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], members: int, first: int | None) -> list[int]:
        """Add a path that ``members`` conversations have, ``first`` the smallest of them. Returns its nodes."""
        nodes = [0]
        for turn in turns:
            at, links, place = self.down[nodes[-1]], self.down, nodes[-1]
            while at >= 0 and self.turn[at] != turn:
                links, place = (self.low if turn < self.turn[at] else self.high), at
                at = links[at]
            if at < 0:
                at = links[place] = self._new(turn, nodes[-1])
            nodes.append(at)
        for at in nodes:
            self.members[at] += members
            if first is not None and (self.first[at] is None or first < self.first[at]):
                self.first[at] = first
        return nodes


def by_medians(n: int) -> Iterator[int]:
    """0 to n - 1: the middle first, then the middle of each half, and so on. Sorted values inserted like this give balanced trees."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


NODE = "range int, node binary, parent binary, size long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, sequence binary"


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range. Those of its first and last path have a key, and totals without other such nodes."""
    rows = [r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("path", "sequence", "n", "first")))]
    if not rows:
        return
    flat = np.frombuffer(b"".join([r[0] for r in rows]), f"S{TURN}")
    dictionary, numbers = np.unique(flat, return_inverse=True)
    sizes = np.frombuffer(dictionary.tobytes(), np.uint8).reshape(-1, TURN)[:, DIGEST:].copy().view(">u4").ravel().tolist()
    numbers, ends = numbers.tolist(), np.cumsum([len(r[0]) // TURN for r in rows]).tolist()
    tree, sequences, keys = SearchTree(), {}, {0: hashlib.md5(b"").digest()}
    for k in by_medians(len(rows)):
        path, sequence, n, first = rows[k]
        nodes = tree.insert(numbers[ends[k] - len(path) // TURN:ends[k]], n, first)
        sequences[nodes[-1]] = sequence
        if k in (0, len(rows) - 1):
            digest = hashlib.md5()
            for depth, at in enumerate(nodes[1:]):
                digest.update(path[depth * TURN:(depth + 1) * TURN])
                keys[at] = digest.digest()
    count = len(tree.turn)
    size = [sizes[t] if t >= 0 else 0 for t in tree.turn]
    children, leaves, saved = ([0] * count for _ in range(3))
    for at in range(count - 1, 0, -1):
        if at not in keys:
            up = tree.parent[at]
            leaves[at] += not children[at]
            saved[at] += (tree.members[at] - 1) * size[at]
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
    own_range = TaskContext.get().partitionId()
    for start in range(0, count, 10_000):
        at = range(start, min(count, start + 10_000))
        yield pa.record_batch({
            "range": pa.array([own_range] * len(at), pa.int32()), "node": pa.array([keys.get(i) for i in at], pa.binary()),
            "parent": pa.array([keys.get(tree.parent[i]) for i in at], pa.binary()), "size": pa.array([size[i] for i in at], pa.int64()),
            "conv_id": pa.array([tree.first[i] for i in at], pa.int64()), "depth": pa.array([tree.depth[i] for i in at], pa.int64()),
            "parent_conv_id": pa.array([tree.first[tree.parent[i]] if i else None for i in at], pa.int64()),
            "n_convs": pa.array([tree.members[i] for i in at], pa.int64()), "n_children": pa.array([children[i] for i in at], pa.int64()),
            "n_leaves": pa.array([leaves[i] for i in at], pa.int64()), "saved_bytes": pa.array([saved[i] for i in at], pa.int64()),
            "sequence": pa.array([sequences.get(i) for i in at], pa.binary())})


def subtree_sums(nodes: DataFrame, *values: str) -> DataFrame:
    """``nodes`` (node, up: the parent or null, and ``values``) with each value summed over the node's subtree.

    In each round a node adds what the nodes whose pointer leads to it have summed, then pointers double their reach.
    """
    while True:
        below = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        further = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(below, "node", "left").join(further, "up", "left").select(
            "node", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values]).checkpoint()
        if nodes.where("up is not null").isEmpty():
            return nodes.drop("up")


def _merge(parts: DataFrame) -> DataFrame:
    """Boundary nodes of all ranges, one row for each node, with totals over its whole subtree."""
    merged = parts.groupBy("node").agg(
        F.min("parent").alias("up"), F.max("size").alias("size"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")], F.max("sequence").alias("sequence"))
    inner = merged.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("more"))
    merged = merged.join(inner, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more").checkpoint()
    own = merged.select("node", "up", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                        (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"))
    above = merged.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return merged.drop("n_leaves", "saved_bytes").join(subtree_sums(own, "n_leaves", "saved_bytes"), "node").join(above, "up", "left")


def prefix_trie(paths: DataFrame, ranges: int | None = None) -> DataFrame:
    """The nodes of the trie of conversations, given as ``with_path`` returns them.

    A node is a sequence of first turns that at least one conversation has; the root, of depth 0, is that of all. Returns
    conv_id (the smallest that starts with the node's turns; with depth it names the node), depth, parent_conv_id (the
    parent's conv_id; null for the root), n_convs, n_children, n_leaves (nodes of the subtree without children),
    saved_bytes (text that the subtree's nodes share, each counted once less than it is used) and sequence (the value
    that conversations have which end at the node; null if none does).

    Null roles and texts count as empty, null turns as a conversation without turns, which belongs to the root alone.
    Rows that repeat a conv_id are conversations of their own. A null conv_id counts, but never names a node that has
    another. Without conversations there are no nodes. Other columns are left out.
    """
    spark = paths.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    different = paths.groupBy("path", "sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    stored = written(spark, different.repartitionByRange(ranges, "path").sortWithinPartitions("path").mapInArrow(_range_nodes, NODE), "prefixes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    parts = stored.where("node is not null")
    merged = _merge(parts).checkpoint()
    # Nodes right below a boundary node take its conv_id from the merged one; each range looks up its own few.
    named = parts.select("range", "node").join(merged.select("node", F.col("conv_id").alias("merged_conv_id")), "node").withColumnRenamed("node", "parent")
    inside = stored.where("node is null")
    below = inside.where("parent is not null").drop("parent_conv_id").join(named, ["range", "parent"]).withColumnRenamed("merged_conv_id", "parent_conv_id")
    return inside.where("parent is null").select(columns).union(below.select(columns)).union(merged.select(columns))

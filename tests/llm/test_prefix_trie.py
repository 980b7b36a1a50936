"""The prefix trie of conversations against one built by brute force from all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shoplake.llm.digests import sha256_of_ids
from shoplake.llm.prefix_trie import SearchTree, by_medians, with_path
from shoplake.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, sequence int"


def made_up():
    """Chat turns invented for the test: shared starts, copies, nulls, turnless and very long conversations."""
    draw = random.Random(4)
    turns = [("user", "hi"), ("user", "größe"), ("assistant", "hi"), (None, "x"), ("user", None), ("", ""), ("userh", "i")]
    rows = [(i, [draw.choice(turns) for _ in range(draw.randrange(6))]) for i in range(-3, 150)]
    long = [turns[0]] * 700
    rows += [(i, rows[5][1]) for i in range(1000, 1060)] + [(2000, long), (2001, long[:650] + turns[1:2]), (2002, long[:-1]), (2003, None), (2003, [])]
    return [(*r, "odd", 1) for r in rows]


def brute_force(rows):
    paths = [(c, [(r or "", t or "") for r, t in turns or []]) for c, turns, *_ in rows]
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in paths:
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved, found = defaultdict(list), {}, {}, []
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        ids = ",".join(map(str, sorted(ends[p]))) if p in ends else ""
        found.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
                      hashlib.sha256(ids.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_all_prefixes(spark, ranges):
    rows, before = made_up(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = [tuple(r) for r in conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = lambda r: r[:2]
    assert sorted(found, key=order) == sorted(brute_force(rows), key=order)


def test_without_conversations_or_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_prefixes(none).count() == 0
    unnamed = spark.createDataFrame([(None, [("user", "hi")], "odd", 1), (7, [], "odd", 1)], SCHEMA)
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in conversation_prefixes(unnamed).collect()) == [(0, 7, 2), (1, None, 1)]


def test_a_role_is_not_part_of_the_text(spark):
    one, two = with_path(spark.createDataFrame([(1, [("user", "hi")], "", 1), (2, [("userh", "i")], "", 1)], SCHEMA)).collect()
    assert one.sequence != two.sequence


def test_medians_keep_the_tree_low():
    assert sorted(by_medians(1000)) == list(range(1000))
    tree, height = SearchTree(), {1: 1}
    for turn in by_medians(1000):
        tree.insert([turn], 1, turn)
    for at in range(1, len(tree.turn)):
        for below in (tree.low[at], tree.high[at]):
            height[below] = height[at] + 1
    assert max(height.values()) <= 12


def test_ids_are_hashed_in_order_over_blocks(spark):
    ids = [*range(-1500, 2500, 7), 12_345_678_901]
    rows = spark.createDataFrame([(b"a", i) for i in reversed(ids)] + [(b"b", 5), (b"c", None)], "key binary, id long")
    expected = {b"a": ids, b"b": [5]}
    assert {bytes(r.key): r.sha256 for r in sha256_of_ids(rows).collect()} == {
        k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in expected.items()}

"""Balanced shards: exact sizes, gapless places, and linked rows together wherever they fit."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.llm.sharding import balance_shards, running_sum

SCHEMA = "doc_id long, text string, shard string, n int, link string, cell int"


def deal(spark, texts, shards):
    docs = spark.createDataFrame([(i % 50, t, "own", 1, "odd", 2) for i, t in enumerate(texts)], SCHEMA)
    found = balance_shards(docs, F.col("text"), shards)
    assert found.columns == ["doc_id", "text", "n", "link", "cell", "shard", "slot"]
    rows = found.collect()
    assert Counter(r.text for r in rows) == Counter(texts)
    slots, places = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.text][r.shard] += 1
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return places


def test_small_links_stay_together(spark):
    texts = [f"pair {i // 2}" for i in range(200)] + [f"five {i // 5}" for i in range(100)] + [f"alone {i}" for i in range(305)]
    places = deal(spark, texts, 7)
    assert sum(len(p) > 1 for p in places.values()) == 0


def test_a_link_larger_than_a_shard_fills_few(spark):
    texts = ["common"] * 400 + [f"pair {i // 2}" for i in range(300)] + [f"alone {i}" for i in range(500)]
    places = deal(spark, texts, 10)
    assert len(places["common"]) <= 5
    assert sum(len(p) > 1 for t, p in places.items() if t != "common") <= 3


@pytest.mark.parametrize("texts", [[], ["x"], ["x"] * 9, [None] * 9 + [""] * 9, [f"pair {i // 2}" for i in range(90)]])
def test_odd_tables(spark, texts):
    deal(spark, texts, 4)


def test_running_sum(spark):
    rows = [(i % 3, i % 5, i, i * i) for i in range(60)]
    found = running_sum(spark.createDataFrame(rows, "by int, cell int, at int, n long"), "by", "cell", "at", "n", "before").collect()
    for r in found:
        assert r.before == sum(n for by, cell, at, n in rows if by == r.by and (cell, at) < (r.cell, r.at))

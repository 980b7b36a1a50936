"""Reports over orders and the app log against brute force on made-up rows, with busy users and large orders cut into parts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

from pyspark.sql import functions as F

from shoplake.operators.attribution import last_view_before
from shoplake.operators.baskets import common_orders
from shoplake.operators.keywords import clean_keyword, matching_products
from shoplake.plans import changes, insights
from shoplake.sources import topics
from tests.conftest import as_bag


def test_last_view_before_an_order(spark):
    draw = random.Random(2)
    views = [(draw.choice([1, 1, 1, 2, None]), draw.choice([draw.randrange(400), None]), k, draw.choice(["a", "b", None])) for k in range(300)]
    orders = [(draw.choice([1, 2, 3, None]), draw.choice([draw.randrange(400), None]), f"order {k}") for k in range(120)]
    found = last_view_before(spark.createDataFrame(orders, "user_id long, ts long, name string"),
                             spark.createDataFrame(views, "user_id long, ts long, log_offset long, channel string"), bucket_ms=10)
    expected = []
    for user, ts, name in orders:
        before = [(t, k, c) for u, t, k, c in views if None not in (user, ts, t) and u == user and t <= ts]
        expected.append((name, max(before, key=lambda v: v[:2]) if before else None))
    assert as_bag(found.select("name", "view").collect()) == as_bag(expected)


def test_products_of_large_orders_meet_across_parts(spark):
    draw = random.Random(3)
    lines = [(1, k) for k in range(40)] + [(draw.randrange(2, 30), draw.randrange(15)) for _ in range(200)] + [(None, 1), (5, None)]
    baskets, expected = defaultdict(set), Counter()
    for order, sku in lines:
        if None not in (order, sku):
            baskets[order].add(sku)
    for skus in baskets.values():
        expected.update((a, b) for a in skus for b in skus if a != b)
    found = common_orders(spark.createDataFrame(lines, "order_id long, sku_id long"), part=7).collect()
    assert {(r.sku_id, r.other_sku_id): r.orders for r in found} == expected and len(found) == len(expected)


def test_keywords_find_products_by_all_their_tokens(spark):
    products = spark.createDataFrame([(1, "Red phone 手机"), (2, "red RED case"), (3, "手 机"), (4, "...")], "id long, sku_name string")
    keywords = spark.createDataFrame([("red",), ("手机",), ("phone red red",), ("red unknown",), ("",), ("!",)], "keyword string")
    assert {r.keyword: r.products for r in matching_products(keywords, products).collect()} == {"red": 2, "手机": 2, "phone red red": 1}
    texts = spark.createDataFrame([("　 Red  \tPHONE\n",), ("ＲＥＤ",)], "text string")
    assert [r[0] for r in texts.select(clean_keyword(F.col("text"))).collect()] == ["red phone", "ｒｅｄ"]


def test_messages_of_a_row_stay_in_order(spark, sf001):
    found = changes.publish_changes(spark, sf001, partitions=3)
    rows, facts = found.collect(), changes.cdc_routes(spark, sf001).where("kind = 'fact'")
    assert as_bag((r.change_seq, r.topic, r.msg_key) for r in rows) == as_bag(facts.select("change_seq", "target", F.col("id").cast("string")).collect())
    places = defaultdict(set)
    for r in rows:
        places[r.topic, r.msg_key].add(r.partition)
    assert all(len(p) == 1 for (_, key), p in places.items() if key is not None)
    assert {r.partition for r in rows} == {0, 1, 2}
    # Files of a topic's partition follow each other by name, and so do the changes in them.
    stored = found.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "topic", "partition", "change_seq").collect()
    streams = defaultdict(list)
    for r in sorted(stored, key=lambda r: (r.file.rsplit("/", 1)[1], r.at)):
        streams[r.topic, r.partition].append(r.change_seq)
    assert all(s == sorted(s) for s in streams.values())


def test_served_statistics(spark, sf001):
    shouted = insights.item_stats_served(spark, sf001, item_name="RED")
    assert as_bag(shouted.collect()) == as_bag(insights.item_stats_served(spark, sf001).collect())
    assert insights.item_stats_served(spark, sf001, date="2020-01-01").count() == 0
    assert insights.item_stats_served(spark, sf001, item_name="no such thing").count() == 0


def test_topic_reader_options():
    asked = {}

    class Reader:
        def format(self, name):
            asked["format"] = name
            return self

        def option(self, key, value):
            asked[key] = value
            return self

        def load(self):
            return asked

    session = SimpleNamespace(readStream=Reader())
    assert topics.read_topic(session, "broker:9092", "app_log") == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "app_log"}
    assert topics.read_topic(session, "broker:9092", "app_log", "earliest")["startingOffsets"] == "earliest"

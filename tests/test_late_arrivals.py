"""Rows that arrive late, out of order, or from several topic partitions are each written once. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators import cdc, logsplit, orders, search
from shoplake.sources.app_log import parse_messages
from shoplake.sources.db_changes import normalize_changes, route_changes
from shoplake.sources.tables import SCHEMAS, read_table
from shoplake.sources.topics import as_app_log

DAY = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
TO_END = {"availableNow": True}


def message(mid: str) -> str:
    return json.dumps({"common": {"mid": mid}, "page": {"page_id": "home", "during_time": -7}, "ts": 1772400000000})


def change(seq: int, table: str, op: str, data: dict) -> tuple:
    return seq, seq, "shop", table, op, 1772400000 + seq, json.dumps(data), None


def land(spark, name: str, folder, part: int, rows: list[tuple]) -> None:
    pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), folder / f"{name}-{part}.parquet")


def test_equal_offsets_of_different_partitions_are_different_messages(spark):
    kafka = "value binary, partition int, offset long, timestamp timestamp"
    records = spark.createDataFrame([(message(f"m{p}").encode(), p, 42, DAY) for p in range(4)], kafka)
    assert logsplit.page_view_log(parse_messages(as_app_log(records))).count() == 4


def test_text_behind_the_object_is_no_json(spark):
    values = [message("a"), message("a") + '{"x":1}', message("a") + " junk}", message("a") + ',{"x":1}', '{"err":{"msg":"} else {"},"ts":1}']
    rows = spark.createDataFrame([(i, 0, DAY, v) for i, v in enumerate(values)], SCHEMAS["app_log"])
    assert [r.reason for r in parse_messages(rows).orderBy("log_offset").collect()] == [None, "bad_json", "bad_json", "bad_json", None]


def test_header_without_id_is_header_only(spark):
    headers = spark.createDataFrame([(None, "2026-03-02 00:00:00"), (1, None)], "id long, create_time string")
    lines = spark.createDataFrame([(5, None, None)], "id long, order_id long, create_time string")
    assert sorted(r.status for r in orders.order_pairing(headers, lines).collect()) == ["header_only", "header_only", "line_only"]


def test_table_name_case_gives_one_user(spark):
    routes = spark.createDataFrame([("user_info", "dim", None), ("USER_INFO", "dim", None)], SCHEMAS["route_tables"])
    rows = [change(1, "user_info", "insert", {"id": 1}), change(2, "USER_INFO", "update", {"id": 1})]
    users = cdc.order_inputs(route_changes(normalize_changes(spark.createDataFrame(rows, SCHEMAS["db_changes"])), routes))[2]
    assert [r.change_seq for r in users.collect()] == [2]


def test_page_is_in_order_of_relevance(spark):
    names = ["red fridge with a long name and more", "red", "red fridge", "blue"]
    wide = spark.createDataFrame([(i, n, "2026-03-02") for i, n in enumerate(names)], "detail_id long, sku_name string, create_date string")
    for column in ("create_time", "order_price", "province_name", "sku_num", "total_amount", "user_age", "user_gender"):
        wide = wide.withColumn(column, F.lit(None).cast("string"))
    assert [r.detail_id for r in search.detail_by_item(wide, "red", "2026-03-02").collect()] == [1, 2, 0]


def test_stays_end_with_the_next_status(spark):
    steps = [(1, 0, "1001"), (2, 3600, "1001"), (3, 7200, "1002"), (3, 7200, "1002"), (4, 10800, "1001"), (5, 90000, "1004")]
    rows = spark.createDataFrame([(seq, 7, ts, json.dumps({"order_status": s})) for seq, ts, s in steps], "change_seq long, id long, ts long, data string")
    assert sorted(map(tuple, orders.status_dwell_time(rows).collect())) == [
        ("1970-01-01", "1001", 1, 2.0, 2.0), ("1970-01-01", "1002", 1, 1.0, 1.0), ("1970-01-02", "1001", 1, 22.0, 22.0)]


def order_inserts() -> list[tuple]:
    """Orders and lines invented for the test; some are inserted again with another day, amount or product."""
    draw, rows, times = random.Random(5), [], [f"2026-03-0{d} {h}:15:00" for d in (2, 3, 4) for h in ("01", "12", "23")]
    for seq in range(1, 161):
        order = draw.randrange(1, 25)
        if draw.random() < 0.4:
            table, data = "order_info", {"id": order, "province_id": 1, "order_status": "1001", "user_id": 7, "total_amount": seq}
        else:
            table, data = "order_detail", {"id": order * 100 + draw.randrange(3), "order_id": order, "sku_id": seq, "sku_name": "red", "sku_num": 1, "split_total_amount": seq}
        rows.append((seq, 1, "shop", table, "insert", 1_772_000_000 + seq, json.dumps(data | {"create_time": draw.choice(times)}), None))
    return rows

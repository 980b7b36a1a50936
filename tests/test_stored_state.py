"""Stored state built from changes that land in slices, late, twice and out of order: always the same result."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from shoplake.plans import changes
from shoplake.sources.db_changes import normalize_changes, route_changes
from shoplake.sources.sinks import read_partitioned, upsert_partitions
from shoplake.sources.tables import SCHEMAS
from tests.conftest import as_bag

ROUTES = [("order_info", "fact", None), ("user_info", "dim", None)]


def made_up_changes() -> list[tuple]:
    """Changes of a few orders and users, invented for the test. Clocks step back, rows come back after a delete."""
    draw, rows = random.Random(8), []
    for seq in range(1, 241):
        table, key = draw.choice(["order_info", "user_info"]), draw.randrange(1, 13)
        op = draw.choices(["insert", "update", "delete"], [2, 6, 1])[0]
        if table == "order_info":
            data = {"id": key * 700_000, "user_id": draw.choice([None, 5]), "province_id": draw.choice([None, 1, 2]), "total_amount": draw.choice([10.5, 20, None]),
                    "order_status": draw.choice(["1001", "1002", "1003", "1004", None]), "create_time": draw.choice([None, "2026-03-02 10:00:00", "2026-03-03 11:00:00"])}
        else:
            data = {"id": key, "name": f"name {draw.randrange(3)}", "birthday": draw.choice(["1990-02-30", "1990-02-03", None])}
        rows.append((seq, 1, "shop", table, op, 1_772_000_000 + seq // 3 + draw.randrange(-4, 5), json.dumps(data), None))
    return rows


def slices(rows, seed):
    """The rows in some order, cut in four; the last slice also repeats earlier rows."""
    mixed = rows[:]
    if seed:
        random.Random(seed).shuffle(mixed)
    return [mixed[k::4] if seed else mixed[k * 60:k * 60 + 60] for k in range(3)] + [(mixed[3::4] if seed else mixed[180:]) + mixed[:50]]


def by_key(rows, table):
    found = defaultdict(list)
    for seq, _, _, name, op, ts, data, _ in rows:
        if name == table:
            found[json.loads(data)["id"]].append((seq, op, ts, json.loads(data)))
    return found


def time_of(ts):
    return None if ts is None else dt.datetime.fromtimestamp(ts)


def expected_orders(rows):
    found = []
    for key, own in by_key(rows, "order_info").items():
        seq, op, _, last = own[-1]
        first = [next((time_of(ts) for _, o, ts, d in own if o != "delete" and d["order_status"] == s), None) for s in ("1002", "1003", "1004")]
        found.append((key, last["user_id"], last["province_id"], Decimal(str(last["total_amount"] or 0)), last["order_status"], last["create_time"], *first, op == "delete", seq))
    return found


def expected_history(rows):
    found = []
    for key, own in by_key(rows, "user_info").items():
        starts = [max(ts for _, _, ts, _ in own[:k + 1]) for k in range(len(own))]
        for (seq, op, _, data), start, end in zip(own, starts, [*starts[1:], None]):
            if op != "delete" and (end is None or end > start):
                found.append((key, time_of(start), time_of(end), data["name"], seq))
    return found


def expected_board(rows):
    board = defaultdict(lambda: [0, Decimal(0)])
    for _, _, province, amount, status, created, *_, deleted, _ in expected_orders(rows):
        if not deleted:
            place = board[created and created.split()[0], province, status]
            place[0], place[1] = place[0] + 1, place[1] + amount
    return [(*k, *v) for k, v in board.items()]


def routed(spark, rows):
    landed = spark.createDataFrame(rows, SCHEMAS["db_changes"])
    return route_changes(normalize_changes(landed), spark.createDataFrame(ROUTES, SCHEMAS["route_tables"]))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_orders_and_users_merge_in_any_order(spark, seed):
    rows, table = made_up_changes(), tempfile.mkdtemp(prefix="state-")
    for part in slices(rows, seed):
        orders = changes.merge_orders(spark, routed(spark, part), f"{table}/orders")
        users = changes.merge_user_history(spark, routed(spark, part), f"{table}/users")
    assert as_bag(orders.collect()) == as_bag(expected_orders(rows))
    assert as_bag(users.select("id", "valid_from", "valid_to", "name", "change_seq").collect()) == as_bag(expected_history(rows))


def test_a_keyed_write_keeps_the_largest_version_of_new_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/table"
    rows = lambda *r: spark.createDataFrame(r, "day string, id int, version int")
    for batch in ([("a", 1, 5), ("a", 1, 7), ("a", 1, 6)], [("a", 1, 2), ("a", 2, 1)], [("a", 2, 3), ("a", 2, 9), ("b", 3, 4)]):
        upsert_partitions(spark, rows(*batch), path, "day", ["id"], version="version")
    found = read_partitioned(spark, path, rows(("a", 1, 1)).schema).select("day", "id", "version").collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, 7), ("a", 2, 9), ("b", 3, 4)]

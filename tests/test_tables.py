"""Keyed writes, the DAU estimate, hand-made edge rows of the log split and change router,
and plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shoplake.functions.time import completed_years, utc_day
from shoplake.operators import cdc, logsplit, orders, visits
from shoplake.plans import applog, changes, dashboard, dau, search
from shoplake.sources.app_log import parse_messages
from shoplake.sources.db_changes import normalize_changes, route_changes
from shoplake.sources.sinks import read_partitioned, upsert_partitions
from shoplake.sources.tables import SCHEMAS


def test_keyed_write_twice_changes_nothing(spark, sf001):
    rows = changes.order_wide_frame(spark, sf001).where(F.col("create_date") <= "2026-03-05")
    path = tempfile.mkdtemp(prefix="wide-") + "/t"
    upsert_partitions(spark, rows, path, "create_date", ["detail_id"])
    first = sorted(map(tuple, read_partitioned(spark, path, rows.schema).collect()), key=repr)
    upsert_partitions(spark, rows, path, "create_date", ["detail_id"])
    second = sorted(map(tuple, read_partitioned(spark, path, rows.schema).collect()), key=repr)
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_keep_old_never_changes_a_stored_row(spark):
    schema = "k STRING, v INT, d STRING"
    path = tempfile.mkdtemp(prefix="keep-") + "/t"
    upsert_partitions(spark, spark.createDataFrame([("a", 1, "x"), ("b", 2, "x")], schema), path, "d", ["k"], "old")
    upsert_partitions(spark, spark.createDataFrame([("a", 9, "x"), ("c", 3, "y")], schema), path, "d", ["k"], "old")
    got = sorted(tuple(r) for r in read_partitioned(spark, path, spark.createDataFrame([], schema).schema).collect())
    assert got == [("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y")]


def test_approx_devices_within_bounds(spark, sf001):
    exact = {r.dt: r.device_days for r in dau.dau_stage_counts(spark, sf001).collect() if r.device_days > 0}
    approx = {r.dt: r.devices for r in dau.dau_approx_by_day(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        allowed = 0.03 * n if n >= 1000 else 30
        assert abs(approx[day] - n) <= allowed


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
                                (dt.date(1990, 5, 10), dt.date(2026, 5, 9)), (None, dt.date(2026, 1, 1))], "b DATE, a DATE")
    assert [r.y for r in df.select(completed_years(F.col("b"), F.col("a")).alias("y")).collect()] == [0, 1, 35, None]


def test_log_split_edge_rows(spark):
    # app messages made up for the test: dirty payloads next to clean ones
    common = '"common":{"mid":"m1","uid":"7","ar":"3","ch":"web","is_new":"1"}'
    values = [
        '{' + common + ',"page":{"page_id":"home","during_time":"12"},"displays":[{"item":1,"pos_id":3,"order":1},'
        '{"item":"2"}],"actions":[{"action_id":"a","ts":"5"}],"ts":1772000000000}',
        '{' + common + ',"page":{"page_id":"cart","last_page_id":""},"err":{},"ts":1772000000001}',
        '{' + common + ',"page":{"page_id":"x"},"start":{"entry":"icon","loading_time":9},"ts":"1772000000002"}',
        '{' + common + ',"displays":[{"item":"1"}],"ts":1772000000003}',
        '{' + common + ',"page":{"page_id":"y"},"displays":[],"ts":1772000000004}',
        '{"page":{"page_id":"z"},"ts":1772000000005}',
        '{' + common + ',"page":{"page_id":"w"},"ts":1.5}',
        '{"common":{"mid":"m1"',
        '﻿{}',
        '[]',
        '',
        None,
    ]
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(i, 0, now, v) for i, v in enumerate(values)] + [(0, 0, now, values[0])],
                                SCHEMAS["app_log"])
    parsed = parse_messages(raw)
    status = {r.log_offset: (r.status, r.reason) for r in parsed.select("log_offset", "status", "reason").collect()}
    assert status == {0: ("ok", None), 1: ("error", None), 2: ("ok", None), 3: ("ok", None), 4: ("ok", None),
                      5: ("reject", "no_common"), 6: ("reject", "no_ts"), 7: ("reject", "bad_json"),
                      8: ("reject", "bad_json"), 9: ("reject", "bad_json"), 10: ("reject", "bad_json"),
                      11: ("reject", "bad_json")}
    routes = Counter(r.route for r in logsplit.route_keys(parsed).collect())
    assert routes == Counter({"page": 3, "display": 2, "action": 1, "start": 1, "error": 1})
    pages = {r.log_offset: r for r in logsplit.page_view_log(parsed).collect()}
    assert pages[0].during_time == 12 and pages[2].during_time == 0
    shown = {(r.log_offset, r.elem_no): (r.display_item, r.display_pos_id) for r in logsplit.display_log(parsed).collect()}
    assert shown == {(0, 1): ("1", "3"), (0, 2): ("2", None)}
    assert [r.action_ts for r in logsplit.action_log(parsed).collect()] == [5]
    assert [r.loading_time_ms for r in logsplit.start_log(parsed).collect()] == [9]
    assert logsplit.entry_pages(logsplit.page_view_log(parsed)).count() == 3


def test_change_router_edge_rows(spark):
    # change rows and routing made up for the test
    t0 = 1772400000
    rows = [
        (1, 1, "shop", "user_info", "bootstrap-start", t0, "{}", None),
        (2, 1, "shop", "user_info", "bootstrap-insert", t0, '{"id": 5, "gender": "F"}', None),
        (3, 2, "shop", "order_info", "insert", t0, '{"id": "9", "total_amount": "12.5"}', None),
        (4, 3, "shop", "coupon_use", "update", t0, '{"id": 1}', None),
        (5, 4, "shop", "cart_info", "insert", t0, '{"id": 2}', None),
        (6, 5, "ops", "order_info", "insert", t0, '{"id": 3}', None),
        (7, 6, "shop", "payment_info", "insert", t0 - 10, '{"id": 4}', None),
        (8, 7, "shop", "payment_info", "insert", t0 + 10, '{"id": 4}', None),
        (9, 8, "shop", "Order_Info", "insert", t0, '{"id": 10}', None),
    ]
    routes = [("order_info", "fact", None), ("coupon_use", "fact", None), ("coupon_use", "dim", None),
              ("user_info", "dim", None), ("payment_info", "fact", dt.datetime.fromtimestamp(t0, dt.timezone.utc))]
    ch = spark.createDataFrame(rows, SCHEMAS["db_changes"])
    rt = spark.createDataFrame(routes, SCHEMAS["route_tables"])
    routed = {(r.change_seq, r.kind): r.target for r in route_changes(normalize_changes(ch), rt).collect()}
    assert routed == {(2, "dim"): "DIM:USER_INFO:5", (3, "fact"): "DWD_ORDER_INFO_I", (4, "fact"): "DWD_COUPON_USE_U",
                      (4, "dim"): "DIM:COUPON_USE:1", (8, "fact"): "DWD_PAYMENT_INFO_I"}


def test_order_status_moves_edge_rows(spark):
    # order header updates made up for the test
    day = 1772409600  # 2026-03-02 00:00:00 UTC
    paid = '{"id": 9, "order_status": "1002"}'
    rows = [
        (1, 1, "shop", "order_info", "update", day + 60, paid, '{"order_status": "1001"}'),
        (1, 1, "shop", "order_info", "update", day + 60, paid, '{"order_status": "1001"}'),
        (2, 2, "shop", "order_info", "update", day + 90, paid, '{"order_status": 1001, "operate_time": null}'),
        (3, 3, "shop", "order_info", "update", day + 86_399, '{"id": 7, "order_status": 1002}', '{"order_status": "1001"}'),
        (4, 4, "shop", "order_info", "update", day + 86_400, '{"id": 7, "order_status": "1004"}', '{"order_status": "1002"}'),
        (5, 5, "shop", "order_info", "update", day, '{"id": 8, "order_status": "1001"}', '{"order_status": "1001"}'),
        (6, 6, "shop", "order_info", "update", day, '{"id": 8, "order_status": "1003"}', None),
        (7, 7, "shop", "order_info", "update", day, '{"id": 8, "order_status": "1003"}', '{"operate_time": null}'),
        (8, 8, "shop", "order_info", "update", day, '{"id": 8, "order_status": "1003"', '{"order_status": "1001"}'),
        (9, 9, "ops", "order_info", "update", day, '{"id": 8, "order_status": "1003"}', '{"order_status": "1001"}'),
        (10, 10, "shop", "Order_Info", "update", day, '{"id": 8, "order_status": "1003"}', '{"order_status": "1001"}'),
        (11, 11, "shop", "order_info", "insert", day, '{"id": 8, "order_status": "1001"}', None),
        (12, 12, "shop", "order_info", "update", day, '{"id": 8, "order_status": "1007"}', '{"order_status": "1001"}'),
    ]
    ch = spark.createDataFrame(rows, SCHEMAS["db_changes"])
    rt = spark.createDataFrame([("order_info", "fact", None)], SCHEMAS["route_tables"])
    got = {tuple(r) for r in orders.status_transitions(route_changes(normalize_changes(ch), rt)).collect()}
    assert got == {("2026-03-02", "1001", "1002", "unpaid", "paid", 2, 3),
                   ("2026-03-03", "1002", "1004", "paid", "finished", 1, 1),
                   ("2026-03-02", "1001", "1007", "unpaid", None, 1, 1)}


def test_payment_latency_edge_rows(spark):
    # orders, payments and provinces made up for the test
    t0 = 1772409600
    rows = [
        (1, 1, "shop", "order_info", "insert", t0, '{"id": 1, "province_id": 7, "create_time": "2026-03-02 10:00:00"}', None),
        (2, 2, "shop", "order_info", "insert", t0, '{"id": 2, "province_id": 99, "create_time": "2026-03-02 23:50:00"}', None),
        (3, 3, "shop", "order_info", "insert", t0, '{"id": 3, "create_time": "not a time"}', None),
        (4, 4, "shop", "payment_info", "insert", t0, '{"id": 10, "order_id": 1, "total_amount": 5.5, "create_time": "2026-03-02 10:10:00"}', None),
        (4, 4, "shop", "payment_info", "insert", t0, '{"id": 10, "order_id": 1, "total_amount": 5.5, "create_time": "2026-03-02 10:10:00"}', None),
        (5, 5, "shop", "payment_info", "insert", t0, '{"id": 11, "order_id": 1, "total_amount": "1.25", "create_time": "2026-03-02 11:30:00"}', None),
        (6, 6, "shop", "payment_info", "insert", t0, '{"id": 12, "order_id": 2, "create_time": "2026-03-03 00:20:00"}', None),
        (7, 7, "shop", "payment_info", "insert", t0, '{"id": 13, "order_id": 3, "total_amount": 2, "create_time": "2026-03-03 01:00:00"}', None),
        (8, 8, "shop", "payment_info", "insert", t0, '{"id": 14, "order_id": 404, "total_amount": 9, "create_time": "2026-03-02 12:00:00"}', None),
        (9, 9, "shop", "payment_info", "update", t0, '{"id": 10, "order_id": 1, "total_amount": 99, "create_time": "2026-03-02 10:00:00"}', None),
    ]
    ch = spark.createDataFrame(rows, SCHEMAS["db_changes"])
    rt = spark.createDataFrame([("order_info", "fact", None), ("payment_info", "fact", None)], SCHEMAS["route_tables"])
    provinces = spark.createDataFrame([(7, "North", "1", "10", "CN-N", "CN-N1")], SCHEMAS["provinces"])
    headers, payments = cdc.headers_and_payments(route_changes(normalize_changes(ch), rt))
    got = {(r.pay_date, r.province_id): (r.province_name, r.payments, f"{r.paid_amount:.2f}", r.avg_minutes,
                                         r.max_minutes, r.within_15m, r.within_60m)
           for r in orders.payment_latency(headers, payments, provinces).collect()}
    assert got == {("2026-03-02", 7): ("North", 2, "6.75", 50.0, 90.0, 1, 1),
                   ("2026-03-03", 99): (None, 1, "0.00", 30.0, 30.0, 0, 1),
                   ("2026-03-03", None): (None, 1, "2.00", None, None, 0, 0)}


def test_display_click_through_edge_rows(spark):
    # app messages made up for the test: two devices, views before a first entry, repeated skus
    def msg(mid, ts, page, last=None, item=None, displays=()):
        p = {"page_id": page, **({"last_page_id": last} if last is not None else {}), **({"item": item} if item else {})}
        shown = [{"display_type": t, "item": i, "item_type": k, "pos_id": pos} for t, i, k, pos in displays]
        return json.dumps({"common": {"mid": mid}, "page": p, "displays": shown, "ts": ts})
    values = [
        msg("m1", 1000, "home", last="", displays=[("promotion", 5, "sku_id", 1)]),
        msg("m1", 2000, "home", displays=[("promotion", 5, "sku_id", 1), ("query", 6, "sku_id", 2),
                                          ("query", 7, "activity_id", 2)]),
        msg("m1", 3000, "good_detail", last="home", item="5", displays=[("recommend", 6, "sku_id", 1)]),
        msg("m1", 4000, "home", displays=[("recommend", 5, "sku_id", 1)]),
        msg("m1", 5000, "good_detail", last="home", item="6"),
        msg("m2", 2500, "good_detail", item="6", displays=[("query", 6, "sku_id", 2)]),
        msg("m2", 2600, "good_detail", last="good_detail", item="6"),
    ]
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(i, 0, now, v) for i, v in enumerate(values)], SCHEMAS["app_log"])
    parsed = parse_messages(raw)
    got = {(r.display_type, r.pos_id): (r.impressions, r.clicks) for r in visits.display_click_through(
        logsplit.page_view_log(parsed), logsplit.display_log(parsed)).collect()}
    # m1: the first view precedes any entry; visit 1 shows 5 and 6 at 2000 (5 opened at 3000, 6
    # only in visit 2), and 6 at 3000 (not opened in visit 1); visit 2 shows 5 at 4000 (never
    # opened later). m2: 6 shown at 2500 and opened at 2600 in the same visit.
    assert got == {("promotion", "1"): (1, 1), ("query", "2"): (2, 1), ("recommend", "1"): (2, 0)}


def test_no_python_evaluation_in_hot_plans(spark, sf001):
    for df in (applog.page_view_log(spark, sf001), changes.order_wide_frame(spark, sf001),
               dau.dau_frame(spark, sf001), changes.payment_latency(spark, sf001),
               changes.order_status_flow(spark, sf001), dashboard.display_click_through(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_click_through_forms_no_pairs(spark, sf001):
    plan = dashboard.display_click_through(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_read_the_landed_log_once(spark, sf001):
    # what a report uses several times was written before; the plan reads that and not the landed table
    for job in (dashboard.visit_sessions, dashboard.page_paths, dashboard.channel_bounce, dashboard.display_click_through,
                search.sku_relevance, search.detail_by_item):
        files = job(spark, sf001).inputFiles()
        assert not [f for f in files if "app_log.parquet" in f or "db_changes.parquet" in f], job.__name__


def test_order_reports_join_only_what_they_use(spark, sf001):
    for job in (dashboard.orders_by_category, dashboard.top_products, dashboard.top_brands):
        assert not [f for f in job(spark, sf001).inputFiles() if "provinces" in f]


def test_route_counts_count_every_written_row(spark, sf001):
    parsed = applog.parsed_app_log(spark, sf001)
    keys = logsplit.route_keys(parsed).select("route", utc_day(F.col("ts")).alias("dt")).collect()
    assert {(r.route, r.dt): r.rows for r in applog.log_route_counts(spark, sf001).collect()} == Counter(map(tuple, keys))


def test_snapshot_keeps_deleted_rows_on_request(spark):
    routes = spark.createDataFrame([("user_info", "dim", None)], SCHEMAS["route_tables"])
    # changes made up for the test: user 1 leaves, user 2 stays
    rows = [(1, 1, "shop", "user_info", "insert", 1, '{"id":1}', None), (2, 2, "shop", "user_info", "delete", 2, '{"id":1,"name":"last"}', None),
            (3, 3, "shop", "user_info", "insert", 3, '{"id":2}', None)]
    routed = route_changes(normalize_changes(spark.createDataFrame(rows, SCHEMAS["db_changes"])), routes)
    assert {(r.id, r.op, r.data) for r in cdc.dim_snapshot(routed, "keep").collect()} == {("1", "D", '{"id":1,"name":"last"}'), ("2", "I", '{"id":2}')}
    assert [r.id for r in cdc.dim_snapshot(routed, "apply").collect()] == ["2"]


def test_first_per_day_uses_partial_group_limit(spark, sf001):
    plan = dau.first_entries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_conform_and_read_day(spark):
    from pyspark.sql import types as T

    from shoplake.sources.sinks import read_day
    from shoplake.sources.tables import conform

    target = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("d", T.StringType())])
    df = spark.createDataFrame([("a", 1, "x", "extra")], "k STRING, n INT, d STRING, other STRING")
    aligned = conform(df.drop("d"), target)
    assert aligned.schema == target
    assert [tuple(r) for r in aligned.collect()] == [("a", 1, None)]

    path = tempfile.mkdtemp(prefix="day-") + "/t"
    assert read_day(spark, path, target, "d", "2026-03-09").count() == 0
    rows = spark.createDataFrame([("a", 1, "2026-03-09"), ("b", 2, "2026-03-10")], target)
    upsert_partitions(spark, rows, path, "d", ["k"])
    assert [r.k for r in read_day(spark, path, target, "d", "2026-03-09").collect()] == ["a"]


def test_read_day_prunes_partitions(spark):
    from pyspark.sql import types as T

    from shoplake.sources.sinks import read_day

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.StringType())])
    path = tempfile.mkdtemp(prefix="prune-") + "/t"
    upsert_partitions(spark, spark.createDataFrame([("a", "2026-03-09"), ("b", "2026-03-10")], schema), path, "d", ["k"])
    plan = read_day(spark, path, schema, "d", "2026-03-09")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan and "2026-03-09" in plan


def test_topic_split_round_trips_to_typed_routes(spark, sf001):
    import json

    topics = applog.log_split_topics(spark, sf001)
    names = {v: k for k, v in logsplit.LOG_TOPICS.items()}
    got = {(names[r.topic], r.log_offset, r.elem_no): r.value for r in topics.collect()}
    parsed = applog.parsed_app_log(spark, sf001)
    want = {(r.route, r.log_offset, r.elem_no) for r in logsplit.route_keys(parsed).collect()}
    assert set(got) == want
    pages = {r.log_offset: r.asDict() for r in logsplit.page_view_log(parsed).collect()}
    for (route, offset, _), value in got.items():
        if route == "page":
            row = json.loads(value)
            assert {k: v for k, v in pages[offset].items() if v is not None and k != "log_offset"} == row
    errors = {r.log_offset: r.value for r in logsplit.error_log(parsed).collect()}
    assert all(got[("error", o, None)] == v for o, v in errors.items())


def test_topic_records_map_to_landed_shapes(spark):
    from shoplake.sources.topics import PARTITIONS, as_app_log, as_db_changes

    # records made up for the test, in the shape a Kafka source yields
    kafka = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(None, b'{"common":{"mid":"m1"},"page":{"page_id":"home"},"ts":1772400000000}',
                                  "app", 3, 42, now)], kafka)
    app = as_app_log(log)
    assert app.schema == SCHEMAS["app_log"]
    assert [(r.log_offset, r.status) for r in parse_messages(app).collect()] == [(42 * PARTITIONS + 3, "ok")]
    change = (b'{"database":"shop","table":"order_info","type":"insert","ts":1772400000,"xid":7,'
              b'"data":{"id":5,"total_amount":1.5}}')
    changes_df = as_db_changes(spark.createDataFrame([(None, change, "binlog", 0, 9, now)], kafka))
    assert changes_df.schema == SCHEMAS["db_changes"]
    row = changes_df.first()
    assert (row.change_seq // PARTITIONS, row.db_name, row.table_name, row.op_type, row.xid) == (9, "shop", "order_info", "insert", 7)
    assert normalize_changes(changes_df).select("id").first().id == 5


def test_serving_from_stored_tables(spark, sf001):
    from shoplake.plans import changes as change_jobs
    from shoplake.plans import search as search_jobs
    from shoplake.plans import serving

    stored = dau.dau_batch(spark, sf001)
    path = stored.inputFiles()[0].split("/dt=")[0]
    served = serving.dau_realtime(spark, path, stored.schema, "2026-03-09")
    assert sorted(map(tuple, served.collect())) == sorted(map(tuple, dau.dau_realtime(spark, sf001).collect()))
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026-03-08" in plan

    wide = change_jobs.order_wide_batch(spark, sf001)
    wide_path = wide.inputFiles()[0].split("/create_date=")[0]
    for item in ("fridge", "茶叶"):
        day = wide.where(F.col("create_date") == "2026-03-10")
        got = serving.spend_by_age(spark, wide_path, wide.schema, item, "2026-03-10").collect()
        want = search_jobs.search.spend_by_age(search_jobs.search.matching_lines(day, item, "2026-03-10")).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
        page = serving.detail_by_item(spark, wide_path, wide.schema, item, "2026-03-10", 1, 5).collect()
        assert sorted(r.detail_id for r in page) == sorted(
            r.detail_id for r in search_jobs.detail_by_item(spark, sf001, item, "2026-03-10", 1, 5).collect())
        assert [tuple(r) for r in serving.spend_by_gender(spark, wide_path, wide.schema, item, "2026-03-10").collect()] == [
            tuple(r) for r in search_jobs.spend_by_gender(spark, sf001, item, "2026-03-10").collect()]
        assert sorted(map(tuple, serving.spend_by_age_band(spark, wide_path, wide.schema, item, "2026-03-10").collect())) == sorted(
            map(tuple, search_jobs.spend_by_age_band(spark, sf001, item, "2026-03-10").collect()))
        score = lambda rows: sorted((r.detail_id, round(r.score, 9)) for r in rows.collect())
        assert score(serving.sku_relevance(spark, wide_path, wide.schema, item, "2026-03-10")) == score(
            search_jobs.sku_relevance(spark, sf001, item, "2026-03-10"))


def test_traffic_reports_from_stored_views(spark, sf001, tmp_path):
    from shoplake.operators import reports
    from shoplake.plans import serving

    applog.write_page_views(spark, sf001, f"{tmp_path}/views")
    schema = applog.page_view_log(spark, sf001).withColumn("dt", F.lit("")).schema
    views = serving.window_views(spark, f"{tmp_path}/views", schema, dashboard.AS_OF, dashboard.DAYS)
    bag = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    assert bag(reports.uv_trend(views)) == bag(dashboard.uv_trend(spark, sf001))
    assert bag(visits.page_paths(views)) == bag(dashboard.page_paths(spark, sf001))
    assert "PartitionFilters: [isnotnull(dt" in views._jdf.queryExecution().executedPlan().toString()

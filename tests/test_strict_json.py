"""Only a text that is one JSON object counts as one, in both logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.plans.applog import ingest_app_log
from shoplake.sources.app_log import parse_messages
from shoplake.sources.db_changes import normalize_changes
from shoplake.sources.tables import SCHEMAS

OBJECTS = ['{"id":1}', ' {"id":"2"} \n', '{"id":"7","x":{"y":[1,{"z":"} {"}]}}', '{"t":"it\'s }, {"}', "{}", '{"id":1e2,"a":-0.5E-3}', '{"a":"\\u00e9\\n"}',
           '{"id":null}', '{"common":5,"ts":1}', '{"a":"}} x"}', '{"a":1}\t']
#: Deliberately broken texts, made up for the test.
OTHERS = ["{'ts':1}", '{"ts":NaN}', '{"common":{"a":NaN},"ts":1}', '{"id":1} junk}', '{"id":2}{"id":3}', "{'id':4}", '{"id":1},{"id":2}', '[{"id":1}]', '{"id":1', "null",
          "", None, "1", '{"id":01}', '{"id":1,}', '{"a":Infinity}', '{"a":+1}', '{"a":.5}', '{"a":"x\ny"}', '{"a":1}//c', '{"a":{"b":1}}]}', '{"a":1}]} {"b":[{"c":1}',
          '{"a":"\\q"}', '{/*c*/"a":1}', '﻿{"id":1}']


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, i < len(OBJECTS)) for i, t in enumerate(OBJECTS + OTHERS)], "log_offset long, value string, good boolean")


def test_app_messages(texts):
    found = parse_messages(texts).where(F.col("good") == F.col("reason").eqNullSafe("bad_json"))
    assert [r.value for r in found.collect()] == []


def test_changed_rows(texts):
    changes = texts.selectExpr("log_offset AS change_seq", "1L AS xid", "'shop' AS db_name", "'t' AS table_name", "'insert' AS op_type", "1L AS ts", "value AS data", "good")
    assert [r.data for r in normalize_changes(changes).where("good != is_object").collect()] == []


def test_an_empty_log_gives_no_messages(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["app_log"]).write.parquet(f"{tmp_path}/app_log.parquet")
    assert ingest_app_log(spark, str(tmp_path)).count() == 0

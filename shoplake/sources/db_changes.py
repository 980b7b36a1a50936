"""Validation and routing of the shop database's change stream.

A change names its database, table and operation, and carries the row after the change as
JSON text. Only changes of the ``shop`` database that insert, update or delete a row are
routed; bootstrap markers, schema changes and other databases are skipped. The routing table
decides, per table name (case-sensitive) and from an optional start time, whether a table's
changes feed fact outputs, dimension snapshots, or both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.values import DIGITS, id_to_long, parse_alone, sole_object

SOURCE_DB = "shop"
# change operations and the one-letter code each one is routed under
OP_CODES = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}


def op_code(op_type: Column) -> Column:
    """'I', 'U' or 'D' for row changes; null for markers and anything else."""
    expr = F.lit(None).cast("string")
    for name, code in reversed(OP_CODES.items()):
        expr = F.when(op_type == name, code).otherwise(expr)
    return expr


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Add ``op``, ``is_object`` (the payload is a JSON object), ``id_text``, ``id`` and ``event_time``.

    ``op`` is null unless the change is a row change of the source database.
    """
    probe = parse_alone(F.col("data"), T.StructType([T.StructField("id", T.StringType())]))
    df = changes.withColumn("_w", probe).withColumn("_p", sole_object(F.col("_w")))
    is_object = F.col("_p").isNotNull()
    return df.select(
        *changes.columns,
        F.when(F.col("db_name") == SOURCE_DB, op_code(F.col("op_type"))).alias("op"),
        is_object.alias("is_object"),
        F.col("_p.id").alias("id_text"),
        id_to_long(F.col("_p.id")).alias("id"),
        F.timestamp_seconds("ts").alias("event_time"),
    )


def change_status(normalized: DataFrame) -> DataFrame:
    """One row per distinct change: 'skip', 'reject' (bad_data or no_id) or 'ok'."""
    row_change = F.col("op").isNotNull()
    has_id = F.col("id_text").rlike(DIGITS) & F.col("id").isNotNull()
    status = (F.when(~row_change, "skip").when(~F.col("is_object") | ~has_id, "reject").otherwise("ok"))
    reason = (F.when(~row_change, None).when(~F.col("is_object"), "bad_data")
              .when(~has_id, "no_id"))
    ok = status == "ok"
    return normalized.select(
        "change_seq", "table_name", "op_type", status.alias("status"), reason.alias("reason"),
        F.when(ok, F.col("op")).alias("op"), F.when(ok, F.col("id")).alias("id"), "event_time",
    ).dropDuplicates(["change_seq"])


def route_rules(routes: DataFrame) -> DataFrame:
    """One rule per (table_name, kind): active from the earliest start, always when any start is null."""
    return routes.groupBy("table_name", "kind").agg(
        F.when(F.count_if(F.col("since_time").isNull()) > 0, F.lit(None))
        .otherwise(F.min("since_time")).cast("timestamp").alias("since_time")
    )


def route_changes(normalized: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per routed (change, kind) of the source database's row changes.

    ``target`` is ``DWD_<TABLE>_<op>`` for facts and ``DIM:<TABLE>:<id>`` for dimensions. The
    routing table is tiny; the planner broadcasts it once it has seen its size.
    """
    rules = route_rules(routes).withColumnRenamed("table_name", "_rt").withColumnRenamed("since_time", "_since")
    changes = normalized.where(F.col("op").isNotNull())
    joined = changes.join(
        rules,
        (changes["table_name"] == rules["_rt"])
        & (rules["_since"].isNull() | (rules["_since"] <= changes["event_time"])),
        "inner",
    )
    upper = F.upper("table_name")
    target = F.when(F.col("kind") == "fact", F.concat_ws("_", F.lit("DWD"), upper, F.col("op"))).otherwise(
        F.concat(F.lit("DIM:"), upper, F.lit(":"), F.col("id").cast("string")))
    return joined.drop("_rt", "_since").withColumn("target", target)

"""Jobs over the landed app log: validation, the log split and its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day
from shoplake.operators import logsplit
from shoplake.session import ensure_utc, run_dir
from shoplake.sources.app_log import message_status, parse_messages
from shoplake.sources.tables import read_table


def parsed_app_log(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return parse_messages(read_table(spark, root, "app_log"))


STATUS_COLUMNS = ["log_offset", "recv_time", "status", "reason", "mid", "user_id", "ts", "dt", "hr"]
STATUS_SCHEMA = "log_offset BIGINT, recv_time TIMESTAMP, status STRING, reason STRING, mid STRING, user_id STRING, ts BIGINT, dt STRING, hr STRING"


def write_ingest(parsed: DataFrame, out: str) -> None:
    """Write every message once, partitioned by status, in one pass over the parsed log.

    ``status=ok`` and ``status=error`` hold the typed records (parsed blocks, no raw text);
    ``status=reject`` is the quarantine: the raw text and the reason, for inspection or replay.
    """
    rows = message_status(parsed.withColumn(
        "raw_value", F.when(F.col("status") == "reject", F.col("value"))).select(
        "log_offset", "recv_time", "status", "reason", "common", "page", "displays", "actions", "start", "err",
        "ts", "raw_value"))
    rows.write.mode("overwrite").partitionBy("status").parquet(out)


def ingest_app_log(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed message as ok, error or reject, writing typed records and a quarantine.

    Returns the per-message classification read back from what was written.
    """
    out = run_dir(spark, "ingest_app_log")
    write_ingest(parsed_app_log(spark, root), out)
    return spark.read.schema(STATUS_SCHEMA).parquet(out).select(*STATUS_COLUMNS)


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per reason: distinct offsets, so replays count once."""
    parsed = parsed_app_log(spark, root)
    return (parsed.where(F.col("status") == "reject").select("reason", "log_offset")
            .groupBy("reason").agg(F.count_distinct("log_offset").alias("messages")))


def error_log(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.error_log(parsed_app_log(spark, root))


def page_view_log(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.page_view_log(parsed_app_log(spark, root))


def write_page_views(spark: SparkSession, root: str, out: str) -> None:
    """Store typed page views by day; ``plans.serving`` answers traffic and visit reports from them."""
    views = page_view_log(spark, root).withColumn("dt", utc_day(F.col("ts")))
    views.write.mode("overwrite").partitionBy("dt").parquet(out)


def display_log(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.display_log(parsed_app_log(spark, root))


def action_log(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.action_log(parsed_app_log(spark, root))


def start_log(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.start_log(parsed_app_log(spark, root))


def entry_pages(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.entry_pages(page_view_log(spark, root))


def log_route_counts(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.route_counts(parsed_app_log(spark, root))


def log_split_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every output row of the log split as (topic, log_offset, elem_no, JSON value), in one pass."""
    return logsplit.split_logs(parsed_app_log(spark, root))


def write_log_topics(spark: SparkSession, root: str, out: str) -> None:
    """Publish the split to files, one folder per topic, as a topic-per-route sink would."""
    log_split_topics(spark, root).write.mode("overwrite").partitionBy("topic").parquet(out)

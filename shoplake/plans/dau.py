"""Daily-active-device jobs: the DAU table, its counts per day and hour, and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day
from shoplake.operators import cdc, dau, logsplit
from shoplake.plans.applog import parsed_app_log
from shoplake.plans.changes import routed_changes
from shoplake.session import run_dir
from shoplake.sources.sinks import append_rows, read_partitioned, upsert_partitions
from shoplake.sources.tables import read_table

DEFAULT_DATE = "2026-03-09"


def users(spark: SparkSession, root: str) -> DataFrame:
    """The current typed user dimension, from the change stream."""
    return cdc.user_dimension(cdc.dim_snapshot(routed_changes(spark, root), "apply"))


def entry_views(spark: SparkSession, root: str) -> DataFrame:
    return logsplit.entry_pages(logsplit.page_view_log(parsed_app_log(spark, root)))


def dau_frame(spark: SparkSession, root: str) -> DataFrame:
    """The DAU rows over every landed message, not yet written."""
    return dau.dau_rows(entry_views(spark, root), users(spark, root), read_table(spark, root, "provinces"))


def first_entries(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """First entry per device and day, without enrichment: enough for every count of the table.

    With ``since`` and ``until`` only messages of these days, ends included, are read on past the parser.
    """
    parsed = parsed_app_log(spark, root)
    if since and until:
        parsed = parsed.where(utc_day(F.col("ts")).between(since, until))
    return dau.first_per_day(dau.device_entries(logsplit.entry_pages(logsplit.page_view_log(parsed))))


def day_before(date: str) -> str:
    return (dt.date.fromisoformat(date) - dt.timedelta(days=1)).isoformat()


def dau_batch(spark: SparkSession, root: str) -> DataFrame:
    """The DAU table, written partitioned by dt and keyed by (mid, dt), read back."""
    out = run_dir(spark, "dau")
    rows = dau_frame(spark, root)
    upsert_partitions(spark, rows, out, "dt", ["mid", "dt"], unique=True)
    return read_partitioned(spark, out, rows.schema).select(*dau.DAU_COLUMNS)


def dau_total(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return dau.dau_total(first_entries(spark, root, date, date), date)


def dau_by_hour(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return dau.dau_by_hour(first_entries(spark, root, date, date), date)


def dau_realtime(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return dau.dau_realtime(spark, first_entries(spark, root, day_before(date), date), date)


def dau_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return dau.stage_counts(logsplit.page_view_log(parsed_app_log(spark, root)))


def dau_approx_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated devices per day straight from parsed messages: copies cannot change a sketch."""
    p = parsed_app_log(spark, root)
    entries = p.where((F.col("status") == "ok") & F.col("page").isNotNull()
                      & F.col("page.last_page_id").isNull()).select(F.col("common.mid").alias("mid"), "ts")
    return dau.approx_devices_by_day(entries, rsd)


def dau_backfill_rows(new_entries: DataFrame, stored: DataFrame, users_dim: DataFrame,
                      provinces: DataFrame) -> DataFrame:
    """DAU rows built from newly landed entry views whose (mid, dt) the stored table lacks."""
    fresh = dau.first_per_day(dau.device_entries(new_entries))
    fresh = dau.unseen_device_days(fresh, stored)
    return dau.enrich_dau(fresh, users_dim, provinces)


def append_backfill(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append backfilled rows to the stored table's dt partitions; returns the rows appended."""
    out = run_dir(spark, "dau_backfill")
    rows.write.mode("overwrite").parquet(out)
    appended = spark.read.schema(rows.schema).parquet(out)
    append_rows(appended, table, "dt")
    return appended.select(*dau.DAU_COLUMNS)

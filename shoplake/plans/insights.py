"""Reports that bring the app log and the shop's orders together: channels, recommendations, searches, retention and app health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import in_window, utc_day
from shoplake.operators import app_use, attribution, baskets, cdc, keywords
from shoplake.operators.visits import VIEW_COLUMNS
from shoplake.plans.applog import page_view_log, parsed_app_log
from shoplake.plans import serving
from shoplake.plans.changes import order_wide_frame, routed_changes
from shoplake.plans.dashboard import AS_OF
from shoplake.session import run_dir, written
from shoplake.sources.sinks import upsert_partitions
from shoplake.sources.tables import read_table


def channel_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and amount per day and install channel of the buyer's last page view before the order."""
    headers = cdc.first_version(cdc.order_header_facts(routed_changes(spark, root)).where("id is not null"))
    orders = written(spark, headers.select("user_id", "create_date", "create_time", "total_amount"), "order_headers")
    views = written(spark, page_view_log(spark, root).where("user_id is not null").select("user_id", "ts", "log_offset", "channel"), "user_views")
    return attribution.channel_sales(orders, views)


def also_bought(spark: SparkSession, root: str, num: int = 10) -> DataFrame:
    """For every product the products most often bought in the same order."""
    lines = cdc.order_line_facts(routed_changes(spark, root)).select("order_id", "sku_id")
    return baskets.also_bought(written(spark, lines, "order_products"), num)


def search_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Per searched keyword: searches, devices, searches that led to a product page, and matching products."""
    views = page_view_log(spark, root).select("log_offset", *VIEW_COLUMNS, "page_item", "page_item_type")
    return keywords.search_keywords(written(spark, views, "page_views"), read_table(spark, root, "sku_info"))


def device_retention(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Of the devices first seen on a day, how many come back on each later day of the window."""
    parsed = parsed_app_log(spark, root).where(in_window(utc_day(F.col("ts")), as_of, days))
    # Copies of a message can't change which days a device was seen.
    entries = parsed.where((F.col("status") == "ok") & F.col("page").isNotNull() & F.col("page.last_page_id").isNull() & F.col("common.mid").isNotNull())
    return app_use.device_retention(entries.select(F.col("common.mid").alias("mid"), utc_day(F.col("ts")).alias("dt")), as_of, days)


def app_health(spark: SparkSession, root: str) -> DataFrame:
    """Devices, errors, launches and loading times per day and app version."""
    columns = ["log_offset", "status", "common", "start", "ts"]
    return app_use.app_health(written(spark, parsed_app_log(spark, root).select(*columns), "app_messages"))


def item_stats_served(spark: SparkSession, root: str, item_name: str = "red", date: str = "2026-03-09") -> DataFrame:
    """A day's spend on a searched product by gender and age band, answered from the stored order-wide table."""
    path, wide = f"{run_dir(spark, 'item_stats')}/order_wide", order_wide_frame(spark, root)
    upsert_partitions(spark, wide, path, "create_date", ["detail_id"], unique=True)
    return serving.item_stats(spark, path, wide.schema, item_name, date)

"""Dashboard jobs: traffic and visit reports over page views, order and user figures over the
order tables. Defaults follow the dashboard: the seven days before ``as_of``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day
from shoplake.operators import cdc, logsplit, orders, reports, visits
from shoplake.plans.applog import parsed_app_log
from shoplake.plans.changes import order_sides, routed_changes
from shoplake.session import written
from shoplake.sources.tables import read_table

AS_OF = "2026-03-16"
DAYS = 7


def window_views(spark: SparkSession, root: str, as_of: str, days: int) -> DataFrame:
    # copies of a message are equal, so days are cut before the shuffle that removes them
    parsed = reports.views_in_window(parsed_app_log(spark, root), as_of, days)
    return logsplit.page_view_log(parsed).withColumn("dt", utc_day(F.col("ts")))


def visit_inputs(spark: SparkSession, root: str, as_of: str, days: int) -> DataFrame:
    """Window views for the visit reports, which read them twice: to number a device's views and to carry totals forward."""
    columns = ["log_offset", *visits.VIEW_COLUMNS]
    return written(spark, window_views(spark, root, as_of, days).select(*columns), "window_views")


def pv_trend(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.pv_trend(window_views(spark, root, as_of, days))


def uv_trend(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.uv_trend(window_views(spark, root, as_of, days))


def visit_total(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.visit_total(window_views(spark, root, as_of, days))


def channel_pv(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.channel_pv(window_views(spark, root, as_of, days))


def conversion_funnel(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.conversion_funnel(window_views(spark, root, as_of, days))


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every device's visits over all landed page views."""
    views = logsplit.page_view_log(parsed_app_log(spark, root)).select("log_offset", *visits.VIEW_COLUMNS)
    return visits.sessions(written(spark, views, "page_views"))


def new_visit_stats(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return visits.visit_stats_by_new(visits.sessions(visit_inputs(spark, root, as_of, days)))


def channel_bounce(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return visits.bounce_by_channel(visits.sessions(visit_inputs(spark, root, as_of, days)))


def page_paths(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return visits.page_paths(visit_inputs(spark, root, as_of, days))


def _headers_and_users(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    headers, _, users = cdc.order_inputs(routed_changes(spark, root))
    return headers, users


def user_paid(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    headers, users = _headers_and_users(spark, root)
    return reports.user_paid(users, headers, as_of, days)


def user_total(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    headers, users = _headers_and_users(spark, root)
    return reports.user_total(users, headers, as_of, days)


def order_total(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    headers, _, _ = cdc.order_inputs(routed_changes(spark, root))
    return reports.order_total(reports.headers_in_window(headers, as_of, days))


def window_lines(spark: SparkSession, root: str, as_of: str, days: int) -> DataFrame:
    """Order lines with their header's columns; headers outside the window are left out before the join."""
    headers, lines = order_sides(spark, root)
    return orders.pair_lines(reports.headers_in_window(headers, as_of, days), lines)


def orders_by_area(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    return reports.orders_by_area(window_lines(spark, root, as_of, days), read_table(spark, root, "provinces"))


def orders_by_category(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS,
                       num: int = 7) -> DataFrame:
    return reports.orders_by_category(window_lines(spark, root, as_of, days), read_table(spark, root, "sku_info"), num)


def top_products(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS, num: int = 7) -> DataFrame:
    return reports.top_by_orders(window_lines(spark, root, as_of, days), read_table(spark, root, "sku_info"),
                                 "spu_id", "spu_name", num)


def top_brands(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = DAYS, num: int = 7) -> DataFrame:
    return reports.top_by_orders(window_lines(spark, root, as_of, days), read_table(spark, root, "sku_info"),
                                 "tm_id", "tm_name", num)


def display_click_through(spark: SparkSession, root: str) -> DataFrame:
    """How often a product shown in each display slot is opened later in the same visit."""
    pages = parsed_app_log(spark, root).where((F.col("status") == "ok") & F.col("page").isNotNull()).select(
        "log_offset", "status", "common", "page", "displays", "ts")
    pages = written(spark, pages, "shown_pages")
    return visits.display_click_through(logsplit.page_view_log(pages), logsplit.display_log(pages))

"""Keyword-search jobs over product names and order lines of one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import tokenize
from shoplake.operators import orders, search
from shoplake.plans.changes import order_sides, order_wide_frame
from shoplake.session import written
from shoplake.sources.tables import read_table

ITEM = "手机"
DATE = "2026-03-09"


def sku_name_tokens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sku_info").select("id", tokenize(F.col("sku_name")).alias("tokens"))


def day_names(spark: SparkSession, root: str, date: str) -> DataFrame:
    """Product names of the day's order lines, written once: scoring reads them for its statistics and for the matches."""
    headers, lines = order_sides(spark, root)
    pairs = orders.pair_lines(headers.where(F.col("create_date") == date), lines)
    return written(spark, pairs.select("detail_id", "sku_name"), "day_names")


def sku_relevance(spark: SparkSession, root: str, item_name: str = ITEM, date: str = DATE) -> DataFrame:
    return search.bm25_scores(day_names(spark, root, date), "detail_id", "sku_name", item_name)


def spend_by_age(spark: SparkSession, root: str, item_name: str = ITEM, date: str = DATE) -> DataFrame:
    return search.spend_by_age(search.matching_lines(order_wide_frame(spark, root), item_name, date))


def spend_by_gender(spark: SparkSession, root: str, item_name: str = ITEM, date: str = DATE) -> DataFrame:
    return search.spend_by_gender(search.matching_lines(order_wide_frame(spark, root), item_name, date))


def spend_by_age_band(spark: SparkSession, root: str, item_name: str = ITEM, date: str = DATE) -> DataFrame:
    return search.spend_by_age_band(spend_by_age(spark, root, item_name, date))


def detail_by_item(spark: SparkSession, root: str, item_name: str = ITEM, date: str = DATE,
                   page_no: int = 1, page_size: int = 20) -> DataFrame:
    day = written(spark, order_wide_frame(spark, root).where(F.col("create_date") == date), "day_lines")
    return search.detail_by_item(day, item_name, date, page_no, page_size)

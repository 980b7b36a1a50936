"""Dashboard queries served from the stored day-partitioned tables.

The DAU table and the page views (partitioned by dt) and the order-wide table (partitioned by create_date) are
written once by the batch jobs or kept current by the streams. Dashboard requests then read
only the partitions they name: the date filter reaches the file listing as a partition filter,
so a request touches one or two days of data however long the history is. The order stream's own
table also holds rows that later ones replace; store what ``read_order_wide`` gives to serve from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.time import in_window
from shoplake.operators import dau, search
from shoplake.sources.sinks import read_day, read_partitioned


def read_days(spark: SparkSession, path: str, schema: T.StructType, date_col: str, days: list[str]) -> DataFrame:
    """The named days of a day-partitioned table; only their partitions are listed and read."""
    return read_partitioned(spark, path, schema).where(F.col(date_col).isin(*days))


def dau_realtime(spark: SparkSession, dau_path: str, schema: T.StructType, date: str) -> DataFrame:
    """24 hourly rows for ``date`` and the day before, read from the stored DAU table."""
    prev = (dt.date.fromisoformat(date) - dt.timedelta(days=1)).isoformat()
    return dau.dau_realtime(spark, read_days(spark, dau_path, schema, "dt", [date, prev]), date)


def window_views(spark: SparkSession, views_path: str, schema: T.StructType, as_of: str, days: int) -> DataFrame:
    """Typed page views of a dashboard window, from a table partitioned by dt, for any traffic or visit report."""
    return read_partitioned(spark, views_path, schema).where(in_window(F.col("dt"), as_of, days))


def spend_by_age(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str) -> DataFrame:
    day = read_days(spark, wide_path, schema, "create_date", [date])
    return search.spend_by_age(search.matching_lines(day, item_name, date))


def spend_by_gender(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str) -> DataFrame:
    day = read_days(spark, wide_path, schema, "create_date", [date])
    return search.spend_by_gender(search.matching_lines(day, item_name, date))


def spend_by_age_band(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str) -> DataFrame:
    return search.spend_by_age_band(spend_by_age(spark, wide_path, schema, item_name, date))


def sku_relevance(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str) -> DataFrame:
    return search.bm25_scores(read_days(spark, wide_path, schema, "create_date", [date]), "detail_id", "sku_name", item_name)


def detail_by_item(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str,
                   page_no: int = 1, page_size: int = 20) -> DataFrame:
    day = read_days(spark, wide_path, schema, "create_date", [date])
    return search.detail_by_item(day, item_name, date, page_no, page_size)


def item_stats(spark: SparkSession, wide_path: str, schema: T.StructType, item_name: str, date: str) -> DataFrame:
    """(t, name, value): a day's spend on matching products by gender and by age band; none if the day isn't stored or nothing matches."""
    matches = search.matching_lines(read_day(spark, wide_path, schema, "create_date", date), item_name, date)
    ages = search.spend_by_age_band(search.spend_by_age(matches)).select(F.lit("age").alias("t"), "name", "value")
    return search.spend_by_gender(matches).select(F.lit("gender").alias("t"), "name", "value").union(ages)

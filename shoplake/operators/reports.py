"""Dashboard reports over page views, order headers and the order-wide table.

Window parameters follow the dashboard: ``days`` is 1, 7 or 30 and the window runs from
``as_of - days`` to ``as_of - 1``. Inputs are filtered to the window before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.time import in_window, utc_day, window_bounds

FUNNEL_STEPS = ("home", "good_detail", "cart", "trade", "payment")


def views_in_window(page_views: DataFrame, as_of: str, days: int) -> DataFrame:
    v = page_views.withColumn("dt", utc_day(F.col("ts")))
    return v.where(in_window(F.col("dt"), as_of, days))


def pv_trend(views: DataFrame) -> DataFrame:
    return views.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"))


def uv_trend(views: DataFrame) -> DataFrame:
    return views.groupBy("dt").agg(F.count_distinct("mid").alias("uv"))


def visit_total(views: DataFrame) -> DataFrame:
    """One row: views, distinct devices, and distinct devices with a view flagged new."""
    return views.agg(
        F.count(F.lit(1)).alias("pv_count"),
        F.count_distinct("mid").alias("uv_count"),
        F.count_distinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_count"),
    )


def channel_pv(views: DataFrame) -> DataFrame:
    return views.groupBy("channel").agg(F.count(F.lit(1)).alias("pv"))


def conversion_funnel(views: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Devices that viewed each step page, in any order, and their share of the first step.

    Device-page pairs are de-duplicated with a partial aggregation, counted in one pass, and
    turned into one row per step; steps nobody reached still get a row.
    """
    pairs = (views.where(F.col("page_id").isin(*steps) & F.col("mid").isNotNull())
             .select("page_id", "mid").distinct())
    counts = pairs.agg(*[F.count_if(F.col("page_id") == s).alias(f"s{i}") for i, s in enumerate(steps, 1)])
    stacked = counts.select(
        F.col("s1").alias("_first"),
        F.stack(F.lit(len(steps)),
                *[x for i, s in enumerate(steps, 1) for x in (F.lit(i), F.lit(s), F.col(f"s{i}"))]
                ).alias("step_no", "page_id", "devices"),
    )
    return stacked.select(
        F.col("step_no").cast("int"), "page_id", F.col("devices").cast("bigint"),
        F.when(F.col("_first") > 0, F.lit(100.0) * F.col("devices") / F.col("_first")).alias("pct"),
    )


def headers_in_window(headers: DataFrame, as_of: str, days: int) -> DataFrame:
    return headers.where(in_window(F.col("create_date"), as_of, days))


def order_total(window_headers: DataFrame) -> DataFrame:
    """Orders, amount and buyers over window headers; zeros when there are none."""
    return window_headers.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
        F.count_distinct("user_id").alias("order_user"),
    )


def registered_users(users: DataFrame, as_of: str, days: int) -> DataFrame:
    _, last = window_bounds(as_of, days)
    return users.where(F.col("create_date") <= F.to_date(F.lit(last)))


def user_paid(users: DataFrame, headers: DataFrame, as_of: str, days: int) -> DataFrame:
    """Two rows: registered users with a window order ('paid') and the rest ('unpaid')."""
    buyers = headers_in_window(headers, as_of, days).select(F.col("user_id").alias("id")).distinct()
    reg = registered_users(users, as_of, days).select("id")
    flagged = reg.join(buyers.withColumn("_paid", F.lit(True)), "id", "left")
    counts = flagged.agg(F.count_if(F.col("_paid").isNotNull()).alias("paid"),
                         F.count_if(F.col("_paid").isNull()).alias("unpaid"))
    return counts.select(F.stack(F.lit(2), F.lit("paid"), F.col("paid"), F.lit("unpaid"), F.col("unpaid"))
                         .alias("name", "value")).select("name", F.col("value").cast("bigint"))


def user_total(users: DataFrame, headers: DataFrame, as_of: str, days: int) -> DataFrame:
    """One row: users, new users, buyers, first-time buyers, and spend per buyer.

    Each figure is a one-row aggregation over its own source; the rows are stacked as
    (metric, value) and folded into one row by a single aggregation, so no source is scanned
    twice and no frames are joined without a key.
    """
    first, last = window_bounds(as_of, days)
    reg = registered_users(users, as_of, days)
    window_h = headers_in_window(headers, as_of, days)
    user_counts = reg.agg(
        F.count(F.lit(1)).cast("double").alias("user_total"),
        F.count_if(F.col("create_date") >= F.to_date(F.lit(first))).cast("double").alias("new_user_count"))
    buyers = window_h.agg(F.count_distinct("user_id").cast("double").alias("order_user_total"),
                          F.sum("total_amount").cast("double").alias("amount"))
    first_orders = (headers.where(F.col("user_id").isNotNull()).groupBy("user_id")
                    .agg(F.min("create_date").alias("first_date")))
    new_buyers = first_orders.agg(
        F.count_if(F.col("first_date").between(first, last)).cast("double").alias("new_order_user_count"))

    def long(df: DataFrame) -> DataFrame:
        return df.select(F.stack(F.lit(len(df.columns)), *[x for c in df.columns for x in (F.lit(c), F.col(c))])
                         .alias("metric", "value"))

    stacked = long(user_counts).unionByName(long(buyers)).unionByName(long(new_buyers))
    wide = stacked.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in
                         ("user_total", "new_user_count", "order_user_total", "new_order_user_count", "amount")])
    return wide.select(
        F.col("user_total").cast("bigint"), F.col("new_user_count").cast("bigint"),
        F.col("order_user_total").cast("bigint"), F.col("new_order_user_count").cast("bigint"),
        F.when(F.col("order_user_total") > 0, F.col("amount") / F.col("order_user_total")).alias("pct"),
    )


def orders_by_area(window_lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct orders per province (null its own group), named from the province table."""
    per = window_lines.groupBy("province_id").agg(F.count_distinct("order_id").alias("orders"))
    names = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"))
    return (per.join(names, per["province_id"] == names["_pid"], "left")
            .select("province_id", "province_name", "orders"))


def lines_with_product(window_lines: DataFrame, skus: DataFrame) -> DataFrame:
    s = skus.select(F.col("id").alias("_sku"), "spu_id", "spu_name", "tm_id", "tm_name", "category3_name")
    return window_lines.join(s, window_lines["sku_id"] == s["_sku"], "inner").drop("_sku")


def orders_by_category(window_lines: DataFrame, skus: DataFrame, num: int = 7) -> DataFrame:
    """Lines per category: the top ``num`` by count (ties by name) and the rest summed as 'other'.

    Categories are ranked after aggregation, so the ranking window sees one row per product
    category (a catalogue dimension, not the order lines). Ranks beyond ``num`` fold into one
    ('other', num + 1) group in the same pass.
    """
    per = (lines_with_product(window_lines, skus).groupBy(F.col("category3_name").alias("category"))
           .agg(F.count(F.lit(1)).alias("lines")))
    ranked = per.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("category"))))
    top = F.col("_rank") <= num
    folded = ranked.select(
        F.when(top, F.col("category")).otherwise(F.lit("other")).alias("category"),
        F.when(top, F.col("_rank")).otherwise(F.lit(num + 1)).cast("int").alias("rank_no"),
        "lines",
    )
    return folded.groupBy("category", "rank_no").agg(F.sum("lines").cast("bigint").alias("lines")).select(
        "category", "lines", "rank_no")


def top_by_orders(window_lines: DataFrame, skus: DataFrame, key: str, name: str, num: int = 7) -> DataFrame:
    """The ``num`` groups of ``key`` with most distinct orders, ties by key; a top-k, not a sort."""
    per = (lines_with_product(window_lines, skus).groupBy(key)
           .agg(F.min(name).alias(name), F.count_distinct("order_id").alias("orders")))
    return per.orderBy(F.col("orders").desc(), F.col(key)).limit(num)

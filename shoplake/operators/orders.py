"""Order headers joined to their lines (the order-wide table and its reconciliation), the
order status moves recorded by header updates, and payment speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.time import text_date, text_epoch_seconds
from shoplake.operators.enrich import with_province, with_user

LINE_COLUMNS = [
    "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
]
HEADER_COLUMNS = [
    "province_id", "order_status", "user_id", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "feight_fee_reduce",
    "expire_time", "refundable_time", "operate_time", "create_date", "create_hour",
]
WIDE_COLUMNS = (
    ["detail_id"] + LINE_COLUMNS + HEADER_COLUMNS
    + ["province_name", "province_area_code", "province_3166_2", "province_iso_code", "user_age", "user_gender"]
)
JOIN_BOUND_SECONDS = 86_400


def pair_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join of lines to their header on ``order_id = id``; the line's times and the header's date.

    Both sides are keyed by order id and spread evenly, so this is a plain shuffle join; a
    line-heavy order only lengthens one key, never one task, once AQE splits large partitions.
    """
    h = headers.select(F.col("id").alias("_hid"), *HEADER_COLUMNS,
                       F.col("create_time").alias("header_create_time"))
    l = lines.select(F.col("id").alias("detail_id"), *LINE_COLUMNS)
    return l.join(h, l["order_id"] == h["_hid"], "inner").drop("_hid")


def order_wide(headers: DataFrame, lines: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per order line joined to its header, province and buyer (age as of the header's date)."""
    pairs = pair_lines(headers, lines)
    wide = with_province(pairs, provinces, F.col("province_id"))
    wide = with_user(wide, users, F.col("user_id"), F.try_to_date(F.col("create_date"), "yyyy-MM-dd"), "detail_id")
    return wide.select(*WIDE_COLUMNS)


def order_pairing(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match of lines to headers: matched pairs, header-only orders and line-only lines."""
    h = headers.select(F.col("id").alias("_hid"), F.col("create_time").alias("_ht"), F.lit(True).alias("_header"))
    l = lines.select(F.col("id").alias("detail_id"), F.col("order_id").alias("_loid"), F.col("create_time").alias("_lt"), F.lit(True).alias("_line"))
    j = h.join(l, h["_hid"] == l["_loid"], "full_outer")
    matched = F.col("_header") & F.col("_line")
    status = F.when(matched, "matched").when(F.col("_header"), "header_only").otherwise("line_only")
    gap = F.when(matched, text_epoch_seconds(F.col("_lt")) - text_epoch_seconds(F.col("_ht")))
    return j.select(
        F.coalesce("_hid", "_loid").alias("order_id"),
        "detail_id", status.alias("status"), gap.cast("bigint").alias("gap_seconds"),
    )


def join_misses(pairing: DataFrame, bound_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Matched lines outside the streaming join's time bound, or with an unreadable time."""
    return pairing.where(
        (F.col("status") == "matched")
        & (F.col("gap_seconds").isNull() | (F.abs("gap_seconds") > bound_seconds))
    ).select("order_id", "detail_id", "gap_seconds")


# order status codes of the shop database and the names the operations dashboard shows
ORDER_STATUS_NAMES = {"1001": "unpaid", "1002": "paid", "1003": "cancelled", "1004": "finished"}


def status_name(code: Column) -> Column:
    """Dashboard name of an order status code; null for codes outside the list."""
    expr = F.lit(None).cast("string")
    for c, name in reversed(ORDER_STATUS_NAMES.items()):
        expr = F.when(code == c, name).otherwise(expr)
    return expr


def status_transitions(routed: DataFrame) -> DataFrame:
    """Order status moves per commit day: (dt, from_status, to_status, from_name, to_name,
    orders, changes).

    An update of an order header records the previous values of the changed columns in
    ``old``; a move is an update whose ``old`` carries a status that differs from the new
    one. Replayed changes count once. ``dt`` is the UTC day of the commit. The aggregation is
    partial on each task, so a day's moves reach the reducers as one row per task and
    transition, whatever share of the orders one user holds.
    """
    status = T.StructType([T.StructField("order_status", T.StringType())])
    updates = (routed.where((F.col("kind") == "fact") & (F.col("table_name") == "order_info")
                            & (F.col("op") == "U") & F.col("is_object"))
               .select("change_seq", "id", "ts", "data", "old").dropDuplicates(["change_seq"]))
    moves = updates.select(
        "change_seq", "id",
        F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")).cast("string").alias("dt"),
        F.from_json("old", status)["order_status"].alias("from_status"),
        F.from_json("data", status)["order_status"].alias("to_status"),
    ).where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
            & (F.col("from_status") != F.col("to_status")))
    return moves.groupBy("dt", "from_status", "to_status").agg(
        F.count_distinct("id").alias("orders"), F.count(F.lit(1)).alias("changes"),
    ).select("dt", "from_status", "to_status", status_name(F.col("from_status")).alias("from_name"),
             status_name(F.col("to_status")).alias("to_name"), "orders", "changes")


def payment_latency(headers: DataFrame, payments: DataFrame, provinces: DataFrame) -> DataFrame:
    """How fast orders are paid, per payment day and order province: (pay_date, province_id,
    province_name, payments, paid_amount, avg_minutes, max_minutes, within_15m, within_60m).

    A payment is matched to its order header by order id; payments of orders whose header never
    arrived are left out. The latency runs from the header's create_time to the payment's
    create_time; where either text is unreadable it is null, which avg and max skip and the
    within counts do not count. ``pay_date`` is the date part of the payment's create_time.
    Both sides are keyed by order id and shuffled once for the join; the aggregate is partial
    per task, and only its rows (days by provinces) meet the province table.
    """
    h = headers.select(F.col("id").alias("order_id"), "province_id", F.col("create_time").alias("order_time"))
    paid = payments.where(F.col("order_id").isNotNull()).join(h, "order_id", "inner")
    seconds = text_epoch_seconds(F.col("create_time")) - text_epoch_seconds(F.col("order_time"))
    per_day = paid.withColumn("_s", seconds).groupBy(
        text_date(F.col("create_time")).alias("pay_date"), "province_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("total_amount").alias("paid_amount"),
        (F.avg("_s") / 60.0).alias("avg_minutes"),
        (F.max("_s") / 60.0).alias("max_minutes"),
        F.count_if(F.col("_s") <= 15 * 60).alias("within_15m"),
        F.count_if(F.col("_s") <= 60 * 60).alias("within_60m"),
    )
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return per_day.join(names, "province_id", "left").select(
        "pay_date", "province_id", "province_name", "payments", "paid_amount", "avg_minutes", "max_minutes",
        "within_15m", "within_60m")


def status_dwell_time(changes: DataFrame) -> DataFrame:
    """How long orders stayed in each status, by the day the stay ended.

    ``changes`` are inserts and updates of order headers (change_seq, id, ts in seconds, data), replays included. Successive
    changes with one status are one stay; it lasts until the first change of the next stay, and the last one is not counted.
    """
    by_order = Window.partitionBy("id").orderBy("change_seq")
    status = F.get_json_object("data", "$.order_status")
    rows = changes.select("change_seq", "id", "ts", status.alias("order_status")).where(
        F.col("id").isNotNull() & F.col("order_status").isNotNull()).dropDuplicates(["change_seq"])
    starts = rows.withColumn("_before", F.lag("order_status").over(by_order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("order_status")))
    stays = starts.withColumn("_end", F.lead("ts").over(by_order)).where(F.col("_end").isNotNull())
    hours = (F.col("_end") - F.col("ts")) / 3600
    return stays.groupBy(F.date_format(F.timestamp_seconds("_end"), "yyyy-MM-dd").alias("dt"), "order_status").agg(
        F.count("*").alias("stays"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))

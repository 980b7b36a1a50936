"""Which page view came last before an order: an as-of join that no busy user slows down.

Views and orders of a user are cut into hours. Inside an hour they are walked in time order; for orders before the
hour's first view, the last view of earlier hours is carried forward over one row for each hour with views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def last_view_before(orders: DataFrame, views: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``orders`` (user_id, ts in ms, and more) with ``view``: log_offset, ts and channel of the user's last view that is not
    later, null without one. ``views`` has user_id, ts, log_offset and channel; of equal times the largest offset counts."""
    bucket = F.floor(F.col("ts") / bucket_ms).alias("bucket")
    view = F.struct("ts", "log_offset", "channel")
    seen = views.where("user_id is not null and ts is not null").select("user_id", bucket, "ts", view.alias("view"), F.lit(None).alias("order"))
    # Orders without a user or a readable time have no view; each is a group of its own.
    matchable = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    placed = orders.where(matchable).select("user_id", bucket, "ts", F.lit(None).alias("view"), F.struct("*").alias("order"))
    # An order stands behind the views of the same millisecond.
    walked = Window.partitionBy("user_id", "bucket").orderBy("ts", F.col("order").isNotNull(), F.col("view.log_offset"))
    inside = seen.union(placed).withColumn("inside", F.last("view", ignorenulls=True).over(walked.rowsBetween(Window.unboundedPreceding, 0)))
    # The last view of a user's hours up to and including this one; an order without a view in its hour takes that of the hours before.
    hours = seen.select("user_id", "bucket", "view").union(placed.select("user_id", "bucket", "view")).groupBy("user_id", "bucket").agg(F.max("view").alias("newest"))
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "bucket", F.max("newest").over(before).alias("earlier"))
    found = inside.where("order is not null").join(hours, ["user_id", "bucket"]).select("order.*", F.coalesce("inside", "earlier").alias("view"))
    return found.unionByName(orders.where(~matchable), allowMissingColumns=True)


def channel_sales(headers: DataFrame, views: DataFrame) -> DataFrame:
    """Orders, buyers and amount per creation day and the channel of the buyer's last page view before the order."""
    orders = headers.select("user_id", "create_date", "total_amount", F.unix_millis(F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss"))).alias("ts"))
    seen = views.select(F.col("user_id").try_cast("bigint").alias("user_id"), "ts", "log_offset", "channel")
    found = last_view_before(orders, seen).withColumn("channel", F.col("view.channel"))
    return found.groupBy("create_date", "channel").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("total_amount").cast("decimal(38,2)").alias("amount"))

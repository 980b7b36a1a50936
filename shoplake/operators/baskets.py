"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An order of more products is compared in parts of about this many, each in its own task.
PART = 500


def common_orders(lines: DataFrame, part: int = PART) -> DataFrame:
    """(sku_id, other_sku_id, orders) of every two different products that share an order, in both directions."""
    baskets = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 1")
    sized = baskets.join(sizes, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Each product stands in one part and meets the order's other products there.
    one = sized.select("order_id", "sku_id", F.pmod(F.xxhash64("sku_id"), F.col("parts")).cast("int").alias("part"))
    all_ = sized.select("order_id", F.col("sku_id").alias("other_sku_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(all_, ["order_id", "part"]).where("sku_id < other_sku_id").groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("orders"))
    mirrored = F.explode(F.array(F.struct("sku_id", "other_sku_id"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"))))
    return pairs.select("orders", mirrored.alias("pair")).select("pair.*", "orders")


def also_bought(lines: DataFrame, num: int = 10) -> DataFrame:
    """For every product the ``num`` others that share most orders with it, and the share of its orders that hold them."""
    first = Window.partitionBy("sku_id").orderBy(F.col("orders").desc(), "other_sku_id")
    top = common_orders(lines).withColumn("rank_no", F.row_number().over(first)).where(F.col("rank_no") <= num)
    own = lines.where("order_id is not null and sku_id is not null").groupBy("sku_id").agg(F.count_distinct("order_id").alias("own_orders"))
    return top.join(own, "sku_id").select("sku_id", F.col("rank_no").cast("int").alias("rank_no"), "other_sku_id", "orders",
                                          (F.col("orders") / F.col("own_orders")).alias("share"))

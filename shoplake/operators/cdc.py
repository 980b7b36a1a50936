"""Change-stream outputs: typed fact tables, keyed dimension snapshots and the typed user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.time import iso_date, text_date, text_hour
from shoplake.functions.values import id_to_long, long_or_zero, money


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


ORDER_INFO = _text_struct(
    "id", "province_id", "order_status", "user_id", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "feight_fee_reduce",
    "expire_time", "refundable_time", "create_time", "operate_time",
)
ORDER_DETAIL = _text_struct(
    "id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
)
USER_INFO = _text_struct(
    "id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender",
    "birthday", "create_time", "operate_time",
)
PAYMENT_INFO = _text_struct("id", "order_id", "user_id", "total_amount", "payment_status", "create_time",
                            "callback_time")
HEADER_AMOUNTS = ("total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                  "original_total_amount", "feight_fee", "feight_fee_reduce")
LINE_AMOUNTS = ("split_total_amount", "split_activity_amount", "split_coupon_amount")


def fact_changes(routed: DataFrame, table_name: str, op: str) -> DataFrame:
    """Routed fact changes of one source table (exact name) and operation, replays removed."""
    return (routed.where((F.col("kind") == "fact") & (F.col("table_name") == table_name) & (F.col("op") == op))
            .select("change_seq", "data").dropDuplicates(["change_seq"]))


def order_header_facts(routed: DataFrame) -> DataFrame:
    """Typed order-header inserts. Amounts default to 0.00; create_date and create_hour come from
    the create_time text with no zone change."""
    h = fact_changes(routed, "order_info", "I").select("change_seq", F.from_json("data", ORDER_INFO).alias("r"))
    return h.select(
        "change_seq",
        id_to_long(F.col("r.id")).alias("id"),
        id_to_long(F.col("r.province_id")).alias("province_id"),
        F.col("r.order_status").alias("order_status"),
        id_to_long(F.col("r.user_id")).alias("user_id"),
        *[money(F.col(f"r.{a}")).alias(a) for a in HEADER_AMOUNTS],
        *[F.col(f"r.{c}").alias(c) for c in ("expire_time", "refundable_time", "create_time", "operate_time")],
        text_date(F.col("r.create_time")).alias("create_date"),
        text_hour(F.col("r.create_time")).alias("create_hour"),
    )


def order_line_facts(routed: DataFrame) -> DataFrame:
    """Typed order-line inserts. sku_num defaults to 0 and amounts to 0.00; names keep case and spaces."""
    d = fact_changes(routed, "order_detail", "I").select("change_seq", F.from_json("data", ORDER_DETAIL).alias("r"))
    return d.select(
        "change_seq",
        id_to_long(F.col("r.id")).alias("id"),
        id_to_long(F.col("r.order_id")).alias("order_id"),
        id_to_long(F.col("r.sku_id")).alias("sku_id"),
        money(F.col("r.order_price")).alias("order_price"),
        long_or_zero(F.col("r.sku_num")).alias("sku_num"),
        F.col("r.sku_name").alias("sku_name"),
        F.col("r.create_time").alias("create_time"),
        *[money(F.col(f"r.{a}")).alias(a) for a in LINE_AMOUNTS],
    )


def payment_facts(routed: DataFrame) -> DataFrame:
    """Typed payment inserts. The amount defaults to 0.00; times stay as text."""
    p = fact_changes(routed, "payment_info", "I").select("change_seq", F.from_json("data", PAYMENT_INFO).alias("r"))
    return p.select(
        "change_seq",
        id_to_long(F.col("r.id")).alias("id"),
        id_to_long(F.col("r.order_id")).alias("order_id"),
        id_to_long(F.col("r.user_id")).alias("user_id"),
        money(F.col("r.total_amount")).alias("total_amount"),
        F.col("r.payment_status").alias("payment_status"),
        F.col("r.create_time").alias("create_time"),
        F.col("r.callback_time").alias("callback_time"),
    )


def headers_and_payments(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order headers and payments, one row per id (the original insert), from one shuffle.

    Both keep the first change per (table, id), so a single window over that key numbers the
    rows of both tables; each output only filters the numbered rows.
    """
    wanted = (F.col("kind") == "fact") & F.col("table_name").isin("order_info", "payment_info") & (F.col("op") == "I")
    keyed = routed.where(wanted).withColumn(
        "_key", F.concat_ws("|", F.col("table_name"), F.coalesce(F.col("id_text"), F.lit(""))))
    first = keyed.withColumn("_first", F.row_number().over(Window.partitionBy("_key").orderBy("change_seq"))).where(
        F.col("_first") == 1)
    return (order_header_facts(first.where(F.col("table_name") == "order_info")),
            payment_facts(first.where(F.col("table_name") == "payment_info")))


def first_version(facts: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per key: the one with the smallest change_seq (the original insert)."""
    w = Window.partitionBy(key).orderBy("change_seq")
    return facts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(dims: DataFrame) -> DataFrame:
    """Of each (dim_table, id) the change with the largest change_seq."""
    w = Window.partitionBy("dim_table", "id").orderBy(F.col("change_seq").desc())
    return dims.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dim_snapshot(routed: DataFrame, deletes: str = "apply") -> DataFrame:
    """Current row of every dimension table, keyed by (upper-case table, id as text).

    The change with the largest change_seq wins. With ``deletes='apply'`` a key whose winner is
    a delete is dropped; with ``'keep'`` the delete's payload stays as the row.
    """
    if deletes not in ("apply", "keep"):
        raise ValueError("deletes must be 'apply' or 'keep'")
    dims = routed.where((F.col("kind") == "dim") & F.col("is_object") & F.col("id_text").isNotNull()).select(
        F.upper("table_name").alias("dim_table"), F.col("id_text").alias("id"), "data", "op", "change_seq")
    latest = latest_per_key(dims)
    if deletes == "apply":
        latest = latest.where(F.col("op") != "D")
    return latest


def user_dimension(snapshot: DataFrame) -> DataFrame:
    """Typed live users from a dimension snapshot with deletes applied."""
    u = snapshot.where((F.col("dim_table") == "USER_INFO") & (F.col("op") != "D")).select(
        "id", "change_seq", F.from_json("data", USER_INFO).alias("r"))
    return u.select(
        id_to_long(F.col("id")).alias("id"),
        *[F.col(f"r.{c}").alias(c) for c in
          ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender")],
        iso_date(F.col("r.birthday")).alias("birthday"),
        F.col("r.create_time").alias("create_time"),
        iso_date(text_date(F.col("r.create_time"))).alias("create_date"),
        F.col("r.operate_time").alias("operate_time"),
        "change_seq",
    )


def order_inputs(routed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers and lines (one row per id, the original insert) and the live user dimension,
    from one pass over the routed changes.

    All three keep one change per key, so they share one shuffle: rows are keyed by
    (kind, upper-case table, id) and numbered in both directions of change_seq by windows over
    that single key. The three outputs only filter the numbered rows, and the filters cannot
    move below the windows, so the change log is scanned, parsed and routed once for all three.
    """
    wanted = (
        ((F.col("kind") == "fact") & F.col("table_name").isin("order_info", "order_detail") & (F.col("op") == "I"))
        | ((F.col("kind") == "dim") & (F.upper("table_name") == "USER_INFO") & F.col("is_object")
           & F.col("id_text").isNotNull())
    )
    keyed = routed.where(wanted).withColumn(
        "_key", F.concat_ws("|", F.col("kind"), F.when(F.col("kind") == "dim", F.upper("table_name")).otherwise(F.col("table_name")), F.coalesce(F.col("id_text"), F.lit(""))))
    keyed = keyed.withColumn("_first", F.row_number().over(Window.partitionBy("_key").orderBy("change_seq")))
    keyed = keyed.withColumn("_last", F.row_number().over(Window.partitionBy("_key").orderBy(F.col("change_seq").desc())))
    facts = keyed.where(F.col("_first") == 1)
    headers = order_header_facts(facts.where(F.col("table_name") == "order_info"))
    lines = order_line_facts(facts.where(F.col("table_name") == "order_detail"))
    dims = keyed.where((F.col("kind") == "dim") & (F.col("_last") == 1)).select(
        F.upper("table_name").alias("dim_table"), F.col("id_text").alias("id"), "data", "op", "change_seq")
    return headers, lines, user_dimension(dims)

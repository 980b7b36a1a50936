"""Streaming order-wide table: headers and lines joined as they arrive, in either order.

Both sides come from the change stream's insert facts and are stored by blocks of order ids. Each micro-batch joins its
new lines and headers to what is stored of their orders, so a pair is found when its second side arrives, however much
later or older that is than other orders, and only blocks with new rows are read. An id that was inserted several times
counts with its first insert, the smallest change_seq. If that one arrives last, its pair is written again; of a line's
rows, ``read_order_wide`` takes the one with the first inserts. What a batch writes lies in folders of its own, so a
re-run replaces it and replayed changes add nothing.

Headers and lines are needed while the other side may still arrive. A block that this run of the stream made is removed
once its newest row was created more than ``retain_days`` before the newest of all; pairs that come together later than
that are left to the reconciliation of headers and lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import cdc
from shoplake.operators.enrich import with_province, with_user
from shoplake.operators.orders import HEADER_COLUMNS, LINE_COLUMNS, WIDE_COLUMNS
from shoplake.sources.db_changes import normalize_changes, route_changes
from shoplake.sources.sinks import exists, folders, insert_batch, read_folders, remove_own

#: Orders are stored in folders of so many consecutive ids.
ORDER_BLOCK = 100_000
#: Of a line's rows the first in this order counts.
VERSION = ["_lseq", "_hseq", "gone"]


def _event_time(text_col: str) -> F.Column:
    return F.try_to_timestamp(F.col(text_col), F.lit("yyyy-MM-dd HH:mm:ss"))


def _order_facts(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of a batch with their creation time and block; a row without a readable time or an order can never pair."""
    headers = cdc.order_header_facts(routed).withColumn("_ht", _event_time("create_time")).select(
        F.col("id").alias("_hid"), F.col("change_seq").alias("_hseq"), *HEADER_COLUMNS, "_ht")
    lines = cdc.order_line_facts(routed).withColumn("_lt", _event_time("create_time")).select(
        F.col("id").alias("detail_id"), F.col("change_seq").alias("_lseq"), *LINE_COLUMNS, "_lt")
    return tuple(side.where(F.col(time).isNotNull() & F.col(order).isNotNull()).withColumn("_block", F.expr(f"{order} div {ORDER_BLOCK}"))
                 for side, time, order in ((headers, "_ht", "_hid"), (lines, "_lt", "order_id")))


def _first(rows: DataFrame, key: str, seq: str) -> DataFrame:
    """Of each id the first insert."""
    return rows.withColumn("_no", F.row_number().over(Window.partitionBy(key).orderBy(seq))).where("_no = 1").drop("_no")


def order_pairs(spark: SparkSession, routed: DataFrame, facts: str, batch_id: int, newest: dict[int, dt.datetime],
                bound: str = "24 hours") -> DataFrame:
    """Store a batch's headers and lines under ``facts``; returns the (line, header) pairs that they complete or change.

    A pair that is too far apart, or that a changed header takes out of a day, is marked as ``gone`` from that day.
    ``newest`` gets the latest creation time of every block with new rows.
    """
    sides = [(side, f"{facts}/{name}", seq) for side, name, seq in zip(_order_facts(routed), ("headers", "lines"), ("_hseq", "_lseq"))]
    new = [insert_batch(spark, side, path, "_block", [seq], batch_id) for side, path, seq in sides]
    times = new[0].select("_block", F.col("_ht").alias("_t")).union(new[1].select("_block", "_lt"))
    blocks = {r[0]: r[1] for r in times.groupBy("_block").agg(F.max("_t")).collect()}
    newest |= {b: max(t, newest.get(b, t)) for b, t in blocks.items()}
    touched = new[0].select(F.col("_hid").alias("_touched")).union(new[1].select("order_id")).distinct()
    headers, lines = (read_folders(spark, path, fresh.schema, "_block", list(blocks)).where(F.col("batch") <= batch_id).join(touched, F.col(key) == F.col("_touched"), "left_semi")
                      for (_, path, _), fresh, key in zip(sides, new, ("_hid", "order_id")))
    headers = headers.drop("_block").withColumnRenamed("batch", "_hbatch")
    known = lines.where(F.col("batch") < batch_id).select(F.col("detail_id").alias("_known")).distinct()
    counted, lines = _first(headers, "_hid", "_hseq"), _first(lines.drop("_block").withColumnRenamed("batch", "_lbatch"), "detail_id", "_lseq")
    gap = F.expr(f"INTERVAL {bound}")
    met = lines.join(counted, F.col("order_id") == F.col("_hid")).withColumn("gone", ~F.col("_lt").between(F.col("_ht") - gap, F.col("_ht") + gap))
    changed = met.where((F.col("_lbatch") == batch_id) | (F.col("_hbatch") == batch_id))
    # only a line that earlier batches had can have a row to take back
    changed = changed.join(known, F.col("detail_id") == F.col("_known"), "left").where("NOT gone OR _known IS NOT NULL").drop("_known")
    later = headers.where(F.col("_hbatch") < batch_id).select(F.col("_hid").alias("_id"), F.col("create_date").alias("_old_date")).distinct()
    left = changed.where(F.col("_hbatch") == batch_id).join(later, F.col("_hid") == F.col("_id")).where(
        ~F.col("_old_date").eqNullSafe(F.col("create_date"))).withColumns({"create_date": F.col("_old_date"), "gone": F.lit(True)})
    return changed.unionByName(left.drop("_id", "_old_date"))


def write_pairs(spark: SparkSession, pairs: DataFrame, out: str, batch_id: int, load_users: Callable[[], DataFrame],
                load_provinces: Callable[[], DataFrame]) -> None:
    """Widen a batch's pairs with the dimensions of this moment and write them by creation day."""
    wide = with_province(pairs, load_provinces(), F.col("province_id"))
    wide = with_user(wide, load_users(), F.col("user_id"), F.try_to_date(F.col("create_date"), "yyyy-MM-dd"), "detail_id")
    rows = wide.select(*WIDE_COLUMNS, *VERSION, F.lit(batch_id).alias("batch"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("create_date", "batch").parquet(out)


def read_order_wide(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The order-wide rows that a stream wrote to ``out``, one for each line."""
    rows = spark.read.schema(f"{schema}, _lseq BIGINT, _hseq BIGINT, gone BOOLEAN").parquet(out)
    return rows.withColumn("_no", F.row_number().over(Window.partitionBy("detail_id").orderBy(*VERSION))).where("_no = 1 AND NOT gone").drop("_no", *VERSION)


def _retire(spark: SparkSession, facts: str, newest: dict[int, dt.datetime], kept: set[int], retain_days: int) -> None:
    """Remove the blocks whose newest row lies more than ``retain_days`` behind the newest of all, but for ``kept``."""
    old = [b for b, t in newest.items() if max(newest.values()) - t > dt.timedelta(days=retain_days)]
    for block in old:
        for side in ("headers", "lines"):
            if block not in kept and exists(spark, path := f"{facts}/{side}/_block={block}"):
                remove_own(spark, path)
        del newest[block]


def start_order_wide_stream(changes: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                            load_users: Callable[[], DataFrame], load_provinces: Callable[[], DataFrame],
                            trigger: dict | None = None, bound: str = "24 hours", retain_days: int = 30) -> StreamingQuery:
    """Keep the order-wide table at ``out`` current; headers and lines are stored beside it, in ``out``_facts."""
    spark = changes.sparkSession
    trigger, facts = trigger or {"processingTime": "5 seconds"}, f"{out}_facts"
    # what earlier runs have stored stays for whoever looks after the storage
    kept = {int(name.removeprefix("_block=")) for side in ("headers", "lines") for name in folders(spark, f"{facts}/{side}") if name.startswith("_block=")}
    newest: dict[int, dt.datetime] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route_changes(normalize_changes(batch), routes).persist()
        try:
            write_pairs(spark, order_pairs(spark, routed, facts, batch_id, newest, bound), out, batch_id, load_users, load_provinces)
        finally:
            routed.unpersist()
        _retire(spark, facts, newest, kept, retain_days)

    return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()

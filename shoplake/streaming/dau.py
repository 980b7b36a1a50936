"""Streaming daily active devices, and the per-hour counts kept beside them.

Rule: an entry view whose event time is more than ``lateness`` behind the largest event time
of every message that arrived before it (smaller log offset) is ignored; otherwise the first
entry view to arrive for a (device, day) becomes that day's row, and later ones never change it.

The running maximum is exact per message, not per micro-batch: inside a batch, offsets are cut
into fixed blocks, each block's maximum is carried forward with a window over the few block
rows, and the rows of a block take a running maximum in offset order; the largest event time
of earlier batches is kept in a small progress folder. The stored DAU table itself is the
"seen" set: a batch only inserts (mid, dt) keys that no other batch has stored, so a replayed or
re-run batch adds nothing. The hours of the inserted rows are counted per batch and added up when
read, so stored days are not counted again. Each batch also records what it saw per event day (page views, entry
views, late entries, device-days) under ``_stage_counts``, replaced if the batch is re-run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.time import utc_day
from shoplake.operators import dau, logsplit
from shoplake.sources.app_log import parse_messages
from shoplake.sources.sinks import insert_batch, staged, write_batch

OFFSET_BLOCK = 10_000
LATENESS_MS = 48 * 3_600_000
#: What the job reads of a parsed message.
MESSAGE_COLUMNS = ["log_offset", "status", "common", "page", "ts"]


def latest_before(messages: DataFrame, prior_max: int | None, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``max_before``: the largest ``ts`` among messages with a smaller log offset (this batch
    and, through ``prior_max``, every earlier one)."""
    m = messages.withColumn("_block", F.floor(F.col("log_offset") / block))
    within = Window.partitionBy("_block").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_in_block", F.max("ts").over(within))
    blocks = m.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_blocks_before", F.max("_block_max").over(earlier)).drop("_block_max")
    m = m.join(blocks, "_block")
    prior = F.lit(prior_max).cast("bigint")
    return m.withColumn("max_before", F.greatest(prior, F.col("_blocks_before"), F.col("_in_block"))).drop(
        "_block", "_in_block", "_blocks_before")


def _prior_max(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    """The largest event time up to the batch before, which recorded it for all batches so far."""
    try:
        p = spark.read.schema("max_ts BIGINT").parquet(f"{progress}/batch={batch_id - 1:012d}")
    except Exception as exc:  # no batch has finished yet
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return p.agg(F.max("max_ts")).first()[0]


def _per_message(rows: DataFrame) -> DataFrame:
    """Rows to join by log offset, never broadcast: offsets and times compress to so few bytes that the planner takes
    millions of them for a small table, which the driver then cannot hold."""
    return rows.hint("merge")


def on_time_entries(parsed: DataFrame, prior_max: int | None, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Entry views of one batch with a ``late`` flag: more than ``lateness_ms`` behind the largest
    event time of every earlier message."""
    stamped = latest_before(parsed.where(F.col("ts").isNotNull()).select("log_offset", "ts").distinct(), prior_max)
    views = logsplit.entry_pages(logsplit.page_view_log(parsed))
    views = views.join(_per_message(stamped.select("log_offset", "max_before")), "log_offset", "left")
    late = F.col("max_before").isNotNull() & (F.col("ts") < F.col("max_before") - lateness_ms)
    return views.withColumn("late", late).drop("max_before")


def dau_batch_rows(entries: DataFrame) -> DataFrame:
    """From a batch's flagged entry views: the on-time ones, first arrival per (mid, dt)."""
    on_time = entries.where(~F.col("late")).drop("late")
    return dau.first_per_day(dau.device_entries(on_time), order=("log_offset",))


def batch_stage_counts(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """What one micro-batch fed the DAU job, per event day: page views, entry views, entry views
    dropped as late, and distinct devices among the on-time entries."""
    views = logsplit.page_view_log(parsed).withColumn("dt", utc_day(F.col("ts")))
    flagged = views.join(_per_message(entries.select("log_offset", "late")), "log_offset", "left")
    return flagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_if(F.col("late").isNotNull()).alias("entry_views"),
        F.count_if(F.col("late")).alias("late_entries"),
        F.count_distinct(F.when(F.col("late") == F.lit(False), F.col("mid"))).alias("device_days"),
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                  load_users: Callable[[], DataFrame], load_provinces: Callable[[], DataFrame]) -> None:
    progress = f"{out}/_progress"
    prior = _prior_max(spark, progress, batch_id)
    with staged(spark, parse_messages(batch).select(*MESSAGE_COLUMNS), out) as parsed:
        entries = on_time_entries(parsed, prior).persist()
        rows = dau.enrich_dau(dau_batch_rows(entries), load_users(), load_provinces()).persist()
        try:
            fresh = insert_batch(spark, rows, f"{out}/dau", "dt", ["mid"], batch_id)
            write_batch(dau.hourly_counts(fresh), f"{out}/dau_hourly", batch_id)
            batch_stage_counts(parsed, entries).write.mode("overwrite").parquet(
                f"{out}/_stage_counts/batch={batch_id:012d}")
            parsed.agg(F.greatest(F.lit(prior).cast("bigint"), F.max("ts")).alias("max_ts")).write.mode("overwrite").parquet(f"{progress}/batch={batch_id:012d}")
        finally:
            rows.unpersist()
            entries.unpersist()


def hourly_devices(spark: SparkSession, out: str) -> DataFrame:
    """(dt, hr, devices) of the stored table, from the counts that each batch wrote."""
    counts = spark.read.schema("dt STRING, hr STRING, devices BIGINT").parquet(f"{out}/dau_hourly")
    return counts.groupBy("dt", "hr").agg(F.sum("devices").alias("devices"))


def start_dau_stream(stream: DataFrame, out: str, checkpoint: str, load_users: Callable[[], DataFrame],
                     load_provinces: Callable[[], DataFrame], trigger: dict | None = None) -> StreamingQuery:
    """Keep ``out/dau`` (partitioned by dt) and ``out/dau_hourly`` current; dimensions are
    re-read for every batch through the two loaders."""
    spark = stream.sparkSession
    trigger = trigger or {"processingTime": "5 seconds"}
    return (stream.writeStream
            .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out, load_users, load_provinces))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())

"""Daily active devices: the first entry view of each device on each UTC day, and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day, utc_hour
from shoplake.operators.enrich import with_province, with_user

DAU_COLUMNS = [
    "mid", "user_id", "province_id", "channel", "is_new", "model", "operate_system", "version_code",
    "brand", "page_id", "page_item", "page_item_type", "during_time", "source_type", "user_gender",
    "user_age", "province_name", "province_iso_code", "province_3166_2", "province_area_code",
    "dt", "hr", "ts",
]


def device_entries(entries: DataFrame) -> DataFrame:
    """Entry views that can count as activity: a device id is present. Adds ``dt`` and ``hr``."""
    return (entries.where(F.col("mid").isNotNull())
            .withColumn("dt", utc_day(F.col("ts"))).withColumn("hr", utc_hour(F.col("ts"))))


def first_per_day(entries: DataFrame, order: tuple[str, ...] = ("ts", "log_offset")) -> DataFrame:
    """One entry view per (mid, dt): the first by ``order``.

    Planned as a window with ``row_number() = 1``, which Spark turns into a partial group limit
    before the shuffle: each map task forwards at most one row per device and day, so a device
    that sends a tenth of all records still lands as a handful of rows on one reducer.
    """
    w = Window.partitionBy("mid", "dt").orderBy(*order)
    return entries.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def enrich_dau(first: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add buyer gender and age (as of the activity day) and the province's attributes."""
    wide = with_user(first, users, F.col("user_id").try_cast("bigint"), F.to_date(F.col("dt")), "mid")
    wide = with_province(wide, provinces, F.col("province_id").try_cast("bigint"))
    return wide.select(*DAU_COLUMNS)


def dau_rows(entries: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """The DAU table: first entry per device and day, widened with user and province."""
    return enrich_dau(first_per_day(device_entries(entries)), users, provinces)


def unseen_device_days(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose (mid, dt) the stored DAU table does not have yet."""
    return rows.join(stored.select("mid", "dt"), ["mid", "dt"], "left_anti")


def dau_total(dau: DataFrame, date: str) -> DataFrame:
    """Active devices on ``date``: one row, 0 when the day has none."""
    return dau.where(F.col("dt") == date).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, date: str) -> DataFrame:
    """Active devices on ``date`` by the hour of their first visit; empty hours absent."""
    return dau.where(F.col("dt") == date).groupBy("hr").agg(F.count(F.lit(1)).alias("devices"))


def hourly_counts(dau_rows_: DataFrame) -> DataFrame:
    """Devices per (dt, hr) of their first visit; hours without devices are absent."""
    return dau_rows_.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 hours '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))


def dau_realtime(spark: SparkSession, dau: DataFrame, date: str) -> DataFrame:
    """24 rows: devices per hour on ``date`` and on the day before, and the day's total.

    Both days come from one scan; the hour frame is joined to at most 24 counted rows, and the
    total is the sum of today's hours over those 24 rows (a window over a frame that never
    holds more than 24 rows), so the DAU rows are computed once.
    """
    prev = F.date_sub(F.to_date(F.lit(date)), 1).cast("string")
    counts = (dau.where(F.col("dt").isin(F.lit(date), prev))
              .groupBy("hr").agg(F.count_if(F.col("dt") == date).alias("today"),
                                 F.count_if(F.col("dt") == prev).alias("yesterday")))
    day = (hours_of_day(spark).join(counts, "hr", "left")
           .select("hr", F.coalesce("today", F.lit(0)).cast("bigint").alias("today"),
                   F.coalesce("yesterday", F.lit(0)).cast("bigint").alias("yesterday")))
    return day.withColumn("total", F.sum("today").over(Window.partitionBy()).cast("bigint"))


def stage_counts(page_views: DataFrame) -> DataFrame:
    """Per event day: page views, entry views, and distinct devices among the entries."""
    v = page_views.withColumn("dt", utc_day(F.col("ts")))
    entry = F.col("last_page_id").isNull()
    return v.groupBy("dt").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_if(entry).alias("entry_views"),
        F.count_distinct(F.when(entry, F.col("mid"))).alias("device_days"),
    )


def approx_devices_by_day(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per day with HyperLogLog++ sketches (relative error ``rsd``).

    Sketches merge map-side, so copies of a message need no de-duplicating shuffle first.
    """
    return (device_entries(entries).groupBy("dt")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices")))

"""How devices use the app over days: retention of new devices, and the app's health by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.time import in_window, utc_day, window_bounds
from shoplake.operators.logsplit import start_log


def device_retention(days_seen: DataFrame, as_of: str, days: int) -> DataFrame:
    """Of the devices first seen on a day of the window, how many are active on each later day.

    ``days_seen`` has a row (mid, dt) or more for each active day. A device's days are the bits of one number, so
    devices with the same days are counted together and every cohort is read off these few counts.
    """
    first, _ = window_bounds(as_of, days)
    day = F.date_diff(F.to_date("dt"), F.lit(first).cast("date"))
    devices = days_seen.where(in_window(F.col("dt"), as_of, days)).groupBy("mid").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), day)).alias("seen"))
    patterns = devices.groupBy("seen").agg(F.count("*").alias("devices"))
    active = F.filter(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.call_function("getbit", F.col("seen"), d) == 1)
    later = patterns.select("devices", F.array_min(active).alias("cohort"), F.explode(active).alias("day"))
    counts = later.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_no")).agg(F.sum("devices").alias("devices"))
    # Day 0 holds the whole cohort; a cohort has as many rows as the window has days at most.
    sized = counts.withColumn("cohort_size", F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("cohort")))
    return sized.select(F.date_add(F.lit(first).cast("date"), F.col("cohort")).cast("string").alias("cohort_dt"), "day_no", "devices", "cohort_size",
                        (100.0 * F.col("devices") / F.col("cohort_size")).alias("pct"))


def app_health(parsed: DataFrame) -> DataFrame:
    """Per event day and app version: devices, errors, devices with errors, launches and their mean and 95th percentile loading time.

    The percentile is exact: equal loading times are counted, and the counts are added up in order.
    """
    version = F.col("common.vc").alias("version_code")
    messages = parsed.where(F.col("status").isin("ok", "error")).select(
        "log_offset", utc_day(F.col("ts")).alias("dt"), version, F.col("common.mid").alias("mid"), (F.col("status") == "error").cast("int").alias("error")).dropDuplicates(["log_offset"])
    per_device = messages.groupBy("dt", "version_code", "mid").agg(F.sum("error").alias("errors"))
    use = per_device.groupBy("dt", "version_code").agg(
        F.count("mid").alias("devices"), F.sum("errors").alias("errors"), F.count(F.when(F.col("errors") > 0, F.col("mid"))).alias("error_devices"))

    times = start_log(parsed).groupBy(utc_day(F.col("ts")).alias("dt"), "version_code", "loading_time_ms").agg(F.count("*").alias("n"))
    measured = F.when(F.col("loading_time_ms") > 0, F.col("n"))
    group = Window.partitionBy("dt", "version_code")
    ranked = times.withColumn("up_to", F.sum(measured).over(group.orderBy("loading_time_ms"))).withColumn("all", F.sum(measured).over(group))
    enough = (F.col("loading_time_ms") > 0) & (100 * F.col("up_to") >= 95 * F.col("all"))
    launches = ranked.groupBy("dt", "version_code").agg(
        F.sum("n").alias("launches"), (F.sum(F.col("loading_time_ms") * measured) / F.sum(measured)).alias("avg_loading_ms"),
        F.min(F.when(enough, F.col("loading_time_ms"))).alias("p95_loading_ms"))
    launches = launches.select(F.col("dt").alias("_dt"), F.col("version_code").alias("_version"), "launches", "avg_loading_ms", "p95_loading_ms")
    same = use["dt"].eqNullSafe(launches["_dt"]) & use["version_code"].eqNullSafe(launches["_version"])
    return use.join(launches, same, "left").select(
        "dt", "version_code", "devices", "errors", "error_devices", F.coalesce("launches", F.lit(0).cast("bigint")).alias("launches"), "avg_loading_ms", "p95_loading_ms")

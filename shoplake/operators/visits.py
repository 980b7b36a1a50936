"""Visits: each device's page views split at entry views, and the traffic reports built on them.

A visit starts at an entry view (no previous page) and holds every later view of the device up
to the next entry; views before a device's first entry belong to no visit. Numbering views and
entries per device needs an order over all of a device's views, which a plain window would
sort in one task per device. One device can send a tenth of all records, so the order is built
in two levels instead: views are numbered inside (device, minute) groups, bucket totals
are carried forward with a window over the few bucket rows of each device, and the two are
added. No group larger than one device-bucket is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day

# views are numbered inside (device, minute) groups: small enough for the busiest device
BUCKET_MS = 60_000
# what the visit reports read of a page view, beside its log offset
VIEW_COLUMNS = ["mid", "ts", "page_id", "last_page_id", "during_time", "is_new", "channel"]
VISIT_COLUMNS = ["mid", "visit_no", "start_ts", "end_ts", "pages", "duration_ms", "entry_page", "exit_page",
                 "is_new", "channel", "dt"]


def number_views(views: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``view_no`` (1-based position among the device's views, by ts then log_offset),
    ``visit_no`` (entries so far, 0 before the first) and ``entry_view_no`` (view_no of the
    visit's entry view, null before the first entry)."""
    v = (views.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
         .withColumn("_bucket", F.floor(F.col("ts") / bucket_ms))
         .withColumn("_entry", F.col("last_page_id").isNull().cast("int")))
    local = Window.partitionBy("mid", "_bucket").orderBy("ts", "log_offset")
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = (v.withColumn("_rank", F.row_number().over(local))
         .withColumn("_entries", F.sum("_entry").over(running))
         .withColumn("_last_entry_rank", F.max(F.when(F.col("_entry") == 1, F.col("_rank"))).over(running)))

    buckets = v.groupBy("mid", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_entry").alias("_n_entries"),
        F.max(F.when(F.col("_entry") == 1, F.col("_rank"))).alias("_bucket_last_entry"),
    )
    before = Window.partitionBy("mid").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("_views_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_entries_before", F.coalesce(F.sum("_n_entries").over(before), F.lit(0)))
               .withColumn("_last_entry_abs", F.col("_views_before") + F.col("_bucket_last_entry")))
    buckets = buckets.withColumn("_entry_before", F.max("_last_entry_abs").over(before)).select(
        "mid", "_bucket", "_views_before", "_entries_before", "_entry_before")

    numbered = v.join(buckets, ["mid", "_bucket"], "inner")
    return (numbered
            .withColumn("view_no", (F.col("_views_before") + F.col("_rank")).cast("bigint"))
            .withColumn("visit_no", (F.col("_entries_before") + F.col("_entries")).cast("bigint"))
            .withColumn("entry_view_no", F.coalesce(F.col("_views_before") + F.col("_last_entry_rank"),
                                                    F.col("_entry_before")).cast("bigint"))
            .drop("_bucket", "_entry", "_rank", "_entries", "_last_entry_rank", "_views_before",
                  "_entries_before", "_entry_before"))


def visit_views(views: DataFrame) -> DataFrame:
    """Views that belong to a visit, with ``step`` (1-based position inside the visit)."""
    n = number_views(views).where(F.col("visit_no") > 0)
    return n.withColumn("step", F.col("view_no") - F.col("entry_view_no") + 1)


def sessions(views: DataFrame) -> DataFrame:
    """One row per (mid, visit_no): first and last ts, pages, total duration, entry and exit
    pages, and the entry view's is_new, channel and UTC day."""
    v = visit_views(views)
    visits = v.groupBy("mid", "visit_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("during_time").cast("bigint").alias("duration_ms"),
        F.min_by("page_id", "step").alias("entry_page"),
        F.max_by("page_id", "step").alias("exit_page"),
        F.min_by("is_new", "step").alias("is_new"),
        F.min_by("channel", "step").alias("channel"),
    )
    return visits.withColumn("dt", utc_day(F.col("start_ts"))).select(*VISIT_COLUMNS)


def page_paths(views: DataFrame) -> DataFrame:
    """Counts of consecutive page pairs inside visits, by the step of the first page.

    The next view is found with an equi-join on (mid, view_no + 1), which spreads evenly
    across tasks however many views one device has.
    """
    v = visit_views(views).select("mid", "visit_no", "view_no", "step", "page_id")
    nxt = v.select(F.col("mid").alias("_mid"), F.col("visit_no").alias("_visit"),
                   F.col("view_no").alias("_view"), F.col("page_id").alias("target"))
    pairs = v.join(nxt, (v["mid"] == nxt["_mid"]) & (nxt["_view"] == v["view_no"] + 1)
                   & (nxt["_visit"] == v["visit_no"]), "inner")
    return (pairs.groupBy(F.col("step").cast("bigint").alias("step"), F.col("page_id").alias("source"), "target")
            .agg(F.count(F.lit(1)).alias("value")))


def visit_stats_by_new(visits: DataFrame) -> DataFrame:
    """Per is_new of the entry view: visits, views, devices, bounce rate, mean duration and pages."""
    return visits.groupBy("is_new").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("pages").cast("bigint").alias("views"),
        F.count_distinct("mid").alias("devices"),
        (F.lit(100.0) * F.count_if(F.col("pages") == 1) / F.count(F.lit(1))).alias("bounce_rate"),
        F.avg("duration_ms").cast("double").alias("avg_duration_ms"),
        F.avg("pages").cast("double").alias("avg_pages"),
    )


def bounce_by_channel(visits: DataFrame) -> DataFrame:
    """Per channel of the entry view: visits, one-page visits and their share in percent."""
    return visits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("pages") == 1).alias("bounces"),
    ).withColumn("bounce_rate", F.lit(100.0) * F.col("bounces") / F.col("visits"))


def display_click_through(views: DataFrame, displays: DataFrame) -> DataFrame:
    """Per display type and position: (display_type, pos_id, impressions, clicks, click_rate).

    An impression is a product (sku) display on a page view that belongs to a visit; it counts
    as a click when the same visit later opens that product's detail page. Each visit and
    product keeps only the position of its last detail view, so an impression is compared with
    one row, never with every view of the visit; the join key (device, visit, product) spreads
    the busiest device over its many visits.
    """
    numbered = number_views(views).where(F.col("visit_no") > 0)
    shown = (displays.where((F.col("display_item_type") == "sku_id") & F.col("display_item").isNotNull())
             .select("log_offset", "display_type", F.col("display_pos_id").alias("pos_id"), "display_item")
             .join(numbered.select("log_offset", "mid", "visit_no", "view_no"), "log_offset", "inner"))
    details = (numbered.where((F.col("page_id") == "good_detail") & F.col("page_item").isNotNull())
               .groupBy("mid", "visit_no", F.col("page_item").alias("display_item"))
               .agg(F.max("view_no").alias("_last_detail")))
    flagged = shown.join(details, ["mid", "visit_no", "display_item"], "left").withColumn(
        "_clicked", F.coalesce(F.col("_last_detail") > F.col("view_no"), F.lit(False)))
    return flagged.groupBy("display_type", "pos_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("_clicked").alias("clicks"),
    ).withColumn("click_rate", F.col("clicks") / F.col("impressions"))

"""The log split: one parsed app log fanned out to errors, page views, displays, actions and starts.

Every output takes parsed messages (see ``shoplake.sources.app_log.parse_messages``) and
removes copies of a log offset after narrowing to its own columns, so the de-duplicating
shuffle moves only the columns that output needs, never the raw text of other routes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import utc_day
from shoplake.functions.values import digits_to_long, long_or_zero
from shoplake.sources.app_log import common_columns, page_columns

PAGE_VIEW_COLUMNS = [
    "log_offset", "mid", "user_id", "province_id", "channel", "is_new", "model", "operate_system",
    "version_code", "brand", "page_id", "last_page_id", "page_item", "page_item_type", "during_time",
    "source_type", "ts",
]
ROUTES = ("error", "page", "display", "action", "start")


def error_log(parsed: DataFrame) -> DataFrame:
    """Error records, whole: every message whose ``err`` holds a value, and nothing else gets them."""
    code = F.from_json(F.col("err"), "error_code STRING").getField("error_code")
    return parsed.where(F.col("status") == "error").select(
        "log_offset", "value", digits_to_long(code).alias("error_code"),
        F.col("common.mid").alias("mid"), "ts",
    ).dropDuplicates(["log_offset"])


def _ok_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("status") == "ok") & F.col("page").isNotNull())


def page_view_log(parsed: DataFrame) -> DataFrame:
    """Typed page views: one row per ok message with a page, start or not."""
    return _ok_pages(parsed).select(
        "log_offset", *common_columns(), *page_columns(), "ts",
    ).select(*PAGE_VIEW_COLUMNS).dropDuplicates(["log_offset"])


def _exploded(parsed: DataFrame, array: str) -> DataFrame:
    one_per_message = (
        _ok_pages(parsed).where(F.size(array) > 0)
        .select("log_offset", *common_columns(), *page_columns(), array, "ts")
        .dropDuplicates(["log_offset"])
    )
    return one_per_message.select(
        *[c for c in PAGE_VIEW_COLUMNS if c != "ts"], "ts",
        F.posexplode(array).alias("_pos", "_elem"),
    ).withColumn("elem_no", (F.col("_pos") + 1).cast("int"))


def display_log(parsed: DataFrame) -> DataFrame:
    """One row per display of an ok page record, with its position and the page context."""
    e = _exploded(parsed, "displays")
    return e.select(
        "log_offset", "elem_no", *PAGE_VIEW_COLUMNS[1:-1],
        F.col("_elem.display_type").alias("display_type"),
        F.col("_elem.item").alias("display_item"),
        F.col("_elem.item_type").alias("display_item_type"),
        F.col("_elem.order").alias("display_order"),
        F.col("_elem.pos_id").alias("display_pos_id"),
        "ts",
    )


def action_log(parsed: DataFrame) -> DataFrame:
    """One row per action of an ok page record; keeps the action's own time and the record's."""
    e = _exploded(parsed, "actions")
    return e.select(
        "log_offset", "elem_no", *PAGE_VIEW_COLUMNS[1:-1],
        F.col("_elem.action_id").alias("action_id"),
        F.col("_elem.item").alias("action_item"),
        F.col("_elem.item_type").alias("action_item_type"),
        digits_to_long(F.col("_elem.ts")).alias("action_ts"),
        "ts",
    )


def start_log(parsed: DataFrame) -> DataFrame:
    """App launches: one row per ok message with a start block, whether or not it has a page."""
    return parsed.where((F.col("status") == "ok") & F.col("start").isNotNull()).select(
        "log_offset", *common_columns(),
        F.col("start.entry").alias("entry"),
        F.col("start.open_ad_id").alias("open_ad_id"),
        long_or_zero(F.col("start.loading_time")).alias("loading_time_ms"),
        long_or_zero(F.col("start.open_ad_ms")).alias("open_ad_ms"),
        long_or_zero(F.col("start.open_ad_skip_ms")).alias("open_ad_skip_ms"),
        "ts",
    ).dropDuplicates(["log_offset"])


def entry_pages(page_views: DataFrame) -> DataFrame:
    """Page views that open a visit: ``last_page_id`` is null. An empty string is not an entry."""
    return page_views.where(F.col("last_page_id").isNull())


def split_routes(parsed: DataFrame) -> dict[str, DataFrame]:
    """All five outputs of the split, keyed by route name."""
    return {
        "error": error_log(parsed),
        "page": page_view_log(parsed),
        "display": display_log(parsed),
        "action": action_log(parsed),
        "start": start_log(parsed),
    }


def route_keys(parsed: DataFrame) -> DataFrame:
    """(route, log_offset, elem_no, ts) of every output row of the split."""
    parts = []
    for route, df in split_routes(parsed).items():
        elem = F.col("elem_no") if route in ("display", "action") else F.lit(None).cast("int")
        parts.append(df.select(F.lit(route).alias("route"), "log_offset", elem.alias("elem_no"), "ts"))
    return reduce(DataFrame.unionByName, parts)


def route_counts(parsed: DataFrame) -> DataFrame:
    """Rows each output of the split receives, per UTC event day of the record."""
    narrow = parsed.select(
        "log_offset", "status", "ts",
        (F.col("page").isNotNull()).alias("has_page"),
        (F.col("start").isNotNull()).alias("has_start"),
        F.size("displays").alias("n_displays"),
        F.size("actions").alias("n_actions"),
    ).where(F.col("status").isin("ok", "error")).dropDuplicates(["log_offset"])
    ok = F.col("status") == "ok"
    per_message = narrow.select(
        utc_day(F.col("ts")).alias("dt"),
        F.when(F.col("status") == "error", 1).otherwise(0).alias("error"),
        F.when(ok & F.col("has_page"), 1).otherwise(0).alias("page"),
        F.when(ok & F.col("has_page"), F.greatest(F.col("n_displays"), F.lit(0))).otherwise(0).alias("display"),
        F.when(ok & F.col("has_page"), F.greatest(F.col("n_actions"), F.lit(0))).otherwise(0).alias("action"),
        F.when(ok & F.col("has_start"), 1).otherwise(0).alias("start"),
    )
    sums = per_message.groupBy("dt").agg(*[F.sum(r).cast("bigint").alias(r) for r in ROUTES])
    stacked = sums.select(
        "dt", F.stack(F.lit(len(ROUTES)), *[x for r in ROUTES for x in (F.lit(r), F.col(r))]).alias("route", "rows"),
    )
    return stacked.where(F.col("rows") > 0)


# the topic each output of the split is published to
LOG_TOPICS = {
    "error": "DWD_ERROR_LOG_TOPIC",
    "page": "DWD_PAGE_LOG_TOPIC",
    "display": "DWD_PAGE_DISPLAY_TOPIC",
    "action": "DWD_PAGE_ACTION_TOPIC",
    "start": "DWD_START_LOG_TOPIC",
}


def split_logs(parsed: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """The whole split in one pass: (topic, log_offset, elem_no, value) for every output row.

    Each record builds the array of everything it publishes (the error record whole; a page
    view; one row per display and per action; a launch) and the array is inlined, so the
    parsed log is scanned once for all five outputs. ``value`` is the row as JSON; null fields
    are left out, as a JSON publisher does. Copies of a log offset are removed on the narrow
    (topic, offset, position) key.
    """
    topics = {**LOG_TOPICS, **(topics or {})}
    ok_page = (F.col("status") == "ok") & F.col("page").isNotNull()
    common = common_columns()
    page = page_columns()
    no_elem = F.lit(None).cast("int")

    def one(route: str, cond, value) -> Column:
        row = F.struct(F.lit(topics[route]).alias("topic"), F.col("log_offset"), no_elem.alias("elem_no"),
                       value.alias("value"))
        return F.when(cond, F.array(row))

    def each(route: str, array: str, fields: list) -> Column:
        def build(elem, i):
            cols = common + page + [f(elem) for f in fields] + [F.col("ts")]
            return F.struct(F.lit(topics[route]).alias("topic"), F.col("log_offset"),
                            (i + 1).cast("int").alias("elem_no"), F.to_json(F.struct(*cols)).alias("value"))
        return F.when(ok_page, F.transform(array, build))

    display_fields = [lambda e: e["display_type"].alias("display_type"), lambda e: e["item"].alias("display_item"),
                      lambda e: e["item_type"].alias("display_item_type"), lambda e: e["order"].alias("display_order"),
                      lambda e: e["pos_id"].alias("display_pos_id")]
    action_fields = [lambda e: e["action_id"].alias("action_id"), lambda e: e["item"].alias("action_item"),
                     lambda e: e["item_type"].alias("action_item_type"),
                     lambda e: digits_to_long(e["ts"]).alias("action_ts")]
    start = F.to_json(F.struct(
        *common, F.col("start.entry").alias("entry"), F.col("start.open_ad_id").alias("open_ad_id"),
        long_or_zero(F.col("start.loading_time")).alias("loading_time_ms"),
        long_or_zero(F.col("start.open_ad_ms")).alias("open_ad_ms"),
        long_or_zero(F.col("start.open_ad_skip_ms")).alias("open_ad_skip_ms"), F.col("ts")))
    parts = [
        one("error", F.col("status") == "error", F.col("value")),
        one("page", ok_page, F.to_json(F.struct(*common, *page, F.col("ts")))),
        each("display", "displays", display_fields),
        each("action", "actions", action_fields),
        one("start", (F.col("status") == "ok") & F.col("start").isNotNull(), start),
    ]
    empty = F.array().cast("array<struct<topic:string,log_offset:bigint,elem_no:int,value:string>>")
    published = F.concat(*[F.coalesce(p, empty) for p in parts])
    return (parsed.where(F.col("status").isin("ok", "error")).select(F.inline(published))
            .dropDuplicates(["topic", "log_offset", "elem_no"]))

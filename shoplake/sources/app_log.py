"""Parsing and validation of landed app messages.

Each message is one JSON record: ``common`` (device and user), ``ts`` (event time, epoch ms),
and optionally ``page`` with ``displays[]`` and ``actions[]``, ``start`` or ``err``. Every leaf
is read as text, so numbers written as strings (and strings written as numbers) survive, and
typing happens afterwards with explicit, lenient rules.

The record is parsed once with the nested schema. Only records whose nesting does not fit it
(an object where text was expected, say) are parsed a second time, field by field, so the
common case pays for one JSON pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.time import utc_day, utc_hour
from shoplake.functions.values import digits_to_long, parse_alone, sole_object


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


COMMON = _text_struct("ar", "uid", "os", "ch", "is_new", "md", "mid", "vc", "ba")
PAGE = _text_struct("page_id", "item", "item_type", "during_time", "last_page_id", "source_type")
DISPLAY = _text_struct("display_type", "item", "item_type", "pos_id", "order")
ACTION = _text_struct("action_id", "item", "item_type", "ts")
START = _text_struct("entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")

NESTED_FIELDS: dict[str, T.DataType] = {
    "common": COMMON,
    "page": PAGE,
    "displays": T.ArrayType(DISPLAY),
    "actions": T.ArrayType(ACTION),
    "start": START,
}
RECORD = T.StructType(
    [T.StructField(n, t) for n, t in NESTED_FIELDS.items()]
    + [T.StructField("err", T.StringType()), T.StructField("ts", T.StringType())]
)
# the same record with every top-level field kept as raw JSON text
FLAT_RECORD = _text_struct(*NESTED_FIELDS, "err", "ts")

# the common block, renamed as the detail tables carry it
COMMON_COLUMNS = {
    "mid": "mid", "user_id": "uid", "province_id": "ar", "channel": "ch", "is_new": "is_new",
    "model": "md", "operate_system": "os", "version_code": "vc", "brand": "ba",
}
PAGE_COLUMNS = {
    "page_id": "page_id", "last_page_id": "last_page_id", "page_item": "item",
    "page_item_type": "item_type", "during_time": "during_time", "source_type": "source_type",
}


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse and classify landed messages, one output row per input row (copies included).

    Adds ``status`` ('ok', 'error' or 'reject'), ``reason`` ('bad_json', 'no_common' or
    'no_ts' for rejects), the parsed blocks ``common``, ``page``, ``displays``, ``actions``,
    ``start``, the raw ``err`` text, and ``ts`` (BIGINT, null when unusable).
    """
    parsed = raw.withColumn("_w", parse_alone(F.col("value"), RECORD)).withColumn("_j", sole_object(F.col("_w")))
    parsed = parsed.withColumn("_g", F.when(F.col("_j").isNull() & F.col("value").rlike(r"\}\s*$"), parse_alone(F.col("value"), FLAT_RECORD)))
    parsed = parsed.withColumn("_f", sole_object(F.col("_g"))).withColumn("_refit", F.col("_f").isNotNull())
    parsed = parsed.withColumn("_object", F.col("_j").isNotNull() | F.col("_refit"))

    def field(name: str) -> Column:
        dtype = NESTED_FIELDS[name]
        opener = "[" if isinstance(dtype, T.ArrayType) else "{"
        raw_text = F.col(f"_f.{name}")
        again = F.when(F.ltrim(raw_text).startswith(opener), F.from_json(raw_text, dtype))
        return F.when(F.col("_refit"), again).otherwise(F.col(f"_j.{name}"))

    def text(name: str) -> Column:
        return F.when(F.col("_refit"), F.col(f"_f.{name}")).otherwise(F.col(f"_j.{name}"))

    parsed = parsed.select(
        *raw.columns, "_object",
        *[F.when(F.col("_object"), field(n)).alias(n) for n in NESTED_FIELDS],
        F.when(F.col("_object"), text("err")).alias("err"),
        F.when(F.col("_object"), digits_to_long(text("ts"))).alias("ts"),
    )
    status = (
        F.when(~F.col("_object"), "reject")
        .when(F.col("err").isNotNull(), "error")
        .when(F.col("common").isNull() | F.col("ts").isNull(), "reject")
        .otherwise("ok")
    )
    reason = (
        F.when(~F.col("_object"), "bad_json")
        .when(F.col("err").isNotNull(), None)
        .when(F.col("common").isNull(), "no_common")
        .when(F.col("ts").isNull(), "no_ts")
    )
    # as a generated row: a filter on parsed columns stays above it, where it would otherwise parse the text again per column
    row = F.struct(*NESTED_FIELDS, "err", "ts", status.alias("status"), reason.cast("string").alias("reason"))
    return parsed.select(*raw.columns, F.inline(F.array(row)))


def with_event_day(df: DataFrame) -> DataFrame:
    """Add ``dt`` (UTC date, yyyy-MM-dd) and ``hr`` (two-digit UTC hour) of ``ts``."""
    return df.withColumn("dt", utc_day(F.col("ts"))).withColumn("hr", utc_hour(F.col("ts")))


def common_columns() -> list[Column]:
    return [F.col(f"common.{src}").alias(dst) for dst, src in COMMON_COLUMNS.items()]


def page_columns() -> list[Column]:
    cols = []
    for dst, src in PAGE_COLUMNS.items():
        c = F.col(f"page.{src}")
        if dst == "during_time":
            c = F.coalesce(digits_to_long(c), F.lit(0).cast("bigint"))
        cols.append(c.alias(dst))
    return cols


def message_status(parsed: DataFrame) -> DataFrame:
    """One row per message with its classification columns (and any others ``parsed`` carries),
    copies of an offset removed."""
    extra = [c for c in parsed.columns if c not in ("log_offset", "recv_time", "status", "reason", "ts")]
    return with_event_day(parsed).select(
        "log_offset", "recv_time", "status", "reason",
        F.col("common.mid").alias("mid"), F.col("common.uid").alias("user_id"),
        "ts", "dt", "hr", *extra,
    ).dropDuplicates(["log_offset"])

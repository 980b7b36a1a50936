"""The history of the user dimension: every version of a user with its period of validity.

The table keeps all changes of a user with their periods, also deletes and changes that a later one of the same second
replaced. A change that lands late can bring such a period back, so periods are worked out again from all changes of the
users concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.time import iso_date
from shoplake.functions.values import id_to_long
from shoplake.operators.cdc import USER_INFO

TEXTS = ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "gender")
HISTORY_COLUMNS = ["id", "valid_from", "valid_to", *TEXTS, "birthday", "create_time", "operate_time", "change_seq"]
#: Users are stored in folders by a hash of their id; a merge rewrites the folders of the users that changed.
USER_BLOCKS = 64


def user_changes(routed: DataFrame) -> DataFrame:
    """Typed changes of users, deletes included, with an open period each."""
    users = routed.where((F.col("kind") == "dim") & (F.upper("table_name") == "USER_INFO") & F.col("is_object") & F.col("id_text").isNotNull())
    parsed = users.select("id_text", "change_seq", "op", F.timestamp_seconds("ts").alias("changed"), F.from_json("data", USER_INFO).alias("r"))
    return parsed.select(
        F.pmod(F.xxhash64("id_text"), F.lit(USER_BLOCKS)).cast("int").alias("block"), "id_text", "op", "changed", id_to_long(F.col("id_text")).alias("id"),
        F.col("changed").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *[F.col(f"r.{c}").alias(c) for c in TEXTS],
        iso_date(F.col("r.birthday")).alias("birthday"), F.col("r.create_time").alias("create_time"), F.col("r.operate_time").alias("operate_time"), "change_seq")


def with_periods(changes: DataFrame) -> DataFrame:
    """Each change once, with its period: from the latest commit time so far, as clocks can step back, to the next change's."""
    in_order = Window.partitionBy("id_text").orderBy("change_seq")
    started = changes.dropDuplicates(["id_text", "change_seq"]).withColumn("valid_from", F.max("changed").over(in_order))
    return started.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(*changes.columns)


def user_history(stored: DataFrame) -> DataFrame:
    """The versions that were valid for some time: no deletes, and of several changes in one second the last."""
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return stored.where((F.col("op") != "D") & lasting).select(*HISTORY_COLUMNS)

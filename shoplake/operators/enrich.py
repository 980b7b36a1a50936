"""Dimension lookups that widen detail rows with user and province attributes.

Both are left joins: a missing user, province or birthday leaves nulls and the row stays.
Neither side is hinted: the province table is tiny and is broadcast once the planner has seen
its size, while the user dimension grows with the business, so adaptive execution chooses
between a broadcast and a sort-merge join, and splits a hot user's partition if one buyer
dominates. Rows without a user are many; each gets a key of its own that no user has, so that they
do not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import completed_years


def with_user(df: DataFrame, users: DataFrame, user_key: Column, as_of: Column, row_key: str) -> DataFrame:
    """Add ``user_gender`` and ``user_age`` (completed years from birthday to ``as_of``).

    ``row_key`` names a column with many values, by which rows without a user are spread.
    """
    u = users.where(F.col("id").isNotNull()).select(F.col("id").cast("string").alias("_uid"), F.col("gender").alias("_gender"), F.col("birthday").alias("_bday"))
    no_user = F.concat(F.lit("none "), F.coalesce(F.col(row_key).cast("string"), F.lit("")))
    joined = df.withColumn("_ukey", F.coalesce(user_key.cast("string"), no_user)).join(u, F.col("_ukey") == F.col("_uid"), "left")
    return (joined.withColumn("user_gender", F.col("_gender"))
            .withColumn("user_age", completed_years(F.col("_bday"), as_of))
            .drop("_ukey", "_uid", "_gender", "_bday"))


def with_province(df: DataFrame, provinces: DataFrame, province_key: Column) -> DataFrame:
    """Add the province's name, ISO code, ISO 3166-2 code and area code."""
    p = provinces.select(
        F.col("id").alias("_pid"), F.col("name").alias("province_name"),
        F.col("iso_code").alias("province_iso_code"), F.col("iso_3166_2").alias("province_3166_2"),
        F.col("area_code").alias("province_area_code"),
    )
    return (df.withColumn("_pkey", province_key).join(p, F.col("_pkey") == F.col("_pid"), "left")
            .drop("_pkey", "_pid"))

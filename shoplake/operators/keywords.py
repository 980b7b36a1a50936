"""What users search for, and whether the shop has it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import tokenize
from shoplake.operators.visits import number_views


def clean_keyword(text: Column) -> Column:
    """Lower case, one space for each run of white space and none at the edges; full-width letters stay as they are."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def matching_products(keywords: DataFrame, products: DataFrame) -> DataFrame:
    """(keyword, products): how many ``products`` (id, sku_name) hold all tokens of each of the distinct ``keywords``.

    An inverted index lists the products of every token. A keyword is looked up by its rarest token only, and the
    products found there are tested for the others. Keywords without a match are left out.
    """
    names = products.select("id", F.array_distinct(tokenize(F.col("sku_name"))).alias("name_tokens"))
    index = names.select(F.explode("name_tokens").alias("token"), "id", "name_tokens")
    lengths = index.groupBy("token").agg(F.count("*").alias("n"))
    wanted = keywords.select("keyword", F.array_distinct(tokenize(F.col("keyword"))).alias("tokens"))
    # A token that no product has sorts first, as rarest, and finds nothing.
    rarest = wanted.select("keyword", F.explode("tokens").alias("token")).join(lengths, "token", "left").groupBy("keyword").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest"))
    looked_up = wanted.join(rarest, "keyword").select("keyword", "tokens", F.col("rarest.token").alias("token"))
    found = looked_up.join(index, "token").where(F.size(F.array_except("tokens", "name_tokens")) == 0)
    return found.groupBy("keyword").agg(F.count("*").alias("products"))


def search_keywords(views: DataFrame, products: DataFrame) -> DataFrame:
    """Per keyword: searches, devices, searches with a product page later in the same visit, and matching products.

    ``views`` is read several times, so it should be stored.
    """
    searches = views.where((F.col("page_item_type") == "keyword") & F.col("page_item").isNotNull()).select(
        "log_offset", "mid", clean_keyword(F.col("page_item")).alias("keyword"))
    numbered = number_views(views).where("visit_no > 0")
    details = numbered.where(F.col("page_id") == "good_detail").groupBy("mid", "visit_no").agg(F.max("view_no").alias("last_detail"))
    opened = numbered.where((F.col("page_item_type") == "keyword") & F.col("page_item").isNotNull()).join(details, ["mid", "visit_no"]).where(
        "last_detail > view_no").select("log_offset", F.lit(1).alias("opened"))
    counts = searches.join(opened, "log_offset", "left").groupBy("keyword").agg(
        F.count("*").alias("searches"), F.count_distinct("mid").alias("devices"), F.count("opened").alias("opened"))
    found = matching_products(counts.select("keyword"), products)
    return counts.join(found, "keyword", "left").withColumn("products", F.coalesce("products", F.lit(0).cast("bigint")))

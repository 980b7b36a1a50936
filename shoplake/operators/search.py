"""Keyword search over order lines and documents: matching, BM25 relevance, paging and highlights.

Query texts are parameters. Their tokens are built with the same column expression as the
documents' tokens and folded to constants by the optimizer, so matching runs as generated code
over each row's token array with no per-row Python. Corpus statistics (row count, mean length,
document frequency of each query token) come from aggregations over the searched rows, never
from a sample or a capped scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import contains_all, contains_any, highlight, query_tokens, term_count, tokenize

# BM25 term-frequency saturation and length normalisation
BM25_K1 = 1.2
BM25_B = 0.75
# age bands of the spend report: label, lowest age, highest age (inclusive)
AGE_BANDS = (("20岁以下", None, 19), ("20到29岁", 20, 29), ("30岁以上", 30, None))
# dashboard labels of the gender codes
GENDER_LABELS = {"F": "女", "M": "男"}


def with_tokens(df: DataFrame, text_col: str, out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokenize(F.col(text_col)))


def match_all_terms(df: DataFrame, text_col: str, text: str) -> DataFrame:
    """Rows whose ``text_col`` holds every distinct token of ``text``, in any order."""
    return df.where(contains_all(tokenize(F.col(text_col)), query_tokens(text)))


def match_any_term(df: DataFrame, text_col: str, text: str) -> DataFrame:
    """Rows whose ``text_col`` shares at least one token with ``text``."""
    return df.where(contains_any(tokenize(F.col(text_col)), query_tokens(text)))


def bm25_scores(corpus: DataFrame, key: str, text_col: str, text: str, with_total: bool = False) -> DataFrame:
    """BM25 score of every corpus row holding all distinct query tokens: (key, score).

    score = sum over query tokens q of idf(q) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len)),
    idf(q) = ln(1 + (N - n + 0.5) / (n + 0.5)). Per-token statistics are one small aggregation
    over (row, query token) pairs; they are joined back on the token position. With
    ``with_total`` every row also carries ``total``, the number of matching rows, taken from the
    same aggregation instead of a second pass over the corpus.
    """
    q = query_tokens(text)
    rows = corpus.select(F.col(key), tokenize(F.col(text_col)).alias("_tokens"))
    rows = rows.select(key, "_tokens", F.size("_tokens").alias("_len"),
                       contains_all(F.col("_tokens"), q).alias("_match"))
    per_term = rows.select(key, "_len", "_match", F.posexplode(q).alias("_pos", "_term"), "_tokens")
    per_term = per_term.withColumn("_tf", term_count(F.col("_tokens"), F.col("_term"))).drop("_tokens")
    stats = per_term.groupBy("_pos").agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.avg("_len").alias("_avg_len"),
        F.count_if(F.col("_tf") > 0).alias("_df"),
        F.count_if(F.col("_match")).alias("_matches"),
    )
    idf = F.log(1 + (F.col("_n_rows") - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("_len") / F.col("_avg_len"))
    term_score = idf * F.col("_tf") * (BM25_K1 + 1) / (F.col("_tf") + norm)
    # one row per query token, so its size is bounded by the query
    matched = per_term.where("_match").join(F.broadcast(stats), "_pos")
    aggs = [F.sum(term_score).alias("score")]
    if with_total:
        aggs.append(F.max("_matches").alias("total"))
    return matched.groupBy(key).agg(*aggs)


def matching_lines(wide: DataFrame, item_name: str, date: str) -> DataFrame:
    """Order-wide rows of ``date`` whose sku_name holds every token of ``item_name``."""
    day = wide.where(F.col("create_date") == date)
    return match_all_terms(day, "sku_name", item_name)


def spend_by_age(matches: DataFrame, k: int = 100) -> DataFrame:
    """Lines and spend per buyer age, for the ``k`` ages with most lines (ties by smaller age)."""
    per = (matches.where(F.col("user_age").isNotNull()).groupBy("user_age")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("split_total_amount").cast("decimal(38,2)").alias("amount")))
    return per.orderBy(F.col("lines").desc(), F.col("user_age")).limit(k)


def spend_by_gender(matches: DataFrame, k: int = 100) -> DataFrame:
    """Spend per buyer gender for the ``k`` genders with most lines, labelled for the dashboard."""
    per = (matches.where(F.col("user_gender").isNotNull()).groupBy("user_gender")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("split_total_amount").cast("decimal(38,2)").alias("value")))
    top = per.orderBy(F.col("lines").desc(), F.col("user_gender")).limit(k)
    label = F.col("user_gender")
    for code, text in reversed(GENDER_LABELS.items()):
        label = F.when(F.col("user_gender") == code, F.lit(text)).otherwise(label)
    return top.select(label.alias("name"), "value")


def _band_test(age: Column, low: int | None, high: int | None) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (age >= low)
    if high is not None:
        cond = cond & (age <= high)
    return cond


def spend_by_age_band(age_groups: DataFrame) -> DataFrame:
    """Regroup per-age spend into three bands; three rows (zeros included) when any group exists."""
    zero = F.lit(0).cast("decimal(38,2)")
    sums = age_groups.agg(
        F.count(F.lit(1)).alias("_groups"),
        *[F.coalesce(F.sum(F.when(_band_test(F.col("user_age"), lo, hi), F.col("amount"))), zero)
          .cast("decimal(38,2)").alias(f"b{i}") for i, (_, lo, hi) in enumerate(AGE_BANDS)],
    ).where(F.col("_groups") > 0)
    return sums.select(F.stack(F.lit(len(AGE_BANDS)),
                               *[x for i, (label, _, _) in enumerate(AGE_BANDS) for x in (F.lit(label), F.col(f"b{i}"))])
                       .alias("name", "value"))


def paginate(df: DataFrame, order: list[Column], page_no: int = 1, page_size: int = 20) -> DataFrame:
    """Rows ``(page_no - 1) * page_size + 1`` to ``page_no * page_size`` in ``order``; a top-k plan."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size must be at least 1")
    return df.orderBy(*order).offset((page_no - 1) * page_size).limit(page_size)


def detail_by_item(wide: DataFrame, item_name: str, date: str, page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One page of matching lines by relevance (score rounded to 6 places, then detail_id), with
    the keyword highlighted in sku_name and the total number of matches on every row."""
    day = wide.where(F.col("create_date") == date)
    scores = (bm25_scores(day, "detail_id", "sku_name", item_name, with_total=True)
              .withColumn("_score", F.round("score", 6)))
    page_keys = paginate(scores, [F.col("_score").desc(), F.col("detail_id")], page_no, page_size)
    # only the page's keys travel back to fetch the display columns
    page = day.join(page_keys.select("detail_id", "total", "_score"), "detail_id", "inner")
    return page.orderBy(F.col("_score").desc(), "detail_id").select(
        "detail_id", "create_time", "order_price", "province_name",
        highlight(F.col("sku_name"), query_tokens(item_name)).alias("sku_name"),
        "sku_num", "total_amount", "user_age", "user_gender", F.col("total").cast("bigint").alias("total"),
    )


def search_documents(docs: DataFrame, text: str, min_score: float, page_no: int = 1, page_size: int = 1) -> DataFrame:
    """Documents whose name shares a token with ``text`` and whose score is at least ``min_score``,
    best score first (then doc_id), one page, with highlights and the total match count."""
    hits = match_any_term(docs.where(F.col("score").isNotNull() & (F.col("score") >= min_score)), "name", text)
    page = paginate(hits, [F.col("score").desc(), F.col("doc_id")], page_no, page_size)
    total = hits.agg(F.count(F.lit(1))).scalar()
    return page.select("doc_id", "name", "score", highlight(F.col("name"), query_tokens(text)).alias("name_highlight"),
                       total.alias("total"))


def avg_score_by_actor(docs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` actor names by the mean score of the documents listing them, with document counts.

    Names are exact text; a document counts once per name. The aggregation combines map-side,
    so an actor listed on many documents stays cheap.
    """
    per_doc = docs.select("doc_id", "score", F.explode(F.array_distinct(
        F.filter(F.transform("actor_list", lambda a: a["name"]), lambda n: n.isNotNull()))).alias("actor_name"))
    per = per_doc.groupBy("actor_name").agg(F.count(F.lit(1)).alias("docs"), F.avg("score").alias("avg_score"))
    return per.orderBy(F.col("avg_score").desc_nulls_last(), F.col("actor_name")).limit(k)


def docs_by_actor_name(docs: DataFrame, actor_name: str) -> DataFrame:
    """Documents listing an actor by exactly this name, once each."""
    return docs.where(F.exists("actor_list", lambda a: a["name"] == F.lit(actor_name))).select("doc_id", "name", "score")


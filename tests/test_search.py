"""Tokens, keyword matching, highlighting, BM25 relevance and the keyword reports, checked
against small hand-made rows and against a brute-force computation in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import regex
from pyspark.sql import functions as F

from shoplake.functions.text import highlight, query_tokens, tokenize
from shoplake.operators import search
from shoplake.plans import changes, documents
from shoplake.plans import search as search_jobs
from shoplake.sources.tables import read_table

PY_TOKEN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def py_tokens(text):
    return PY_TOKEN.findall(text.lower()) if text else []


def tokens_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    return [r.tok for r in df.select("i", tokenize(F.col("t")).alias("tok")).orderBy("i").collect()]


def test_tokenize_cases(spark):
    # product names made up for the test, with odd case, width and spacing
    got = tokens_of(spark, ["小米10 Pro手机", "ＷＩＤＧＥＴ  Red", "  Red  Widget ", "", None, "x_y-z", "Sea, Red!"])
    assert got == [
        ["小", "米", "10", "pro", "手", "机"],
        ["ｗｉｄｇｅｔ", "red"],
        ["red", "widget"],
        [], [],
        ["x", "y", "z"],
        ["sea", "red"],
    ]


def test_tokens_match_python_on_product_names(spark, sf001):
    rows = read_table(spark, sf001, "sku_info").select("sku_name", tokenize(F.col("sku_name")).alias("t")).collect()
    assert rows
    for r in rows:
        assert r.t == py_tokens(r.sku_name)


def test_match_all_and_any_terms(spark):
    # made-up names: all-terms needs every query token, any-term one of them
    names = ["Sea, Red", "red river", "bored seal", "小米10 Pro手机", "小米电视"]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    all_terms = {r.name for r in search.match_all_terms(df, "name", "red sea").collect()}
    any_term = {r.name for r in search.match_any_term(df, "name", "red sea").collect()}
    phone = {r.name for r in search.match_all_terms(df, "name", "小米手机").collect()}
    nothing = search.match_all_terms(df, "name", " ,, ").count()
    assert all_terms == {"Sea, Red"}
    assert any_term == {"Sea, Red", "red river"}
    assert phone == {"小米10 Pro手机"}
    assert nothing == 0


def test_highlight(spark):
    df = spark.createDataFrame([("Red bored",), ("小米手机 RED-red",), ("nothing here",), (None,)], "s STRING")
    got = [r.h for r in df.select(highlight(F.col("s"), query_tokens("red 手机")).alias("h")).collect()]
    assert got == ["<em>Red</em> bored", "小米<em>手</em><em>机</em> <em>RED</em>-<em>red</em>", "nothing here", None]


def py_bm25(rows, text):
    q = list(dict.fromkeys(py_tokens(text)))
    toks = {k: py_tokens(t) for k, t in rows}
    n_rows = len(toks)
    avg_len = sum(len(t) for t in toks.values()) / n_rows
    df = {w: sum(1 for t in toks.values() if w in t) for w in q}
    out = {}
    for k, t in toks.items():
        if not q or not all(w in t for w in q):
            continue
        c = Counter(t)
        score = 0.0
        for w in q:
            idf = math.log(1 + (n_rows - df[w] + 0.5) / (df[w] + 0.5))
            score += idf * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * len(t) / avg_len))
        out[k] = score
    return out


@pytest.mark.parametrize("text", ["red sea", "sea", "fridge red", "手机", "none-such"])
def test_bm25_matches_brute_force(spark, sf001, text):
    docs = read_table(spark, sf001, "sku_info").select("id", "sku_name")
    got = {r.id: r.score for r in search.bm25_scores(docs, "id", "sku_name", text).collect()}
    want = py_bm25([(r.id, r.sku_name) for r in docs.collect()], text)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


@pytest.fixture(scope="module")
def wide_rows(spark, sf001):
    return changes.order_wide_batch(spark, sf001).collect()


def busiest(wide_rows, item):
    days = Counter(r.create_date for r in wide_rows if set(py_tokens(item)) <= set(py_tokens(r.sku_name)))
    return days.most_common(1)[0][0]


@pytest.mark.parametrize("item", ["fridge", "Red  Fridge", "茶叶"])
def test_keyword_reports_match_brute_force(spark, sf001, wide_rows, item):
    date = busiest(wide_rows, item)
    q = set(py_tokens(item))
    matches = [r for r in wide_rows if r.create_date == date and q <= set(py_tokens(r.sku_name))]
    assert matches
    by_age = defaultdict(lambda: [0, Decimal("0.00")])
    by_gender = defaultdict(lambda: [0, Decimal("0.00")])
    for r in matches:
        if r.user_age is not None:
            by_age[r.user_age][0] += 1
            by_age[r.user_age][1] += r.split_total_amount
        if r.user_gender is not None:
            by_gender[r.user_gender][0] += 1
            by_gender[r.user_gender][1] += r.split_total_amount
    ages = sorted(by_age.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    got_age = [(r.user_age, r.lines, r.amount) for r in search_jobs.spend_by_age(spark, sf001, item, date).collect()]
    assert sorted(got_age) == sorted((a, v[0], v[1]) for a, v in ages)

    labels = {"F": "女", "M": "男"}
    got_gender = {r.name: r.value for r in search_jobs.spend_by_gender(spark, sf001, item, date).collect()}
    assert got_gender == {labels.get(g, g): v[1] for g, v in by_gender.items()}

    bands = {"20岁以下": Decimal("0.00"), "20到29岁": Decimal("0.00"), "30岁以上": Decimal("0.00")}
    for a, v in ages:
        bands["20岁以下" if a < 20 else "20到29岁" if a <= 29 else "30岁以上"] += v[1]
    got_bands = {r.name: r.value for r in search_jobs.spend_by_age_band(spark, sf001, item, date).collect()}
    assert got_bands == (bands if ages else {})

    scores = py_bm25([(r.detail_id, r.sku_name) for r in wide_rows if r.create_date == date], item)
    ranked = sorted(scores, key=lambda k: (-round(scores[k], 6), k))
    page = search_jobs.detail_by_item(spark, sf001, item, date, page_no=1, page_size=5).collect()
    assert {r.detail_id for r in page} == set(ranked[:5])
    assert all(r.total == len(matches) for r in page)
    assert all("<em>" in r.sku_name for r in page)
    past_end = search_jobs.detail_by_item(spark, sf001, item, date, page_no=10_000, page_size=5).collect()
    assert past_end == []


def test_no_match_gives_no_rows(spark, sf001):
    assert search_jobs.spend_by_age_band(spark, sf001, "zzzz-no-such-item", "2026-03-09").count() == 0
    assert search_jobs.spend_by_gender(spark, sf001, "   ", "2026-03-09").count() == 0


def test_search_documents_matches_brute_force(spark, sf001):
    docs = read_table(spark, sf001, "movie_docs").collect()
    q = set(py_tokens("red sea"))
    hits = [d for d in docs if d.score is not None and d.score >= 5.0 and q & set(py_tokens(d.name))]
    hits.sort(key=lambda d: (-d.score, d.doc_id))
    for page_no in (1, 2, 500):
        got = documents.search_documents(spark, sf001, "red sea", 5.0, page_no, 1).collect()
        want = hits[page_no - 1:page_no]
        assert [g.doc_id for g in got] == [w.doc_id for w in want]
        assert all(g.total == len(hits) for g in got)

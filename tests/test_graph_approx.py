"""Graph queries against reference SQL; approximate queries against exact answers within their bounds."""

import math

import pytest
from pyspark.sql import functions as F

from marketlake.plans import approx as A
from marketlake.plans import ingest as I
from marketlake.plans import model as M


def test_distinct_reviewers_within_bounds(spark, sf_dir):
    rows = M.fact_reviews(spark, sf_dir).where("product_id IS NOT NULL AND customer_id IS NOT NULL")
    pairs = rows.select("product_id", "customer_id").distinct()
    exact = {r[0]: r[1] for r in pairs.groupBy("product_id").count().collect()}
    est = {r.product_id: r.distinct_customers for r in A.approx_distinct_reviewers(spark, sf_dir).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        if n <= 10:
            assert est[p] == n
        else:
            assert abs(est[p] - n) <= 0.1 * n


def test_price_quantiles_within_rank_bounds(spark, sf_dir):
    valid = M._valid_products(spark, sf_dir)
    prices = M.fact_daily_prices_from(valid).where("price IS NOT NULL")
    cats = M.dim_products_from(valid).select("product_id", "category_id")
    groups = {}
    for r in prices.join(cats, "product_id", "left").collect():
        groups.setdefault((r.category_id, r.date_id), []).append(r.price)
    out = A.approx_price_quantiles(spark, sf_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.category_id, r.date_id)])
        n = len(vals)
        assert r.products == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_top_reviewed_within_bounds(spark, sf_dir):
    occ = I.review_records_from(I.landed(spark, sf_dir, "review")).where("product_id IS NOT NULL")
    exact = {r[0]: r[1] for r in occ.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r.product_id: r.est_count for r in A.approx_top_reviewed(spark, sf_dir).collect()}
    assert len(got) == min(20, len(exact))
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for p, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert p in got


def test_top_items_on_a_skewed_stream(spark):
    # Made-up stream: item 1 is a third of all rows.
    df = spark.createDataFrame([(1,)] * 3000 + [(i % 50 + 2,) for i in range(6000)], "x BIGINT").repartition(4)
    est = {r.x: r.est_count for r in A.top_items(df, "x", 20).collect()}
    assert len(est) == 20 and est[1] == 3000


def test_top_items_where_all_are_equally_frequent(spark):
    df = spark.range(50000).select((F.col("id") % 25000).alias("x"))
    est = {r.x: r.est_count for r in A.top_items(df, "x", 20).collect()}
    assert len(est) == 20 and all(abs(e - 2) <= 0.001 * 50000 for e in est.values())


def test_top_items_of_nothing(spark):
    assert A.top_items(spark.createDataFrame([(None,)], "x BIGINT"), "x", 20).collect() == []

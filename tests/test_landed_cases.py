"""Loads and queries on a few hand-written responses, with the rows they must give."""

import datetime as dt
import json

import pytest

from marketlake.jobs import loads as L
from marketlake.plans import crawl as C
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.plans import reviews as R
from marketlake.sources.landed import RESPONSE_SCHEMA

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
# 2024-04-30 and a day in the year 56000, as a sender of milliseconds gives it.
WRITTEN, FAR = 1714435200, 1714435200000


def _row(i, day, key, page, body, status=200):
    return (i, day, key, page, status, json.dumps(body), None, dt.datetime.combine(day, dt.time(8)))


def _product(i, day, key, price, **more):
    return _row(i, day, key, 1, {"id": key, "name": f"item {key}", "price": price, **more})


def _reviews(i, day, key, page, last, *reviews):
    data = [{"id": r, "product_id": key, "customer_id": 5, "rating": 4, "created_at": at} for r, at in reviews]
    return _row(i, day, key, page, {"data": data, "paging": {"last_page": last}})


@pytest.fixture()
def land(spark, tmp_path):
    """Writes the three landed tables, made up for the test, as folders of part files."""

    def write(name, product=(), review=(), listing=()):
        for table, rows in (("listing_pages", listing), ("product_pages", product), ("review_pages", review)):
            spark.createDataFrame(list(rows), RESPONSE_SCHEMA).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        return str(tmp_path / name)

    return write


def test_each_review_body_is_read_once(spark, small_dir):
    plan = M.fact_reviews(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_price_as_of_a_review_with_a_far_date(spark, land):
    folder = land("far", [_product(1, D1, 7, 10.0)], [_reviews(2, D1, 7, 1, 1, (70, WRITTEN), (71, FAR))])
    got = {r.review_id: (r.price, r.price_date_id) for r in R.review_price_asof(spark, folder).collect()}
    assert got == {70: (None, None), 71: (10.0, 20240501)}


def test_units_sold_are_whole_numbers(spark, land):
    sold = [3.0, 3.5, {"value": 4}, {"value": None}, {"text": "4"}]
    folder = land("sold", [_product(i, D1, i, 1.0, quantity_sold=q) for i, q in enumerate(sold)])
    assert {r.id: r.quantity_sold for r in I.product_details(spark, folder).collect()} == {0: 3, 2: 4, 3: None}


def test_a_late_page_clears_its_reject(spark, land, tmp_path):
    first = _reviews(1, D1, 7, 1, 2, (70, WRITTEN))
    root = str(tmp_path / "wh")
    wh = L.load_day(spark, land("early", review=[first]), root, D1)
    assert [r.reason for r in wh.read("load_rejects").collect()] == ["incomplete_review_pages"]
    wh = L.load_day(spark, land("late", review=[first, _reviews(2, D1, 7, 2, 2, (71, WRITTEN))]), root, D1)
    assert wh.read("load_rejects").collect() == []
    assert {r.review_id for r in wh.read("fact_reviews").collect()} == {70, 71}


def test_parts_of_a_load_leave_the_other_tables_alone(spark, land, tmp_path):
    folder = land("parts", [_product(1, D2, 7, 10.0)], [_reviews(2, D1, 7, 1, 1, (70, WRITTEN))])
    root = str(tmp_path / "wh")
    wh = L.open_warehouse(spark, root)
    assert L.product_load(spark, folder, root, D1).collect() == []
    assert wh.read("dim_date").collect() == []
    assert [r.review_id for r in L.review_load(spark, folder, root, D1).collect()] == [70]
    assert [r.date_id for r in wh.read("dim_date").collect()] == [20240430]


def test_only_chosen_products_load(spark, land, tmp_path):
    products = [_product(1, D1, 7, 10.0), _product(2, D1, 8, 20.0)]
    folder = land("chosen", products, [_reviews(3, D1, 7, 1, 1, (70, WRITTEN)), _reviews(4, D1, 8, 1, 1, (80, WRITTEN))])
    ids = spark.createDataFrame([(7,), (7,), (9,), (None,)], "id BIGINT")
    root = str(tmp_path / "wh")
    got = L.chosen_products_load(spark, folder, root, D1, ids).collect()
    assert sorted(tuple(r) for r in got) == [(7, True, 10.0, 1), (9, False, None, 0)]
    assert [r.product_id for r in L.open_warehouse(spark, root).read("dim_products").collect()] == [7]


def test_one_odd_value_stops_nothing(spark, land):
    """Numbers beyond their type, epochs in other units and a page count in billions, made up for the test."""
    products = [_product(i, D1, i, 1.0, quantity_sold=q) for i, q in enumerate([1e30, -1e30, 12345678901234567890, {"value": 1e30}, 5])]
    micros = WRITTEN * 10**6
    author = {"id": 9, "name": "A", "created_time": micros}
    page = {"data": [{"id": 70, "created_at": micros, "created_by": author}, {"id": 71, "created_at": WRITTEN}], "paging": {"last_page": 1}}
    endless = {"data": [{"id": 5}], "paging": {"last_page": 3_000_000_000}}
    listing = [_row(20, D1, 1, 1, endless), _row(21, D1, 2, 1, {"data": [], "paging": {"last_page": 2}})]
    folder = land("odd", products, [_row(10, D1, 7, 1, page)], listing)
    assert [r.id for r in I.product_details(spark, folder).collect()] == [4]
    assert {r.response_id: r.reason for r in I.ingest_rejects(spark, folder).collect()} == {**dict.fromkeys(range(4), "bad_type"), 20: "error_document"}
    assert {r.review_id: r.date_id for r in M.fact_reviews(spark, folder).collect()} == {70: None, 71: 20240430}
    assert [(r.customer_id, r.created_time) for r in M.dim_customers(spark, folder).collect()] == [(9, None)]
    assert sorted((r.source, r.key, r.page) for r in I.plan_pages(spark, folder).collect()) == [("listing", 2, 1), ("listing", 2, 2), ("review", 7, 1)]
    pending = {(r.kind, r.key, r.page) for r in C.pending_requests(spark, folder, D1).collect()}
    assert pending == {("listing", 1, 1), ("listing", 2, 2)}


def test_a_body_with_text_behind_it_is_no_object(spark, land):
    bodies = ['{"id":7}', '{"id":7} junk', '{"id":7},"#end#"] junk', '{"id":7},"x"]', '[{"id":7}]', '{"id":7}{"id":8}']
    rows = [(i, D1, i, 1, 200, body, None, dt.datetime.combine(D1, dt.time(8))) for i, body in enumerate(bodies)]
    folder = land("behind", rows)
    assert {r.response_id: r.reason for r in I.ingest_rejects(spark, folder).collect()} == dict.fromkeys(range(1, 6), "bad_json")


def test_prices_leave_descriptions_in_the_body(spark, small_dir):
    """Their type is checked, their text is not taken out."""
    plan = M.fact_daily_prices(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "$.description, VariantType" in plan and "$.description, StringType" not in plan
    plan = M.dim_products(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "$.description, StringType" in plan

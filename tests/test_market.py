"""Places within groups on rows made up for the test, and market queries against their reference SQL."""

from statistics import median

import numpy as np
import pytest
from comparing import assert_same_rows, duck_for
from landing import D1, D2, D3, response, write_tables

from marketlake.operators import places as P
from marketlake.plans import crawl, crawl_sql
from marketlake.plans import market as Q
from marketlake.plans import market_sql as S
from marketlake.plans import prices, prices_sql

CASES = [
    ("category_price_index", Q.category_price_index, S.CATEGORY_PRICE_INDEX_SQL),
    ("seller_price_competition", Q.seller_price_competition, S.SELLER_PRICE_COMPETITION_SQL),
    ("listing_position_price_effect", Q.listing_position_price_effect, S.LISTING_POSITION_PRICE_EFFECT_SQL),
    ("price_cut_uplift", Q.price_cut_uplift, S.PRICE_CUT_UPLIFT_SQL),
    ("seller_market_share", Q.seller_market_share, S.SELLER_MARKET_SHARE_SQL),
    ("discount_audit", prices.discount_audit, prices_sql.DISCOUNT_AUDIT_SQL),
    ("run_reconciliation", crawl.run_reconciliation, crawl_sql.RUN_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, name, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_for(odd_dir), sql, digits=7)


def test_medians_with_and_without_oneself(spark):
    random = np.random.default_rng(2)
    groups = {None: 301, "a": 300, "b": 1, "c": 2, "d": 3}
    rows = [(g, float(x)) for g, n in groups.items() for x in random.integers(0, 150 if n > 9 else 3, n)]
    df = spark.createDataFrame([*rows, ("a", None)], "g string, v double")
    middle = {r.g: r for r in P.middle_values(df, ["g"], "v").collect()}
    one = spark.createDataFrame([(g, v, tuple(middle[g])[1:]) for g, v in rows], "g string, v double, m struct<size:long,low:double,mid:double,high:double>")
    got = one.select("g", "v", P.median("m"), P.median_of_others("m", one["v"])).collect()
    for i, (g, v, whole, others) in enumerate(got):
        own = [x for j, (h, x) in enumerate(rows) if h == g]
        rest = [x for j, (h, x) in enumerate(rows) if h == g and j != i]
        assert (whole, others) == (median(own), median(rest) if rest else None)


def test_index_ignores_new_products_and_scale(spark, tmp_path):
    """Prices double on the second day and halve on the third; a dear product comes in between."""
    prices = [(D1, 1, 10.0), (D2, 1, 20.0), (D3, 1, 10.0), (D1, 2, 700.0), (D2, 2, 1400.0), (D3, 2, 700.0), (D2, 3, 1e6)]
    rows = [response(i, day, key, 1, {"id": key, "price": price}) for i, (day, key, price) in enumerate(prices)]
    got = sorted(Q.category_price_index(spark, write_tables(spark, tmp_path, product_pages=rows)).collect())
    assert [(r.date_id, r.compared) for r in got] == [(20240501, 0), (20240502, 2), (20240503, 2)]
    assert [r.price_index for r in got] == pytest.approx([100, 200, 100])


def test_no_correlation_where_nothing_differs(spark, tmp_path):
    """Category 1: prices stay, so no order of changes; category 2: the second product gets dearer, the first doesn't."""
    listed = {1: [11, 12], 2: [21, 22]}
    pages = [response(i, D1, key, 1, {"data": [{"id": p} for p in ids]}) for i, (key, ids) in enumerate(listed.items())]
    prices = [(day, p, 6.0 if (day, p) == (D2, 22) else 5.0) for day in (D1, D2) for ids in listed.values() for p in ids]
    rows = [response(i, day, p, 1, {"id": p, "price": price}) for i, (day, p, price) in enumerate(prices)]
    got = Q.listing_position_price_effect(spark, write_tables(spark, tmp_path, listing_pages=pages, product_pages=rows)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 0.0, None), (2, 1, 2, pytest.approx(0.1), pytest.approx(1.0))]


def test_discount_that_is_none(spark, tmp_path):
    """The list price is raised, not the price cut: 20 % are claimed and none is given."""
    days = [(D1, 80.0, 80.0), (D2, 80.0, 100.0), (D3, 60.0, 100.0)]
    rows = [response(i, day, 1, 1, {"id": 1, "price": price, "list_price": full}) for i, (day, price, full) in enumerate(days[:2])]
    rows += [response(i + 5, day, 2, 1, {"id": 2, "price": price, "list_price": full}) for i, (day, price, full) in enumerate(days[1:])]
    got = sorted(prices.discount_audit(spark, write_tables(spark, tmp_path, product_pages=rows)).collect())
    assert [tuple(r) for r in got] == [
        (1, 20240502, 20240502, 80.0, 100.0, pytest.approx(0.2), 80.0, 0.0),
        (2, 20240502, 20240503, 60.0, 100.0, pytest.approx(0.4), None, None),
    ]


def test_units_are_spread_over_weeks(spark, tmp_path):
    """Twelve units in the six days to Tuesday, 7 May 2024: four days lie in the week before."""
    def seen(i, day, key, sold, seller):
        return response(i, day, key, 1, {"id": key, "price": 5.0, "quantity_sold": {"value": sold}, "current_seller": {"id": seller}})

    tuesday = D1.replace(day=7)
    rows = [seen(1, D1, 1, 100, 7), seen(2, tuesday, 1, 112, 8), seen(3, D1, 2, 4, 9), seen(4, tuesday, 2, 4, 9)]
    got = Q.seller_market_share(spark, write_tables(spark, tmp_path, product_pages=rows)).collect()
    found = {(str(r.week), r.seller_id): (r.units, r.revenue, r.share) for r in got}
    assert found == {
        ("2024-04-29", 8): (8.0, 40.0, 1.0), ("2024-05-06", 8): (4.0, 20.0, 1.0),
        ("2024-04-29", 9): (0.0, 0.0, 0.0), ("2024-05-06", 9): (0.0, 0.0, 0.0),
    }

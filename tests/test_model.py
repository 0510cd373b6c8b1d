"""Warehouse tables against their reference SQL, on the regular and the odd tables."""

import pytest
from comparing import assert_same_rows, duck_for

from marketlake.plans import model as M
from marketlake.plans import model_sql as S

CASES = [
    ("dim_products", M.dim_products, S.DIM_PRODUCTS_SQL),
    ("dim_sellers", M.dim_sellers, S.DIM_SELLERS_SQL),
    ("dim_customers", M.dim_customers, S.DIM_CUSTOMERS_SQL),
    ("fact_daily_prices", M.fact_daily_prices, S.FACT_DAILY_PRICES_SQL),
    ("fact_reviews", M.fact_reviews, S.FACT_REVIEWS_SQL),
    ("dim_date", M.dim_date, S.DIM_DATE_SQL),
    ("price_history", M.price_history, S.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)

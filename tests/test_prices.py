"""Price and listing analytics against their reference SQL."""

import pytest
from comparing import assert_same_rows, duck_for

from marketlake.plans import prices as Q
from marketlake.plans import prices_sql as S

CASES = [
    ("price_changes", Q.price_changes, S.PRICE_CHANGES_SQL),
    ("lowest_price_30d", Q.lowest_price_30d, S.LOWEST_PRICE_30D_SQL),
    ("daily_discounts", Q.daily_discounts, S.DAILY_DISCOUNTS_SQL),
    ("daily_units_sold", Q.daily_units_sold, S.DAILY_UNITS_SOLD_SQL),
    ("stockout_spells", Q.stockout_spells, S.STOCKOUT_SPELLS_SQL),
    ("category_daily_prices", Q.category_daily_prices, S.CATEGORY_DAILY_PRICES_SQL),
    ("seller_daily_summary", Q.seller_daily_summary, S.SELLER_DAILY_SUMMARY_SQL),
    ("seller_switches", Q.seller_switches, S.SELLER_SWITCHES_SQL),
    ("product_versions", Q.product_versions, S.PRODUCT_VERSIONS_SQL),
    ("intraday_price_changes", Q.intraday_price_changes, S.INTRADAY_PRICE_CHANGES_SQL),
    ("listing_changes", Q.listing_changes, S.LISTING_CHANGES_SQL),
    ("listing_rank_history", Q.listing_rank_history, S.LISTING_RANK_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)

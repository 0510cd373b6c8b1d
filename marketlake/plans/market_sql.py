"""Reference SQL (DuckDB dialect) for :mod:`marketlake.plans.market`."""

from marketlake.plans.model_sql import MODEL_CTES
from marketlake.plans.prices_sql import DAILY_UNITS_SOLD_SQL, LISTING_RANK_HISTORY_SQL, PRICE_CHANGES_SQL


def _day(key: str) -> str:
    return f"strptime(CAST({key} AS VARCHAR), '%Y%m%d')::DATE"


_PRICED = f"WITH {MODEL_CTES.strip()},\n" + """priced AS (
  SELECT f.*, p.category_id, lag(f.price) OVER (PARTITION BY f.product_id ORDER BY f.date_id) AS prev_price
  FROM fact_daily_prices f LEFT JOIN dim_products p USING (product_id)
  WHERE f.price {condition}
)
"""

CATEGORY_PRICE_INDEX_SQL = _PRICED.format(condition="> 0") + """
SELECT category_id, date_id, compared,
  100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY category_id ORDER BY date_id)) AS price_index
FROM (SELECT category_id, date_id, count(prev_price) AS compared, avg(ln(price / prev_price)) AS step
      FROM priced GROUP BY ALL)
"""

SELLER_PRICE_COMPETITION_SQL = _PRICED.format(condition="IS NOT NULL") + """
SELECT r.product_id, r.date_id, r.seller_id, r.category_id, r.price, category_median, seller_median,
  CASE WHEN category_median <> 0 THEN r.price / category_median - 1 END AS vs_category,
  CASE WHEN seller_median <> 0 THEN r.price / seller_median - 1 END AS vs_seller, seller_repriced
FROM (SELECT *, median(price) OVER (PARTITION BY category_id, date_id) AS category_median FROM priced) r
LEFT JOIN (
  SELECT a.product_id, a.date_id, median(b.price) AS seller_median,
    avg(CASE WHEN b.prev_price IS NOT NULL THEN CAST(b.price <> b.prev_price AS INTEGER) END) AS seller_repriced
  FROM priced a JOIN priced b ON a.seller_id = b.seller_id AND a.date_id = b.date_id AND a.product_id <> b.product_id
  GROUP BY ALL
) o ON r.product_id = o.product_id AND r.date_id = o.date_id
"""

LISTING_POSITION_PRICE_EFFECT_SQL = f"""
WITH prices AS (SELECT product_id, price, {_day("date_id")} AS day FROM (WITH {MODEL_CTES.strip()} SELECT * FROM fact_daily_prices)),
pairs AS (
  SELECT r.category_id, CAST(b.day - a.day AS INTEGER) AS days_after, r.rank, b.price / a.price - 1 AS change
  FROM ({LISTING_RANK_HISTORY_SQL}) r
  JOIN prices a ON a.product_id = r.product_id AND a.day = r.run_date AND a.price > 0
  JOIN prices b ON b.product_id = r.product_id AND b.day BETWEEN a.day + 1 AND a.day + 7 AND b.price IS NOT NULL
),
places AS (
  SELECT *, rank() OVER (PARTITION BY category_id, days_after ORDER BY rank) + (count(*) OVER (PARTITION BY category_id, days_after, rank) - 1) / 2 AS x,
    rank() OVER (PARTITION BY category_id, days_after ORDER BY change) + (count(*) OVER (PARTITION BY category_id, days_after, change) - 1) / 2 AS y
  FROM pairs
)
SELECT category_id, days_after, count(*) AS pairs, avg(change) AS avg_change,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM places GROUP BY ALL
"""


def _pace(first: str, last: str) -> str:
    inside = f"{_day('s.prev_date_id')} >= {first} AND {_day('s.date_id')} <= {last}"
    return f"sum(s.units) FILTER ({inside}) / sum(s.days_covered) FILTER ({inside})"


PRICE_CUT_UPLIFT_SQL = f"""
SELECT *, CASE WHEN units_before <> 0 THEN units_after / units_before - 1 END AS uplift
FROM (SELECT c.product_id, c.date_id, c.pct_change,
        {_pace(_day("c.date_id") + " - 7", _day("c.date_id"))} AS units_before,
        {_pace(_day("c.date_id"), _day("c.date_id") + " + 7")} AS units_after
      FROM ({PRICE_CHANGES_SQL}) c
      LEFT JOIN (SELECT * FROM ({DAILY_UNITS_SOLD_SQL}) WHERE units IS NOT NULL) s ON s.product_id = c.product_id
      WHERE c.new_price < c.old_price GROUP BY ALL)
"""

SELLER_MARKET_SHARE_SQL = f"""
WITH {MODEL_CTES.strip()},
days AS (
  SELECT p.category_id, f.seller_id, s.units / s.days_covered AS units, s.units / s.days_covered * f.price AS revenue,
    unnest(generate_series({_day("s.prev_date_id")} + 1, {_day("s.date_id")}, INTERVAL 1 DAY)) AS day
  FROM ({DAILY_UNITS_SOLD_SQL}) s JOIN fact_daily_prices f USING (product_id, date_id) LEFT JOIN dim_products p USING (product_id)
  WHERE s.units IS NOT NULL AND f.price > 0
),
sellers AS (
  SELECT category_id, CAST(date_trunc('week', day) AS DATE) AS week, seller_id, sum(units) AS units, sum(revenue) AS revenue
  FROM days GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY category_id, week), 0) AS share FROM sellers
"""

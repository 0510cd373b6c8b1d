"""Reference SQL (DuckDB dialect) for :mod:`marketlake.plans.prices`."""

from marketlake.plans.ingest_sql import LISTING_DECODED, _int
from marketlake.plans.model_sql import MODEL_CTES


def _model(select: str) -> str:
    return f"WITH {MODEL_CTES.strip()}\n{select}\n"


def _d(k: str) -> str:
    return (
        f"make_date(CAST({k} // 10000 AS INTEGER), CAST({k} // 100 % 100 AS INTEGER), "
        f"CAST({k} % 100 AS INTEGER))"
    )


PRICE_CHANGES_SQL = _model(
    """SELECT product_id, date_id, prev_date_id, prev_price AS old_price, price AS new_price,
  CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS pct_change
FROM (SELECT *, lag(date_id) OVER w AS prev_date_id, lag(price) OVER w AS prev_price
      FROM fact_daily_prices WINDOW w AS (PARTITION BY product_id ORDER BY date_id))
WHERE prev_date_id IS NOT NULL AND price IS DISTINCT FROM prev_price"""
)

LOWEST_PRICE_30D_SQL = _model(
    f"""SELECT product_id, date_id, price, min_price_30d, observations,
  observations >= 2 AND price = min_price_30d AS is_lowest
FROM (SELECT product_id, date_id, price,
        min(price) OVER w AS min_price_30d, count(*) OVER w AS observations
      FROM (SELECT *, {_d('date_id')} AS d FROM fact_daily_prices WHERE price IS NOT NULL)
      WINDOW w AS (PARTITION BY product_id ORDER BY d RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))"""
)

DAILY_DISCOUNTS_SQL = _model(
    """SELECT product_id, date_id, price,
  CASE WHEN list_price <> 0 THEN 1 - price / list_price END AS discount_vs_list,
  CASE WHEN original_price <> 0 THEN 1 - price / original_price END AS discount_vs_original
FROM fact_daily_prices WHERE price IS NOT NULL"""
)

DAILY_UNITS_SOLD_SQL = _model(
    f"""SELECT product_id, date_id, prev_date_id,
  CASE WHEN quantity_sold - prev_q >= 0 THEN quantity_sold - prev_q END AS units,
  CAST(datediff('day', {_d('prev_date_id')}, {_d('date_id')}) AS INTEGER) AS days_covered
FROM (SELECT *, lag(date_id) OVER w AS prev_date_id, lag(quantity_sold) OVER w AS prev_q
      FROM fact_daily_prices WHERE quantity_sold IS NOT NULL
      WINDOW w AS (PARTITION BY product_id ORDER BY date_id))
WHERE prev_date_id IS NOT NULL"""
)

STOCKOUT_SPELLS_SQL = _model(
    """SELECT product_id, min(date_id) AS start_date_id, max(date_id) AS end_date_id, count(*) AS observed_days
FROM (SELECT *, sum(CASE WHEN out AND NOT coalesce(prev_out, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY date_id ROWS UNBOUNDED PRECEDING) AS spell
      FROM (SELECT product_id, date_id, coalesce(stock_qty = 0, false) AS out,
                   lag(coalesce(stock_qty = 0, false)) OVER (PARTITION BY product_id ORDER BY date_id) AS prev_out
            FROM fact_daily_prices))
WHERE out GROUP BY product_id, spell"""
)

CATEGORY_DAILY_PRICES_SQL = _model(
    """SELECT d.category_id, f.date_id, count(DISTINCT f.product_id) AS products,
  min(f.price) AS min_price, max(f.price) AS max_price, avg(f.price) AS avg_price
FROM fact_daily_prices f LEFT JOIN dim_products d USING (product_id)
GROUP BY d.category_id, f.date_id"""
)

SELLER_DAILY_SUMMARY_SQL = _model(
    """SELECT seller_id, date_id, count(DISTINCT product_id) AS products,
  CAST(sum(stock_qty) AS BIGINT) AS total_stock, avg(price) AS avg_price
FROM fact_daily_prices WHERE seller_id IS NOT NULL GROUP BY seller_id, date_id"""
)

SELLER_SWITCHES_SQL = _model(
    """SELECT product_id, date_id, prev_seller AS old_seller_id, seller_id AS new_seller_id
FROM (SELECT *, lag(seller_id) OVER (PARTITION BY product_id ORDER BY date_id) AS prev_seller
      FROM fact_daily_prices WHERE seller_id IS NOT NULL)
WHERE prev_seller IS NOT NULL AND prev_seller <> seller_id"""
)

PRODUCT_VERSIONS_SQL = f"WITH {MODEL_CTES.strip()},\n" + """daily AS (
  SELECT product_id, run_date, name, price, list_price, original_price, description, category_id,
         brand_name, category_name
  FROM (SELECT id AS product_id, run_date, name, price, list_price, original_price, description,
               categories.id AS category_id, brand.name AS brand_name, categories.name AS category_name,
               row_number() OVER (PARTITION BY id, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM products_valid) WHERE rn = 1
), flagged AS (
  SELECT *, CASE WHEN lag(run_date) OVER w IS NULL
    OR (name, price, list_price, original_price, description, category_id, brand_name, category_name)
       IS DISTINCT FROM (lag(name) OVER w, lag(price) OVER w, lag(list_price) OVER w, lag(original_price) OVER w,
          lag(description) OVER w, lag(category_id) OVER w, lag(brand_name) OVER w, lag(category_name) OVER w)
    THEN 1 ELSE 0 END AS start
  FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY run_date)
), numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY product_id ORDER BY run_date ROWS UNBOUNDED PRECEDING) AS v FROM flagged
), versions AS (
  SELECT product_id, v, min(run_date) AS valid_from,
    arg_min(name, run_date) AS name, arg_min(price, run_date) AS price, arg_min(list_price, run_date) AS list_price,
    arg_min(original_price, run_date) AS original_price, arg_min(description, run_date) AS description,
    arg_min(category_id, run_date) AS category_id, arg_min(brand_name, run_date) AS brand_name,
    arg_min(category_name, run_date) AS category_name
  FROM numbered GROUP BY product_id, v
)
SELECT product_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
  name, price, list_price, original_price, description, category_id, brand_name, category_name
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)"""

INTRADAY_PRICE_CHANGES_SQL = _model(
    """SELECT product_id, fetched_at, prev_fetched_at, prev_price AS old_price, price AS new_price, response_id
FROM (SELECT *, lag(fetched_at) OVER w AS prev_fetched_at, lag(price) OVER w AS prev_price,
             row_number() OVER w AS rn
      FROM (SELECT DISTINCT response_id, id AS product_id, fetched_at, price FROM products_valid)
      WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at, response_id))
WHERE rn > 1 AND price IS DISTINCT FROM prev_price"""
)

_LISTED = f"""
WITH {LISTING_DECODED.strip()},
ids AS (SELECT run_date, key AS category_id, page, position, {_int('$.id', 'e')} AS product_id FROM listing_items),
listed AS (SELECT DISTINCT run_date, product_id FROM ids WHERE product_id IS NOT NULL),
dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date
          FROM (SELECT DISTINCT run_date FROM listing_pages))
"""

LISTING_CHANGES_SQL = (
    _LISTED
    + """SELECT d.run_date, l.product_id, 'added' AS change
FROM dates d JOIN listed l ON l.run_date = d.run_date
WHERE d.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed p WHERE p.run_date = d.prev_date AND p.product_id = l.product_id)
UNION ALL
SELECT d.run_date, p.product_id, 'removed'
FROM dates d JOIN listed p ON p.run_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.run_date = d.run_date AND l.product_id = p.product_id)
"""
)

LISTING_RANK_HISTORY_SQL = (
    _LISTED
    + """SELECT run_date, category_id, product_id, min(rank) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY run_date, category_id ORDER BY page, position) AS rank
      FROM ids WHERE product_id IS NOT NULL)
GROUP BY run_date, category_id, product_id
"""
)

DISCOUNT_AUDIT_SQL = f"""
WITH {MODEL_CTES.strip()},
priced AS (SELECT *, coalesce(price < list_price, false) AS reduced FROM fact_daily_prices WHERE price > 0),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date_id)
    - row_number() OVER (PARTITION BY product_id, reduced ORDER BY date_id) AS run FROM priced
),
promotions AS (
  SELECT product_id, min(date_id) AS start_date_id, max(date_id) AS end_date_id, min(price) AS price,
    arg_min(list_price, (price, date_id)) AS list_price
  FROM runs WHERE reduced GROUP BY product_id, run
)
SELECT * EXCLUDE (prior_price), 1 - price / list_price AS claimed_discount, prior_price, 1 - price / prior_price AS real_discount
FROM (SELECT *, (SELECT min(f.price) FROM priced f WHERE f.product_id = p.product_id
        AND {_d('f.date_id')} BETWEEN {_d('p.start_date_id')} - 30 AND {_d('p.start_date_id')} - 1) AS prior_price FROM promotions p)
"""

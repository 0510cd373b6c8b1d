"""Reference SQL (DuckDB dialect) for the warehouse tables of :mod:`marketlake.plans.model`."""

from marketlake.plans.ingest_sql import (
    COMPLETE_REVIEWS_CTE,
    PRODUCTS_DECODED,
    REVIEW_DECODED,
    REVIEW_RECORDS_CTE,
)


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def _calendar(keys_sql: str) -> str:
    """Calendar rows of the distinct non-null date_id values of ``keys_sql``."""
    return f"""
SELECT date_id, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, dayname(d) AS weekday, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(quarter(d) AS INTEGER) AS quarter,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT date_id, make_date(CAST(date_id // 10000 AS INTEGER),
        CAST(date_id // 100 % 100 AS INTEGER), CAST(date_id % 100 AS INTEGER)) AS d
      FROM ({keys_sql}) WHERE date_id IS NOT NULL)"""


# The six warehouse tables as CTEs over the landed tables.
MODEL_CTES = f"""
{PRODUCTS_DECODED.strip()},
{REVIEW_DECODED.strip()},
{REVIEW_RECORDS_CTE.strip()},
{COMPLETE_REVIEWS_CTE.strip()},
dim_products AS (
  SELECT product_id, name, price, list_price, original_price, description, category_id, brand_name, category_name
  FROM (SELECT id AS product_id, name, price, list_price, original_price, description,
               categories.id AS category_id, brand.name AS brand_name, categories.name AS category_name,
               row_number() OVER (PARTITION BY id ORDER BY run_date DESC, fetched_at DESC, response_id DESC) AS rn
        FROM products_valid) WHERE rn = 1
),
dim_sellers AS (
  SELECT seller_id, seller_link, seller_logo, seller_name, store_id
  FROM (SELECT current_seller.id AS seller_id, current_seller.link AS seller_link,
               current_seller.logo AS seller_logo, current_seller.name AS seller_name,
               current_seller.store_id AS store_id,
               row_number() OVER (PARTITION BY current_seller.id
                                  ORDER BY run_date DESC, fetched_at DESC, response_id DESC) AS rn
        FROM products_valid WHERE current_seller.id IS NOT NULL) WHERE rn = 1
),
dim_customers AS (
  SELECT customer_id, name, fullname, region, created_time
  FROM (SELECT customer_ref AS customer_id, name, full_name AS fullname, region, created_time,
               row_number() OVER (PARTITION BY customer_ref ORDER BY run_date DESC, created_at DESC,
                                  review_id DESC, fetched_at DESC, page DESC, position DESC) AS rn
        FROM complete_reviews WHERE customer_ref IS NOT NULL) WHERE rn = 1
),
fact_daily_prices AS (
  SELECT product_id, price, list_price, original_price, stock_qty, quantity_sold, seller_id,
         {_date_key('run_date')} AS date_id
  FROM (SELECT id AS product_id, price, list_price, original_price, stock_qty, quantity_sold,
               current_seller.id AS seller_id, run_date,
               row_number() OVER (PARTITION BY id, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM products_valid) WHERE rn = 1
),
fact_reviews AS (
  SELECT review_id, customer_id, product_id, seller_id, rating, thank_count,
         {_date_key("CAST(make_timestamp(created_at * 1000000) AS DATE)")} AS date_id
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY run_date DESC, fetched_at DESC, page DESC, position DESC) AS rn
        FROM complete_reviews WHERE review_id IS NOT NULL) WHERE rn = 1
),
dim_date AS ({_calendar("SELECT date_id FROM fact_daily_prices UNION ALL SELECT date_id FROM fact_reviews")})"""


def _model(select: str) -> str:
    return f"WITH {MODEL_CTES.strip()}\n{select}\n"


DIM_PRODUCTS_SQL = _model("SELECT * FROM dim_products")
DIM_SELLERS_SQL = _model("SELECT * FROM dim_sellers")
DIM_CUSTOMERS_SQL = _model("SELECT * FROM dim_customers")
FACT_DAILY_PRICES_SQL = _model("SELECT * FROM fact_daily_prices")
FACT_REVIEWS_SQL = _model("SELECT * FROM fact_reviews")
DIM_DATE_SQL = _model("SELECT * FROM dim_date")

PRICE_HISTORY_SQL = _model(
    """SELECT p.product_id, d.date, p.price, p.list_price, p.original_price, d.weekday, d.is_weekend
FROM fact_daily_prices p JOIN dim_date d USING (date_id)"""
)

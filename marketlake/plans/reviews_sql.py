"""Reference SQL (DuckDB dialect) for :mod:`marketlake.plans.reviews`."""

from marketlake.plans.model_sql import MODEL_CTES


def _model(select: str) -> str:
    return f"WITH {MODEL_CTES.strip()}\n{select}\n"


def _d(k: str) -> str:
    return (
        f"make_date(CAST({k} // 10000 AS INTEGER), CAST({k} // 100 % 100 AS INTEGER), "
        f"CAST({k} % 100 AS INTEGER))"
    )


PRODUCT_RATING_SUMMARY_SQL = _model(
    """SELECT product_id, count(*) AS reviews, avg(rating) AS avg_rating,
  count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
  count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
  count(*) FILTER (WHERE rating = 5) AS stars_5
FROM fact_reviews WHERE product_id IS NOT NULL GROUP BY product_id"""
)

RATING_TREND_MONTHLY_SQL = _model(
    f"""SELECT product_id, date_trunc('month', {_d('date_id')})::DATE AS month, count(*) AS reviews,
  avg(rating) AS avg_rating
FROM fact_reviews WHERE product_id IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL"""
)

SELLER_REVIEW_SCORECARD_SQL = _model(
    """SELECT f.seller_id, s.seller_name, count(*) AS reviews, count(DISTINCT f.product_id) AS products,
  avg(f.rating) AS avg_rating,
  count(*) FILTER (WHERE f.rating IN (1, 2)) / nullif(count(f.rating), 0) AS share_low
FROM fact_reviews f LEFT JOIN dim_sellers s USING (seller_id)
WHERE f.seller_id IS NOT NULL GROUP BY f.seller_id, s.seller_name"""
)

CUSTOMER_REVIEW_ACTIVITY_SQL = _model(
    """SELECT f.customer_id, count(*) AS reviews, count(DISTINCT f.product_id) AS products,
  min(f.date_id) AS first_date_id, max(f.date_id) AS last_date_id, avg(f.rating) AS avg_rating, c.region
FROM fact_reviews f LEFT JOIN dim_customers c USING (customer_id)
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id, c.region"""
)

TOP_REVIEWED_PRODUCTS_SQL = _model(
    """SELECT CAST(rank AS INTEGER) AS rank, t.product_id, t.reviews, d.name
FROM (SELECT product_id, count(*) AS reviews,
             row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
      FROM fact_reviews WHERE product_id IS NOT NULL GROUP BY product_id) t
LEFT JOIN dim_products d USING (product_id)
WHERE rank <= 20"""
)

MOST_HELPFUL_REVIEWS_SQL = _model(
    """SELECT product_id, CAST(rank AS INTEGER) AS rank, review_id, thank_count
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY thank_count DESC NULLS LAST, review_id) AS rank
      FROM fact_reviews WHERE product_id IS NOT NULL)
WHERE rank <= 3"""
)

REVIEW_BURSTS_SQL = _model(
    f"""SELECT product_id, date_id, reviews, baseline
FROM (SELECT product_id, date_id, reviews,
        coalesce(sum(reviews) OVER (PARTITION BY product_id ORDER BY d
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) / 28.0 AS baseline
      FROM (SELECT product_id, date_id, {_d('date_id')} AS d, count(*) AS reviews
            FROM fact_reviews WHERE product_id IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL))
WHERE reviews >= 5 AND reviews >= 3 * baseline"""
)

REGION_REVIEW_SUMMARY_SQL = _model(
    """SELECT c.region, count(*) AS reviews, count(DISTINCT f.customer_id) AS customers, avg(f.rating) AS avg_rating
FROM fact_reviews f LEFT JOIN dim_customers c USING (customer_id)
GROUP BY c.region"""
)

LATE_REVIEWS_SQL = f"WITH {MODEL_CTES.strip()},\n" + """firsts AS (
  SELECT review_id, min(run_date) AS first_seen,
         arg_min(product_id, (run_date, product_id)) AS product_id,
         arg_min(created_at, (run_date, product_id)) AS created_at
  FROM complete_reviews WHERE review_id IS NOT NULL AND created_at IS NOT NULL GROUP BY review_id
), bounds AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM review_pages)
SELECT review_id, product_id, created_date, first_seen, CAST(first_seen - created_date AS INTEGER) AS lag_days
FROM (SELECT *, CAST(make_timestamp(created_at * 1000000) AS DATE) AS created_date FROM firsts), bounds
WHERE created_date BETWEEN lo AND hi AND first_seen - created_date >= 2"""

REVIEW_PRICE_ASOF_SQL = _model(
    """SELECT r.review_id, r.product_id, r.date_id,
  (SELECT p.price FROM fact_daily_prices p WHERE p.product_id = r.product_id AND p.date_id <= r.date_id
   ORDER BY p.date_id DESC LIMIT 1) AS price,
  (SELECT max(p.date_id) FROM fact_daily_prices p WHERE p.product_id = r.product_id AND p.date_id <= r.date_id)
    AS price_date_id
FROM fact_reviews r"""
)

CUSTOMER_COHORTS_SQL = _model(
    f"""SELECT date_trunc('month', c.created_time)::DATE AS cohort_month,
  date_trunc('month', {_d('f.date_id')})::DATE AS review_month,
  count(DISTINCT f.customer_id) AS customers, count(*) AS reviews
FROM fact_reviews f JOIN dim_customers c USING (customer_id)
WHERE f.customer_id IS NOT NULL AND f.date_id IS NOT NULL
GROUP BY ALL"""
)

ORPHAN_FACTS_SQL = _model(
    """SELECT 'fact_daily_prices' AS fact_table, 'product_id' AS ref_column, product_id AS ref_value, count(*) AS rows
FROM fact_daily_prices WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products) GROUP BY ALL
UNION ALL SELECT 'fact_reviews', 'product_id', product_id, count(*)
FROM fact_reviews WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products) GROUP BY ALL
UNION ALL SELECT 'fact_daily_prices', 'seller_id', seller_id, count(*)
FROM fact_daily_prices WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_sellers) GROUP BY ALL
UNION ALL SELECT 'fact_reviews', 'seller_id', seller_id, count(*)
FROM fact_reviews WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_sellers) GROUP BY ALL
UNION ALL SELECT 'fact_reviews', 'customer_id', customer_id, count(*)
FROM fact_reviews WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers) GROUP BY ALL
UNION ALL SELECT 'fact_daily_prices', 'date_id', date_id, count(*)
FROM fact_daily_prices WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY ALL
UNION ALL SELECT 'fact_reviews', 'date_id', date_id, count(*)
FROM fact_reviews WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY ALL"""
)

"""Reference SQL (DuckDB dialect) for :mod:`marketlake.plans.crawl`.

Queries with a run-date parameter use the newest listing run date, as the
Spark queries do by default.
"""

from marketlake.plans.ingest_sql import (
    LISTING_DECODED,
    LISTING_PRODUCT_IDS_SQL,
    OBJECT_BODY,
    PLAN_PAGES_SQL,
    PRODUCTS_DECODED,
    REVIEW_DECODED,
    _int,
)
from marketlake.plans.model_sql import FACT_DAILY_PRICES_SQL, MODEL_CTES, _calendar

_ALL = """
WITH attempts AS (
  SELECT 'listing' AS source, * FROM listing_pages
  UNION ALL SELECT 'product', * FROM product_pages
  UNION ALL SELECT 'review', * FROM review_pages
)"""

RESPONSE_STATUS_SUMMARY_SQL = (
    _ALL
    + """
SELECT source, run_date, status, count(DISTINCT response_id) AS responses, count(DISTINCT key) AS keys
FROM attempts GROUP BY source, run_date, status
"""
)

LATE_LANDINGS_SQL = (
    _ALL
    + """
SELECT DISTINCT source, response_id, run_date, fetched_at,
  CAST(CAST(fetched_at AS DATE) - run_date AS INTEGER) AS days_late
FROM attempts WHERE CAST(fetched_at AS DATE) > run_date
"""
)

PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH ok AS (
  SELECT DISTINCT response_id, run_date, jb FROM (
    SELECT response_id, run_date, CASE WHEN status = 200 THEN {OBJECT_BODY} END AS jb FROM product_pages)
  WHERE jb IS NOT NULL
), fields AS (SELECT run_date, response_id, unnest(json_keys(jb)) AS field_name FROM ok)
SELECT run_date, field_name, count(DISTINCT response_id) AS responses,
  field_name IN ('id', 'name', 'price', 'list_price', 'original_price', 'description', 'brand',
                 'categories', 'current_seller', 'stock_item', 'quantity_sold') AS declared
FROM fields GROUP BY run_date, field_name
"""

DIMENSION_CONFLICTS_SQL = f"""
WITH {MODEL_CTES.strip()}
SELECT 'dim_products' AS table_name, id AS key_value, run_date,
  count(DISTINCT (id, name, price, list_price, original_price, description, categories.id, brand.name,
                  categories.name)) AS versions
FROM products_valid GROUP BY id, run_date HAVING versions >= 2
UNION ALL
SELECT 'dim_sellers', current_seller.id, run_date,
  count(DISTINCT (current_seller.id, current_seller.link, current_seller.logo, current_seller.name,
                  current_seller.store_id))
FROM products_valid WHERE current_seller.id IS NOT NULL GROUP BY current_seller.id, run_date
HAVING count(DISTINCT (current_seller.id, current_seller.link, current_seller.logo, current_seller.name,
                  current_seller.store_id)) >= 2
UNION ALL
SELECT 'dim_customers', customer_ref, run_date,
  count(DISTINCT (customer_ref, name, full_name, region, created_time))
FROM complete_reviews WHERE customer_ref IS NOT NULL GROUP BY customer_ref, run_date
HAVING count(DISTINCT (customer_ref, name, full_name, region, created_time)) >= 2
"""

KEY_VIOLATIONS_SQL = f"""
WITH {MODEL_CTES.strip()},
details AS (SELECT DISTINCT response_id, id FROM products_valid)
SELECT 'product_details' AS table_name, id AS key_value, count(*) AS row_count
FROM details GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'review_records', review_id, count(*) FROM review_records
GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
"""

CALENDAR_MISSING_DATES_SQL = f"""
WITH {MODEL_CTES.strip()},
new_dates AS (SELECT date_id FROM fact_daily_prices UNION SELECT date_id FROM fact_reviews)
SELECT * FROM ({_calendar("SELECT date_id FROM new_dates")})
WHERE date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id < 20240201)
"""

CALENDAR_PROBE_SQL = f"""
WITH {MODEL_CTES.strip()},
review_calendar AS ({_calendar("SELECT date_id FROM fact_reviews")})
SELECT r.run_date, r.run_date IN (SELECT date FROM review_calendar) AS present
FROM (SELECT DISTINCT run_date FROM product_pages) r
"""

_D = "(SELECT max(run_date) FROM listing_pages)"

_LISTED_ON_D = f"""
WITH {LISTING_DECODED.strip()},
ids AS (SELECT DISTINCT {_int('$.id', 'e')} AS product_id FROM listing_items
        WHERE run_date = {_D} AND {_int('$.id', 'e')} IS NOT NULL)
"""

LOOKUP_BY_IDS_SQL = (
    _LISTED_ON_D
    + f"""SELECT DISTINCT 'product' AS source, response_id, key, page FROM product_pages
WHERE run_date = {_D} AND key IN (SELECT product_id FROM ids)
UNION ALL
SELECT DISTINCT 'review', response_id, key, page FROM review_pages
WHERE run_date = {_D} AND key IN (SELECT product_id FROM ids)
"""
)

SAMPLE_IDS_SQL = (
    _LISTED_ON_D
    + """SELECT product_id FROM ids
ORDER BY md5('marketlake:' || CAST(product_id AS VARCHAR)), product_id LIMIT 10
"""
)

PENDING_REQUESTS_SQL = f"""
WITH {LISTING_DECODED.strip()},
{REVIEW_DECODED.strip()},
{PRODUCTS_DECODED.strip()},
requested AS (
  SELECT 'listing' AS kind, key, page FROM listing_pages WHERE run_date = {_D}
  UNION SELECT 'review', key, page FROM review_pages WHERE run_date = {_D}
  UNION SELECT 'product', key, page FROM product_pages WHERE run_date = {_D}
),
valid AS (
  SELECT 'listing' AS kind, key, page FROM listing_decoded WHERE run_date = {_D} AND reason IS NULL
  UNION SELECT 'review', key, page FROM review_decoded WHERE run_date = {_D} AND reason IS NULL
  UNION SELECT 'product', key, page FROM products_decoded WHERE run_date = {_D}
        AND (reason IS NULL OR (reason = 'bad_type' AND id IS NOT NULL))
),
planned AS (
  SELECT 'listing' AS kind, key, CAST(unnest(range(2, last_page + 1)) AS INTEGER) AS page
  FROM listing_decoded WHERE run_date = {_D} AND reason IS NULL AND page = 1 AND last_page >= 2
  UNION SELECT 'review', key, CAST(unnest(range(2, last_page + 1)) AS INTEGER)
  FROM review_decoded WHERE run_date = {_D} AND reason IS NULL AND page = 1 AND last_page >= 2
  UNION SELECT 'product', pid, 1 FROM (
    SELECT {_int('$.id', 'e')} AS pid FROM (
      SELECT unnest(json_extract(jb, '$.data')::JSON[]) AS e FROM listing_decoded
      WHERE run_date = {_D} AND reason IS NULL)) WHERE pid IS NOT NULL
)
SELECT kind, key, page FROM (SELECT * FROM requested UNION SELECT * FROM planned)
EXCEPT SELECT kind, key, page FROM valid
"""

HOURLY_ACTIVITY_SQL = (
    _ALL
    + """, once AS (SELECT DISTINCT source, response_id, status, fetched_at FROM attempts)
SELECT source, date_trunc('hour', fetched_at) AS hour, count(*) AS responses,
  count(*) FILTER (WHERE status = 200) AS ok_responses
FROM once GROUP BY ALL
"""
)

RUN_RECONCILIATION_SQL = f"""
WITH dates AS (SELECT run_date FROM listing_pages UNION SELECT run_date FROM product_pages UNION SELECT run_date FROM review_pages),
keys AS (SELECT DISTINCT 'listing' AS source, run_date, key FROM listing_pages
         UNION ALL SELECT DISTINCT 'review', run_date, key FROM review_pages),
planned AS MATERIALIZED (SELECT * FROM ({PLAN_PAGES_SQL})),
listed AS MATERIALIZED (SELECT DISTINCT run_date, product_id FROM ({LISTING_PRODUCT_IDS_SQL}) WHERE product_id IS NOT NULL),
prices AS MATERIALIZED (SELECT product_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS run_date FROM ({FACT_DAILY_PRICES_SQL})),
bodies AS (SELECT 'listing' AS source, run_date, key, page, status, body FROM listing_pages
           UNION ALL SELECT 'review', run_date, key, page, status, body FROM review_pages),
arrived AS (SELECT DISTINCT source, run_date, key, page FROM bodies
            WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
usable AS (SELECT DISTINCT source, run_date, key FROM bodies
           WHERE page = 1 AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.paging.last_page') IN ('BIGINT', 'UBIGINT')),
lacking AS (SELECT * FROM planned ANTI JOIN arrived USING (source, run_date, key, page))
SELECT run_date,
  (SELECT count(*) FROM listed x WHERE x.run_date = d.run_date) AS listed,
  (SELECT count(*) FROM listed x JOIN prices p USING (run_date, product_id) WHERE x.run_date = d.run_date) AS priced,
  (SELECT count(*) FROM prices p WHERE p.run_date = d.run_date AND NOT EXISTS
    (SELECT 1 FROM listed x WHERE x.run_date = p.run_date AND x.product_id = p.product_id)) AS unlisted,
  (SELECT count(*) FROM keys k WHERE k.run_date = d.run_date AND NOT EXISTS
    (SELECT 1 FROM usable u WHERE u.source = k.source AND u.run_date = k.run_date AND u.key = k.key)) AS unplanned,
  (SELECT count(*) FROM planned p WHERE p.run_date = d.run_date) AS planned_pages,
  (SELECT count(*) FROM lacking p WHERE p.run_date = d.run_date) AS missing_pages,
  (SELECT count(*) FROM keys k WHERE k.run_date = d.run_date AND source = 'review') AS review_runs,
  (SELECT count(*) FROM usable u WHERE u.run_date = d.run_date AND source = 'review' AND NOT EXISTS
    (SELECT 1 FROM lacking p WHERE p.source = u.source AND p.run_date = u.run_date AND p.key = u.key)) AS complete_runs
FROM dates d
"""

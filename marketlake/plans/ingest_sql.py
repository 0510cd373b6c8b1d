"""Reference SQL (DuckDB dialect) for the ingest queries.

Each constant states, as one plain SELECT over the landed tables
registered as views under their own names, what the Spark plan of the
same name in :mod:`marketlake.plans.ingest` returns.  Tests run both and
compare the rows.  The CTE fragments below decode bodies with DuckDB's
JSON functions; ``json_type`` names integers BIGINT/UBIGINT, fractions
DOUBLE and text VARCHAR.
"""

INT_TYPES = "('BIGINT','UBIGINT')"
NUM_TYPES = "('BIGINT','UBIGINT','DOUBLE')"


def _opt(path: str, types: str) -> str:
    return f"coalesce(json_type(jb,'{path}') IN ('NULL',{types[1:-1]}), true)"


def _obj_opt(path: str, inner: list[str]) -> str:
    checks = " AND ".join(inner) if inner else "true"
    return (
        f"(coalesce(json_type(jb,'{path}'),'NULL') = 'NULL' OR "
        f"(json_type(jb,'{path}') = 'OBJECT' AND {checks}))"
    )


def _int(path: str, src: str = "jb") -> str:
    return f"CASE WHEN json_type({src},'{path}') IN {INT_TYPES} THEN ({src}->>'{path}')::BIGINT END"


def _num(path: str, src: str = "jb") -> str:
    return f"CASE WHEN json_type({src},'{path}') IN {NUM_TYPES} THEN ({src}->>'{path}')::DOUBLE END"


def _txt(path: str, src: str = "jb") -> str:
    return f"CASE WHEN json_type({src},'{path}') = 'VARCHAR' THEN {src}->>'{path}' END"


# The body when it is one JSON object, else NULL (status is not looked at).
OBJECT_BODY = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END"

PRODUCT_TYPES_OK = " AND ".join(
    [
        f"json_type(jb,'$.id') IN {INT_TYPES}",
        _opt("$.name", "('VARCHAR')"),
        _opt("$.description", "('VARCHAR')"),
        _opt("$.price", NUM_TYPES),
        _opt("$.list_price", NUM_TYPES),
        _opt("$.original_price", NUM_TYPES),
        _obj_opt("$.brand", [_opt("$.brand.name", "('VARCHAR')")]),
        _obj_opt("$.categories", [_opt("$.categories.id", INT_TYPES), _opt("$.categories.name", "('VARCHAR')")]),
        _obj_opt(
            "$.current_seller",
            [
                _opt("$.current_seller.id", INT_TYPES),
                _opt("$.current_seller.link", "('VARCHAR')"),
                _opt("$.current_seller.logo", "('VARCHAR')"),
                _opt("$.current_seller.name", "('VARCHAR')"),
                _opt("$.current_seller.store_id", INT_TYPES),
            ],
        ),
        _obj_opt("$.stock_item", [_opt("$.stock_item.qty", INT_TYPES)]),
        "(coalesce(json_type(jb,'$.quantity_sold'),'NULL') = 'NULL' OR json_type(jb,'$.quantity_sold') IN "
        f"{INT_TYPES} OR (json_type(jb,'$.quantity_sold') = 'OBJECT' AND "
        f"{_opt('$.quantity_sold.value', INT_TYPES)}))",
    ]
)

# Product attempts with their reject reason (NULL when valid) and typed fields.
PRODUCTS_DECODED = f"""
products_raw AS (
  SELECT response_id, run_date, key, page, status, fetched_at,
         CASE WHEN status = 200 THEN {OBJECT_BODY} END AS jb
  FROM product_pages
),
products_decoded AS (
  SELECT response_id, run_date, key, page, status, fetched_at,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status <> 200 THEN 'http_status'
         WHEN jb IS NULL THEN 'bad_json'
         WHEN coalesce(json_type(jb,'$.id'),'NULL') = 'NULL' THEN 'error_document'
         WHEN NOT ({PRODUCT_TYPES_OK}) THEN 'bad_type' END AS reason,
    {_int('$.id')} AS id,
    {_txt('$.name')} AS name,
    {_num('$.price')} AS price,
    {_num('$.list_price')} AS list_price,
    {_num('$.original_price')} AS original_price,
    {_txt('$.description')} AS description,
    CASE WHEN json_type(jb,'$.brand') = 'OBJECT' THEN struct_pack(name := {_txt('$.brand.name')}) END AS brand,
    CASE WHEN json_type(jb,'$.categories') = 'OBJECT' THEN struct_pack(id := {_int('$.categories.id')},
         name := {_txt('$.categories.name')}) END AS categories,
    CASE WHEN json_type(jb,'$.current_seller') = 'OBJECT' THEN struct_pack(
         id := {_int('$.current_seller.id')}, link := {_txt('$.current_seller.link')},
         logo := {_txt('$.current_seller.logo')}, name := {_txt('$.current_seller.name')},
         store_id := {_int('$.current_seller.store_id')}) END AS current_seller,
    {_int('$.stock_item.qty')} AS stock_qty,
    coalesce({_int('$.quantity_sold')}, {_int('$.quantity_sold.value')}) AS quantity_sold
  FROM products_raw
),
products_valid AS (
  SELECT * FROM products_decoded WHERE reason IS NULL
)"""


def _pages_decoded(table: str, name: str) -> str:
    return f"""
{name}_raw AS (
  SELECT response_id, run_date, key, page, status, fetched_at,
         CASE WHEN status = 200 THEN {OBJECT_BODY} END AS jb
  FROM {table}
),
{name}_decoded AS (
  SELECT response_id, run_date, key, page, status, fetched_at, jb,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status <> 200 THEN 'http_status'
         WHEN jb IS NULL THEN 'bad_json'
         WHEN coalesce(json_type(jb,'$.data'),'NULL') <> 'ARRAY' THEN 'error_document'
         WHEN page = 1 AND coalesce(json_type(jb,'$.paging.last_page'),'NULL') NOT IN {INT_TYPES}
              THEN 'error_document' END AS reason,
    jb IS NOT NULL AND coalesce(json_type(jb,'$.data') = 'ARRAY', false) AS page_valid,
    {_int('$.paging.last_page')} AS last_page
  FROM {name}_raw
),
{name}_chosen AS (
  SELECT run_date, key, page, fetched_at, jb FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, key, page
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM {name}_decoded WHERE page_valid) WHERE rn = 1
),
{name}_counts AS (
  SELECT run_date, key, last_page FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, key
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM {name}_decoded WHERE page = 1 AND last_page IS NOT NULL) WHERE rn = 1
),
{name}_items AS (
  SELECT run_date, key, page, fetched_at,
         unnest(arr) AS e, unnest(range(1, len(arr) + 1)) AS position
  FROM (SELECT *, json_extract(jb, '$.data')::JSON[] AS arr FROM {name}_chosen)
)"""


LISTING_DECODED = _pages_decoded("listing_pages", "listing")
REVIEW_DECODED = _pages_decoded("review_pages", "review")

REVIEW_RECORDS_CTE = f"""
review_records AS (
  SELECT run_date, key, page, CAST(position AS INTEGER) AS position,
    {_int('$.id', 'e')} AS review_id,
    {_int('$.customer_id', 'e')} AS customer_id,
    {_int('$.product_id', 'e')} AS product_id,
    {_int('$.seller.id', 'e')} AS seller_id,
    {_int('$.rating', 'e')} AS rating,
    {_int('$.thank_count', 'e')} AS thank_count,
    {_int('$.created_at', 'e')} AS created_at,
    {_int('$.created_by.id', 'e')} AS customer_ref,
    {_txt('$.created_by.name', 'e')} AS name,
    {_txt('$.created_by.full_name', 'e')} AS full_name,
    {_txt('$.created_by.region', 'e')} AS region,
    make_timestamp({_int('$.created_by.created_time', 'e')} * 1000000) AS created_time,
    fetched_at
  FROM review_items
)"""

COMPLETE_REVIEWS_CTE = """
review_runs AS (SELECT DISTINCT run_date, key FROM review_pages),
review_valid_pages AS (SELECT DISTINCT run_date, key, page FROM review_decoded WHERE page_valid),
review_run_status AS (
  SELECT r.run_date, r.key, c.last_page,
    c.last_page IS NOT NULL AND (c.last_page <= 0 OR c.last_page = (
      SELECT count(*) FROM review_valid_pages v
      WHERE v.run_date = r.run_date AND v.key = r.key AND v.page BETWEEN 1 AND c.last_page)) AS complete
  FROM review_runs r LEFT JOIN review_counts c USING (run_date, key)
),
complete_reviews AS (
  SELECT rr.* FROM review_records rr
  JOIN review_run_status s USING (run_date, key) WHERE s.complete
)"""

LATEST_ATTEMPTS_SQL = f"""
WITH attempts AS (
  SELECT 'listing' AS source, * FROM listing_pages
  UNION ALL SELECT 'product', * FROM product_pages
  UNION ALL SELECT 'review', * FROM review_pages
),
flagged AS (
  SELECT source, run_date, key, page, response_id, status, fetched_at,
         coalesce(status = 200 AND ({OBJECT_BODY}) IS NOT NULL, false) AS valid
  FROM attempts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, run_date, key, page
                               ORDER BY valid DESC, fetched_at DESC, response_id DESC) AS rn,
         count(DISTINCT response_id) OVER (PARTITION BY source, run_date, key, page) AS attempts
  FROM flagged
)
SELECT source, run_date, key, page, response_id, status, fetched_at, valid AS chosen_valid, attempts
FROM ranked WHERE rn = 1
"""

PLAN_PAGES_SQL = f"""
WITH {LISTING_DECODED.strip()},
{REVIEW_DECODED.strip()}
SELECT 'listing' AS source, run_date, key, CAST(unnest(range(1, last_page + 1)) AS INTEGER) AS page,
       CAST(last_page AS INTEGER) AS last_page
FROM listing_counts WHERE last_page >= 1
UNION ALL
SELECT 'review', run_date, key, CAST(unnest(range(1, last_page + 1)) AS INTEGER), CAST(last_page AS INTEGER)
FROM review_counts WHERE last_page >= 1
"""

LISTING_PRODUCT_IDS_SQL = f"""
WITH {LISTING_DECODED.strip()}
SELECT run_date, key AS category_id, page, CAST(position AS INTEGER) AS position,
       {_int('$.id', 'e')} AS product_id
FROM listing_items
"""

PRODUCT_DETAILS_SQL = f"""
WITH {PRODUCTS_DECODED.strip()}
SELECT DISTINCT response_id, run_date, fetched_at, id, name, price, list_price, original_price,
       description, brand, categories, current_seller, stock_qty, quantity_sold
FROM products_valid
"""

REVIEW_RECORDS_SQL = f"""
WITH {REVIEW_DECODED.strip()},
{REVIEW_RECORDS_CTE.strip()}
SELECT * FROM review_records
"""

COMPLETE_REVIEWS_SQL = f"""
WITH {REVIEW_DECODED.strip()},
{REVIEW_RECORDS_CTE.strip()},
{COMPLETE_REVIEWS_CTE.strip()}
SELECT * FROM complete_reviews
"""

INGEST_REJECTS_SQL = f"""
WITH {LISTING_DECODED.strip()},
{REVIEW_DECODED.strip()},
{PRODUCTS_DECODED.strip()}
SELECT DISTINCT 'listing' AS source, response_id, run_date, key, page, status, reason
FROM listing_decoded WHERE reason IS NOT NULL
UNION
SELECT DISTINCT 'product', response_id, run_date, key, page, status, reason
FROM products_decoded WHERE reason IS NOT NULL
UNION
SELECT DISTINCT 'review', response_id, run_date, key, page, status, reason
FROM review_decoded WHERE reason IS NOT NULL
"""

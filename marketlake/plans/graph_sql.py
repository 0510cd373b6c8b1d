"""Reference SQL (DuckDB dialect) for :mod:`marketlake.plans.graph`."""

from marketlake.plans.model_sql import MODEL_CTES

_EDGES = f"""WITH RECURSIVE {MODEL_CTES.strip()},
edges AS (SELECT DISTINCT product_id, customer_id FROM fact_reviews
          WHERE product_id IS NOT NULL AND customer_id IS NOT NULL)"""

REVIEWER_COMPONENTS_SQL = (
    _EDGES
    + """,
pp AS (SELECT DISTINCT a.product_id AS p, b.product_id AS q FROM edges a JOIN edges b USING (customer_id)),
reach(p, q) AS (SELECT p, q FROM pp UNION SELECT r.p, pp.q FROM reach r JOIN pp ON r.q = pp.p),
comp AS (SELECT p AS product_id, min(q) AS component_id FROM reach GROUP BY p)
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_products FROM comp
"""
)

SIMILAR_PRODUCTS_SQL = (
    _EDGES
    + """,
sizes AS (SELECT product_id, count(*) AS n FROM edges GROUP BY product_id),
shared AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS shared
           FROM edges a JOIN edges b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
           GROUP BY ALL HAVING count(*) >= 2),
sim AS (SELECT p, q, shared, shared / (sp.n + sq.n - shared) AS similarity
        FROM shared JOIN sizes sp ON sp.product_id = p JOIN sizes sq ON sq.product_id = q)
SELECT p AS product_id, CAST(rank AS INTEGER) AS rank, q AS other_product_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS rank FROM sim)
WHERE rank <= 5
"""
)

"""Reference SQL (DuckDB dialect) for the load jobs of :mod:`marketlake.jobs.loads`.

A load of run date D leaves the tables the warehouse queries give on D's
rows alone; a backfill leaves the tables they give over all dates.  Both
are stated here as row counts per table.
"""

from marketlake.plans.model_sql import MODEL_CTES

TABLES = ("dim_products", "dim_sellers", "dim_customers", "dim_date", "fact_daily_prices", "fact_reviews")

LATEST_PRODUCT_RUN = "(SELECT max(run_date) FROM product_pages)"
LATEST_REVIEW_RUN = "(SELECT max(run_date) FROM review_pages)"


def model_ctes_for(run_date_sql: str | None = None) -> str:
    """The warehouse CTEs over the rows of one run date (all dates when None)."""
    return model_ctes_where(None if run_date_sql is None else f"run_date = {run_date_sql}")


def model_ctes_where(predicate: str | None) -> str:
    """The warehouse CTEs over the landed rows that satisfy ``predicate``."""
    ctes = MODEL_CTES
    if predicate is not None:
        for t in ("product_pages", "review_pages", "listing_pages"):
            ctes = ctes.replace(f"FROM {t}", f"FROM (SELECT * FROM {t} WHERE {predicate}) {t}")
    return ctes


def counts_sql(ctes: str) -> str:
    return _counts(ctes)


def _counts(ctes: str) -> str:
    parts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)
    return f"WITH {ctes.strip()}\n{parts}\n"


DAILY_LOAD_SQL = _counts(model_ctes_for(LATEST_PRODUCT_RUN))
BACKFILL_LOADS_SQL = _counts(model_ctes_for(None))
PRODUCT_LOAD_SQL = f"WITH {model_ctes_for(LATEST_PRODUCT_RUN).strip()}\nSELECT * FROM fact_daily_prices\n"
REVIEW_LOAD_SQL = f"WITH {model_ctes_for(LATEST_REVIEW_RUN).strip()}\nSELECT * FROM fact_reviews\n"

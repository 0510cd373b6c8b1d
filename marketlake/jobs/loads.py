"""The daily warehouse load and its parts, backfills and calendar upkeep.

One run date's landed listing, product and review responses become the
six warehouse tables of :mod:`marketlake.sinks.tables`.  Each step is safe
to repeat: dimensions and review facts are upserted by key, the price
snapshot replaces only its own date, the calendar only gains dates, and a
table version becomes visible only once fully written.  Loading the same
date again therefore changes nothing, and a load stopped after any step
can simply be rerun.

Order within a load: rejects, calendar, dimensions, then facts, so a fact
never refers to a calendar date that is not stored yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import calendar_rows, date_key
from marketlake.plans import crawl
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.session import fresh_dir, stored
from marketlake.sinks.tables import WAREHOUSE_TABLES, TableSpec, Warehouse
from marketlake.sources import payloads as P

# Bookkeeping tables kept beside the six warehouse tables.
REJECTS = TableSpec(
    "load_rejects",
    "source STRING, response_id BIGINT, key BIGINT, page INT, status INT, reason STRING, run_date DATE",
    None,
    partition="run_date",
)
LOAD_LOG = TableSpec(
    "load_log",
    "loaded_at TIMESTAMP_NTZ, run_date DATE",
    None,
    partition="run_date",
)
# Run dates that no backfill or catch-up load may use.
WITHDRAWN = TableSpec("withdrawn_runs", "run_date DATE", ("run_date",))


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a number of table writes."""


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    tables = dict(WAREHOUSE_TABLES)
    tables[REJECTS.name] = REJECTS
    tables[LOAD_LOG.name] = LOAD_LOG
    tables[WITHDRAWN.name] = WITHDRAWN
    return Warehouse(spark, root, tables)


def table_counts(wh: Warehouse) -> DataFrame:
    rows = [(name, wh.count(name)) for name in WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def decoded_products(product: DataFrame) -> DataFrame:
    """Product responses with what prices and sellers need, and why others are rejected.

    Kept: bodies are by far the largest part of the input, so a job decodes
    each of them once and takes all its tables from here.
    """
    return P.decode_products(product, M.PRICE_FIELDS).persist()


def decoded_reviews(review: DataFrame) -> DataFrame:
    """Review pages, kept like :func:`decoded_products`."""
    return P.decode_pages(review, "review").persist()


def day_rejects(listing, products, pages) -> DataFrame:
    """Rejects among landed listings, decoded products and decoded review pages."""
    responses = I.rejects_of(listing=P.decode_pages(listing, "listing"), product=products, review=pages).select(
        "source", "response_id", "key", "page", "status", "reason", "run_date"
    )
    runs = I.incomplete_review_runs_of(pages).select(
        "source", F.lit(None).cast("bigint").alias("response_id"), "key",
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("status"),
        F.lit("incomplete_review_pages").alias("reason"), "run_date",
    )
    return responses.unionByName(runs)


class DayLoad:
    """Plans of the load of one or more run dates; nothing runs until :meth:`run`.

    Several dates load as one merge.  Every table's rule prefers the later
    run date (dimensions and review facts keep the version of the latest
    run date, prices replace each date's own partition, the calendar only
    gains dates), so loading consecutive dates together ends in exactly the
    state of loading them one after another, with one table rewrite instead
    of one per date.

    ``sources`` names the landed tables that may change the warehouse; rejects
    are recorded for all of them.  With ``product_ids`` (a table whose first
    column holds ids) only these products' details and reviews count.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, run_dates,
        sources=("product", "review"), product_ids: DataFrame | None = None,
    ):
        self.spark = spark
        if not isinstance(run_dates, (list, tuple, set)):
            run_dates = [run_dates]
        self.run_dates = sorted({_as_date(d) for d in run_dates})
        self.listing = self._landed(data_dir, "listing")
        self.product = self._landed(data_dir, "product", product_ids)
        self.review = self._landed(data_dir, "review", product_ids)
        self.products, self.pages = decoded_products(self.product), decoded_reviews(self.review)
        self.valid = self.products.where(F.col("reason").isNull() & F.lit("product" in sources))
        self.complete = I.complete_reviews_of(self.pages.where(F.lit("review" in sources))).persist()
        self.prices = M.fact_daily_prices_from(self.valid)
        self.reviews = M.fact_reviews_from(self.complete)

    def _landed(self, data_dir, source, product_ids=None):
        df = I.landed(self.spark, data_dir, source).where(F.col("run_date").isin(*self.run_dates))
        if product_ids is None:
            return df
        return df.join(product_ids.toDF("key", *product_ids.columns[1:]), "key", "left_semi")

    def release(self) -> None:
        for kept in (self.complete, self.pages, self.products):
            kept.unpersist()

    def steps(self, wh: Warehouse):
        """(table, action) pairs in load order."""
        return [
            (REJECTS.name, lambda: wh.replace_partitions(
                REJECTS.name, day_rejects(self.listing, self.products, self.pages), self.run_dates)),
            ("dim_date", lambda: wh.insert_if_absent("dim_date", M.dim_date_from(self.prices, self.reviews))),
            # One row per key by construction, so the key check is skipped.
            ("dim_products", lambda: wh.upsert("dim_products", M.dim_products_of(self.product, self.valid), checked=True)),
            ("dim_sellers", lambda: wh.upsert("dim_sellers", M.dim_sellers_from(self.valid), checked=True)),
            ("dim_customers", lambda: wh.upsert("dim_customers", M.dim_customers_from(self.complete), checked=True)),
            ("fact_daily_prices", self._replace_prices(wh)),
            ("fact_reviews", lambda: wh.upsert("fact_reviews", self.reviews, checked=True)),
            (LOAD_LOG.name, lambda: wh.replace_partitions(
                LOAD_LOG.name,
                self.spark.createDataFrame([(d,) for d in self.run_dates], "run_date DATE").select(
                    F.current_timestamp().cast("timestamp_ntz").alias("loaded_at"), "run_date"
                ),
            )),
        ]

    def _replace_prices(self, wh: Warehouse):
        def run():
            rows = self.prices.persist()
            try:
                # An empty snapshot leaves the stored date as it was.
                if not rows.isEmpty():
                    wh.replace_partitions("fact_daily_prices", rows)
            finally:
                rows.unpersist()
        return run

    def run(self, wh: Warehouse, only=None, stop_after: int | None = None) -> None:
        wh.ensure_all()
        done = 0
        for name, action in self.steps(wh):
            if only is not None and name not in only:
                continue
            action()
            done += 1
            if stop_after is not None and done >= stop_after:
                raise LoadStopped(f"stopped after {done} table writes")


def load_day(
    spark: SparkSession, data_dir: str, warehouse_root: str, run_date,
    stop_after: int | None = None, product_ids: DataFrame | None = None,
) -> Warehouse:
    """Load one run date (or a list of consecutive run dates) into the warehouse at ``warehouse_root``."""
    wh = open_warehouse(spark, warehouse_root)
    day = DayLoad(spark, data_dir, run_date, product_ids=product_ids)
    try:
        day.run(wh, stop_after=stop_after)
    finally:
        day.release()
    return wh


def landed_run_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """Distinct run dates of the three landed tables, oldest first (a few hundred at most per year)."""
    dates = None
    for source in ("listing", "product", "review"):
        d = I.landed(spark, data_dir, source).select("run_date").distinct()
        dates = d if dates is None else dates.unionByName(d)
    return [r[0] for r in dates.distinct().orderBy("run_date").collect()]


def loaded_run_dates(wh: Warehouse) -> set:
    if not wh.exists(LOAD_LOG.name):
        return set()
    return {r[0] for r in wh.read(LOAD_LOG.name).select("run_date").distinct().collect()}


def withdrawn_run_dates(wh: Warehouse) -> set:
    return {r[0] for r in wh.read(WITHDRAWN.name).collect()} if wh.exists(WITHDRAWN.name) else set()


def landed_for(wh: Warehouse, data_dir: str, source: str) -> DataFrame:
    """Landed responses without those of withdrawn run dates."""
    responses, aside = I.landed(wh.spark, data_dir, source), withdrawn_run_dates(wh)
    return responses.where(~F.col("run_date").isin(*aside)) if aside else responses


# --------------------------------------------------------------------------
# Named jobs over a data folder.  Each writes to a new warehouse under the
# session's shared work folder unless a warehouse root is given.


def latest_product_run_date(spark: SparkSession, data_dir: str):
    return I.landed(spark, data_dir, "product").agg(F.max("run_date")).first()[0]


def daily_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None, run_date=None) -> DataFrame:
    """Load one run date into the six warehouse tables; returns row counts per table."""
    run_date = run_date or latest_product_run_date(spark, data_dir)
    root = warehouse_root or fresh_dir(spark, "warehouse")
    wh = load_day(spark, data_dir, root, run_date)
    return table_counts(wh)


def chosen_products_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_date="2024-01-01",
    product_ids: DataFrame | None = None,
    sample_size: int = 10,
    seed: str = "42",
) -> DataFrame:
    """Load one run date for chosen products only; returns what each of them brought.

    The products come from ``product_ids`` (first column; nulls and repeats are
    ignored) or else are ``sample_size`` ids drawn from that day's listing.
    """
    run_date = _as_date(run_date)
    if product_ids is None:
        product_ids = crawl.sample_ids(spark, data_dir, run_date, seed, sample_size)
    ids = product_ids.select(F.col(product_ids.columns[0]).cast("bigint").alias("product_id"))
    ids = stored(ids.where("product_id IS NOT NULL").distinct(), "chosen-products")
    wh = load_day(spark, data_dir, warehouse_root or fresh_dir(spark, "warehouse"), run_date, product_ids=ids)
    known = wh.read("dim_products").select("product_id", F.lit(True).alias("_known"))
    prices = wh.read("fact_daily_prices").where(date_key(F.lit(run_date)) == F.col("date_id"))
    reviews = wh.read("fact_reviews").groupBy("product_id").agg(F.count(F.lit(1)).alias("_reviews"))
    rows = ids.join(known, "product_id", "left").join(prices.select("product_id", "price"), "product_id", "left")
    return rows.join(reviews, "product_id", "left").select(
        "product_id",
        F.coalesce("_known", F.lit(False)).alias("loaded"),
        "price",
        F.coalesce("_reviews", F.lit(0)).cast("bigint").alias("reviews"),
    )


def backfill_loads(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None, batch_days: int = 31
) -> DataFrame:
    """Load every landed run date but withdrawn ones, oldest first, resuming at the first date not yet loaded.

    Dates are loaded in ascending batches of ``batch_days`` consecutive run
    dates, each logged once it is stored, so a stopped backfill goes on after
    the last full batch; see :class:`DayLoad` for why a batch ends in the same
    state as loading its dates one by one.
    """
    root = warehouse_root or fresh_dir(spark, "warehouse")
    wh = open_warehouse(spark, root)
    done = loaded_run_dates(wh)
    aside = withdrawn_run_dates(wh)
    dates = [d for d in landed_run_dates(spark, data_dir) if d not in aside]
    missing = [d for d in dates if d not in done]
    # Resume from the first date not yet loaded and reload every later date,
    # so that later dates are always applied after earlier ones.
    pending = [d for d in dates if missing and d >= missing[0]]
    for i in range(0, len(pending), batch_days):
        load_day(spark, data_dir, root, pending[i:i + batch_days])
    wh.ensure_all()
    return table_counts(wh)


def product_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None, run_date=None) -> DataFrame:
    """Products part of a daily load; returns the price rows written for the date."""
    run_date = _as_date(run_date or latest_product_run_date(spark, data_dir))
    root = warehouse_root or fresh_dir(spark, "warehouse")
    wh = open_warehouse(spark, root)
    day = DayLoad(spark, data_dir, run_date, sources=("product",))
    try:
        day.run(wh, only={REJECTS.name, "dim_date", "dim_products", "dim_sellers", "fact_daily_prices"})
        written = not day.valid.isEmpty()
    finally:
        day.release()
    return wh.read("fact_daily_prices").where(F.lit(written) & (F.col("date_id") == date_key(F.lit(run_date))))


def review_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None, run_date=None) -> DataFrame:
    """Reviews part of a daily load; returns the review facts of the date."""
    run_date = _as_date(
        run_date or I.landed(spark, data_dir, "review").agg(F.max("run_date")).first()[0]
    )
    root = warehouse_root or fresh_dir(spark, "warehouse")
    wh = open_warehouse(spark, root)
    day = DayLoad(spark, data_dir, run_date, sources=("review",))
    try:
        day.reviews = stored(day.reviews, "loaded-reviews")
        day.run(wh, only={REJECTS.name, "dim_date", "dim_customers", "fact_reviews"})
    finally:
        day.release()
    return day.reviews


def ensure_calendar_dates(wh: Warehouse, dates: DataFrame, column: str = "date") -> DataFrame:
    """Make sure each DATE in ``dates`` has a stored calendar row; returns those rows."""
    rows = calendar_rows(dates.select(date_key(column).alias("date_id")))
    wh.insert_if_absent("dim_date", rows)
    return wh.read("dim_date").join(rows.select("date_id"), "date_id", "left_semi")


def calendar_run_date(wh: Warehouse, run_date) -> DataFrame:
    """Make sure one run date is in the stored calendar; returns its calendar row."""
    d = _as_date(run_date)
    return ensure_calendar_dates(wh, wh.spark.range(1).select(F.lit(d).alias("date")))

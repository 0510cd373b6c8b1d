"""Crawl health, pre-load checks, calendar probes and request planning.

These queries watch the landed data itself: which requests failed, which
landed late, which fields the payloads carry, which keys would break a
load, and which requests a stopped crawl still owes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import calendar_rows, date_key
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.session import fresh_dir
from marketlake.sources import payloads as P
from marketlake.sources.landed import read_all_responses

DEFAULT_SAMPLE_SEED = "marketlake"
DEFAULT_SAMPLE_SIZE = 10


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and distinct keys per source, run date and status."""
    rows = read_all_responses(spark, data_dir, ["response_id", "run_date", "key", "status"])
    return rows.groupBy("source", "run_date", "status").agg(
        F.countDistinct("response_id").alias("responses"), F.countDistinct("key").alias("keys")
    )


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts that landed on a later day than their run date."""
    rows = read_all_responses(spark, data_dir, ["response_id", "run_date", "fetched_at"])
    late = rows.where(F.to_date("fetched_at") > F.col("run_date")).select(
        "source", "response_id", "run_date", "fetched_at",
        F.datediff(F.to_date("fetched_at"), F.col("run_date")).alias("days_late"),
    )
    return late.dropDuplicates(["source", "response_id"])


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields carried by product bodies per run date, against the declared ones."""
    rows = I.landed(spark, data_dir, "product")
    ok = rows.where(P.is_ok_object(F.col("status"), "body"))
    fields = ok.select("run_date", "response_id", F.explode(F.json_object_keys("body")).alias("field_name"))
    out = fields.groupBy("run_date", "field_name").agg(F.countDistinct("response_id").alias("responses"))
    return out.withColumn("declared", F.col("field_name").isin(*P.PRODUCT_FIELDS))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys arriving with more than one distinct version on the same run date."""
    valid = M._valid_products(spark, data_dir)
    complete = I.complete_reviews_from(I.landed(spark, data_dir, "review"))
    candidates = [
        ("dim_products", M.product_rows(valid), M.DIM_PRODUCTS_COLUMNS),
        ("dim_sellers", M.seller_rows(valid), M.DIM_SELLERS_COLUMNS),
        ("dim_customers", M.customer_rows(complete), M.DIM_CUSTOMERS_COLUMNS),
    ]
    out = None
    for table, rows, cols in candidates:
        counted = rows.groupBy(F.col(cols[0]).alias("key_value"), "run_date").agg(
            F.countDistinct(F.struct(*cols)).alias("versions")
        )
        counted = counted.where(F.col("versions") >= 2).select(
            F.lit(table).alias("table_name"), "key_value", "run_date", "versions"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys and keys held by more than one row, before loading."""
    details = I.product_details(spark, data_dir).select(F.col("id").alias("key_value"))
    records = I.review_records(spark, data_dir).select(F.col("review_id").alias("key_value"))
    out = None
    for table, keys in (("product_details", details), ("review_records", records)):
        counted = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
        bad = counted.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"), "key_value", "row_count"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


# --------------------------------------------------------------------------
# Calendar


def missing_calendar_rows(new_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Calendar rows of the date keys in ``new_keys`` that ``stored`` lacks."""
    keys = new_keys.select(F.col("date_id").cast("bigint").alias("date_id")).where(
        F.col("date_id").isNotNull()
    ).distinct()
    return calendar_rows(keys.join(stored.select("date_id"), "date_id", "left_anti"))


def calendar_missing_dates(spark: SparkSession, data_dir: str, stored_before: int = 20240201) -> DataFrame:
    """Fact dates a stored calendar (here: the dates before ``stored_before``) does not hold."""
    valid = M._valid_products(spark, data_dir, fields=M.PRICE_FIELDS)
    complete = I.complete_reviews_from(I.landed(spark, data_dir, "review"))
    prices = M.fact_daily_prices_from(valid)
    reviews = M.fact_reviews_from(complete)
    stored = M.dim_date_from(prices, reviews).where(F.col("date_id") < stored_before)
    new = prices.select("date_id").unionByName(reviews.select("date_id"))
    return missing_calendar_rows(new, stored)


def calendar_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product run date: whether the calendar of review dates holds it."""
    reviews = M.fact_reviews(spark, data_dir)
    cal = calendar_rows(reviews.select("date_id")).select(F.col("date").alias("run_date"), F.lit(True).alias("present"))
    runs = I.landed(spark, data_dir, "product").select("run_date").distinct()
    return runs.join(cal, "run_date", "left").select(
        "run_date", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


# --------------------------------------------------------------------------
# Lookups, samples and resumable crawls


def latest_run_date(spark: SparkSession, data_dir: str, source: str = "listing"):
    """The newest run date landed for a source (one scalar)."""
    return I.landed(spark, data_dir, source).agg(F.max("run_date")).first()[0]


def listed_ids(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    """Distinct non-null product ids on the valid listing pages of one run date."""
    ids = I.listing_product_ids_from(I.landed(spark, data_dir, "listing", run_date))
    return ids.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def lookup_by_ids(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Detail and review responses of the products listed on a run date."""
    run_date = run_date or latest_run_date(spark, data_dir)
    ids = listed_ids(spark, data_dir, run_date).withColumnRenamed("product_id", "key")
    out = None
    for source in ("product", "review"):
        rows = I.landed(spark, data_dir, source, run_date).select(
            F.lit(source).alias("source"), "response_id", "key", "page"
        )
        rows = rows.join(ids, "key", "left_semi").dropDuplicates(["response_id"])
        out = rows if out is None else out.unionByName(rows)
    return out.select("source", "response_id", "key", "page")


def sample_ids(
    spark: SparkSession,
    data_dir: str,
    run_date=None,
    seed: str = DEFAULT_SAMPLE_SEED,
    n: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Exactly min(n, candidates) distinct listed ids, chosen reproducibly from a seed.

    Candidates are ordered by the MD5 hex digest of ``seed + ':' + id`` and
    then by id; the order does not depend on partitioning.
    """
    run_date = run_date or latest_run_date(spark, data_dir)
    ids = listed_ids(spark, data_dir, run_date)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("product_id").cast("string")))
    return ids.orderBy(digest, "product_id").limit(max(int(n), 0)).select("product_id")


def pending_requests(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Requests of a stopped crawl that still lack a valid response."""
    run_date = run_date or latest_run_date(spark, data_dir)
    listing = P.decode_pages(I.landed(spark, data_dir, "listing", run_date), "listing")
    review = P.decode_pages(I.landed(spark, data_dir, "review", run_date), "review")
    product = P.decode_products(I.landed(spark, data_dir, "product", run_date), ["id"])
    requested = None
    valid = None
    planned = []
    for kind, pages in (("listing", listing), ("review", review)):
        req = pages.select(F.lit(kind).alias("kind"), "key", "page")
        ok = pages.where(F.col("reason").isNull())
        requested = req if requested is None else requested.unionByName(req)
        okk = ok.select(F.lit(kind).alias("kind"), "key", "page")
        valid = okk if valid is None else valid.unionByName(okk)
        firsts = ok.where((F.col("page") == 1) & (F.col("last_page") >= 2))
        planned.append(
            firsts.select(
                F.lit(kind).alias("kind"), "key",
                F.explode(F.sequence(F.lit(2), F.col("last_page").cast("int"))).alias("page"),
            )
        )
    requested = requested.unionByName(product.select(F.lit("product").alias("kind"), "key", "page"))
    product_ok = F.col("reason").isNull() | ((F.col("reason") == "bad_type") & F.col("id").isNotNull())
    valid = valid.unionByName(
        product.where(product_ok).select(F.lit("product").alias("kind"), "key", "page")
    )
    listed = listing.where("reason IS NULL").select(F.explode("items.product_id").alias("key")).where(
        F.col("key").isNotNull()
    )
    planned.append(listed.select(F.lit("product").alias("kind"), "key", F.lit(1).alias("page")))
    wanted = requested
    for p in planned:
        wanted = wanted.unionByName(p)
    return wanted.distinct().join(valid.distinct(), ["kind", "key", "page"], "left_anti")


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: what was listed, planned and fetched against what reached the facts.

    A run date is fit for use when ``missing_pages`` and ``unplanned`` are 0
    and ``priced`` equals ``listed``.
    """
    sources = {source: I.landed(spark, data_dir, source) for source in ("listing", "product", "review")}
    dates = None
    for responses in sources.values():
        found = responses.select("run_date").distinct()
        dates = found if dates is None else dates.union(found)
    dates = dates.distinct()

    listed = I.listing_product_ids_from(sources["listing"]).where("product_id IS NOT NULL")
    listed = listed.select(date_key("run_date").alias("date_id"), "product_id", F.lit(True).alias("_listed")).distinct()
    prices = M.fact_daily_prices(spark, data_dir).select("date_id", "product_id", F.lit(True).alias("_priced"))
    products = listed.join(prices, ["date_id", "product_id"], "full").groupBy("date_id").agg(
        F.count("_listed").alias("listed"),
        F.count_if(F.col("_listed") & F.col("_priced")).alias("priced"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted"),
    )

    runs = I.page_run_status(sources["listing"], "listing").withColumn("_review", F.lit(False)).unionByName(
        I.page_run_status(sources["review"]).withColumn("_review", F.lit(True))
    )
    planned = F.greatest(F.coalesce("last_page", F.lit(0)), F.lit(0))
    pages = runs.groupBy("run_date").agg(
        F.count_if(F.col("last_page").isNull()).alias("unplanned"),
        F.sum(planned).alias("planned_pages"),
        F.sum(planned - F.when(planned > 0, F.col("valid_pages")).otherwise(0)).alias("missing_pages"),
        F.count_if("_review").alias("review_runs"),
        F.count_if(F.col("_review") & F.col("complete")).alias("complete_runs"),
    )
    counts = ("listed", "priced", "unlisted", "unplanned", "planned_pages", "missing_pages", "review_runs", "complete_runs")
    rows = dates.withColumn("date_id", date_key("run_date")).join(products, "date_id", "left").join(pages, "run_date", "left")
    return rows.select("run_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


# --------------------------------------------------------------------------
# Inferred-schema scan


def json_scan(spark: SparkSession, data_dir: str, source: str = "product") -> DataFrame:
    """Valid JSON-object bodies read into a nested table with an inferred schema.

    Bodies are landed once as JSON lines (one record per response, newline
    characters between tokens replaced by spaces) under the shared work
    folder, then read back with Spark's JSON reader, which infers the schema
    from all records.  Output: response_id, run_date and ``body`` as the
    inferred struct.
    """
    rows = I.landed(spark, data_dir, source).where(P.is_ok_object(F.col("status"), "body"))
    line = F.concat(
        F.lit('{"response_id":'), F.col("response_id").cast("string"),
        F.lit(',"run_date":"'), F.col("run_date").cast("string"),
        F.lit('","body":'), F.regexp_replace("body", "[\\r\\n]", " "), F.lit("}"),
    )
    path = fresh_dir(spark, f"json-scan-{source}")
    rows.select(line.alias("value")).write.mode("errorifexists").text(path)
    scanned = spark.read.option("mode", "PERMISSIVE").json(path)
    return scanned.select(F.col("response_id").cast("bigint"), F.col("run_date").cast("date"), "body")

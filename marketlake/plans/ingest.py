"""Ingest: from landed raw responses to typed, validated records.

Every function here is a pure ``DataFrame`` plan over the landed tables
(see :mod:`marketlake.sources.landed`).  Public functions taking
``(spark, data_dir)`` are the named queries of the library; the
``*_from`` variants take already-read frames so that loads can restrict a
run date once, at the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.latest import latest_per_key
from marketlake.sources import payloads as P
from marketlake.sources.landed import read_all_responses, read_responses

ORDER_ATTEMPT = ("fetched_at", "response_id")


def landed(spark: SparkSession, data_dir: str, source: str, run_date=None) -> DataFrame:
    """Landed attempts of one source, optionally of one run date only."""
    df = read_responses(spark, data_dir, source)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return df


# --------------------------------------------------------------------------
# Attempts and page plans


def latest_attempts_from(responses: DataFrame) -> DataFrame:
    """One chosen attempt per request (source, run_date, key, page).

    The latest valid attempt (status 200, JSON object body) wins; when none
    is valid, the latest attempt.  ``attempts`` counts distinct response ids.
    """
    df = responses.select(
        "source", "run_date", "key", "page", "response_id", "status", "fetched_at",
        P.is_ok_object(F.col("status"), "body").alias("valid"),
    )
    out = df.groupBy("source", "run_date", "key", "page").agg(
        F.max_by(
            F.struct("response_id", "status", "fetched_at", "valid"),
            F.struct("valid", "fetched_at", "response_id"),
        ).alias("c"),
        F.countDistinct("response_id").alias("attempts"),
    )
    return out.select(
        "source", "run_date", "key", "page",
        F.col("c.response_id").alias("response_id"),
        F.col("c.status").alias("status"),
        F.col("c.fetched_at").alias("fetched_at"),
        F.col("c.valid").alias("chosen_valid"),
        "attempts",
    )


def latest_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse retried and repeated attempts into one chosen response per request."""
    return latest_attempts_from(read_all_responses(spark, data_dir))


def page_summary(decoded: DataFrame) -> DataFrame:
    """One row per requested page (run_date, key, page), from one aggregation:

    ``chosen``: the valid attempt with the latest fetched_at, then largest
    response_id (struct of response_id, fetched_at, items; NULL when no
    attempt is valid) and ``last_page``: the integer paging.last_page of
    the latest usable attempt of a page 1 (NULL otherwise).
    """
    order = F.struct(*ORDER_ATTEMPT)
    usable = (F.col("page") == 1) & F.col("last_page").isNotNull()
    return decoded.groupBy("run_date", "key", "page").agg(
        F.max_by(
            F.when(F.col("page_valid"), F.struct("response_id", "fetched_at", "items")),
            F.when(F.col("page_valid"), order),
        ).alias("chosen"),
        F.max_by(F.when(usable, F.col("last_page")), F.when(usable, order)).alias("last_page"),
    )


def chosen_pages(summary: DataFrame) -> DataFrame:
    """Per (run_date, key, page): the valid page attempt with the latest
    fetched_at, then largest response_id, with its items."""
    return summary.where(F.col("chosen").isNotNull()).select(
        "run_date", "key", "page",
        F.col("chosen.response_id").alias("response_id"),
        F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.items").alias("items"),
    )


def page_counts(summary: DataFrame) -> DataFrame:
    """Per (run_date, key): ``last_page`` from the latest usable page 1
    (status 200, JSON object, integer paging.last_page)."""
    return summary.where((F.col("page") == 1) & F.col("last_page").isNotNull()).select(
        "run_date", "key", "last_page"
    )


def plan_pages_from(listing: DataFrame, review: DataFrame) -> DataFrame:
    frames = []
    for source, raw in (("listing", listing), ("review", review)):
        counts = page_counts(page_summary(P.decode_pages(raw, source))).where(F.col("last_page") >= 1)
        frames.append(
            counts.select(
                F.lit(source).alias("source"),
                "run_date",
                "key",
                F.explode(F.sequence(F.lit(1), F.col("last_page").cast("int"))).alias("page"),
                F.col("last_page").cast("int").alias("last_page"),
            )
        )
    return frames[0].unionByName(frames[1])


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page each listing or review sequence should have, per run date."""
    return plan_pages_from(landed(spark, data_dir, "listing"), landed(spark, data_dir, "review"))


# --------------------------------------------------------------------------
# Listings


def listing_product_ids_from(listing: DataFrame) -> DataFrame:
    pages = chosen_pages(page_summary(P.decode_pages(listing, "listing")))
    return pages.select(
        "run_date",
        F.col("key").alias("category_id"),
        "page",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "run_date", "category_id", "page",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.product_id").alias("product_id"),
    )


def listing_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product id on valid listing pages, repeats kept, with its place."""
    return listing_product_ids_from(landed(spark, data_dir, "listing"))


# --------------------------------------------------------------------------
# Products


def valid_products(product: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Decoded product responses that pass every check (not deduplicated), with all values or only ``fields``."""
    return P.decode_products(product, fields).where(F.col("reason").isNull())


def product_details_from(product: DataFrame) -> DataFrame:
    return valid_products(product).select(*P.PRODUCT_DETAIL_COLUMNS).dropDuplicates(["response_id"])


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product records, one per valid product response."""
    return product_details_from(landed(spark, data_dir, "product"))


# --------------------------------------------------------------------------
# Reviews


def _records_from_pages(pages: DataFrame, with_text: bool) -> DataFrame:
    exploded = pages.select(
        "run_date", "key", "page", "fetched_at", F.posexplode("items").alias("pos", "item")
    )
    return exploded.select(
        "run_date", "key", "page",
        (F.col("pos") + 1).cast("int").alias("position"),
        *P.review_item_columns("item", with_text=with_text),
        "fetched_at",
    )


def review_records_from(review: DataFrame, with_text: bool = False) -> DataFrame:
    pages = chosen_pages(page_summary(P.decode_pages(review, "review", with_text=with_text)))
    return _records_from_pages(pages, with_text)


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per review occurrence on valid review pages."""
    return review_records_from(landed(spark, data_dir, "review")).select(*P.REVIEW_RECORD_COLUMNS)


def page_runs(summary: DataFrame) -> DataFrame:
    """``page_summary`` with the state of each page's product-run beside it.

    Adds ``run_last_page``, ``valid_pages`` (planned pages that arrived valid)
    and ``complete``.  A run whose page 1 gives no integer last_page is
    incomplete; last_page 0 or below is complete with nothing to read.  The
    windows share one shuffle, so every body is parsed once.
    """
    run = Window.partitionBy("run_date", "key")
    last, n = F.col("run_last_page"), F.col("valid_pages")
    arrived = F.col("chosen").isNotNull() & F.col("page").between(F.lit(1), last)
    keyed = F.col("run_date").isNotNull() & F.col("key").isNotNull()
    return (
        summary.withColumn("run_last_page", F.max("last_page").over(run))
        .withColumn("valid_pages", F.count(F.when(arrived, 1)).over(run))
        .withColumn("complete", keyed & last.isNotNull() & ((last <= 0) | (n == last)))
    )


def run_status_of(pages: DataFrame) -> DataFrame:
    """Per sequence of decoded pages: run_date, key, last_page, valid_pages, complete."""
    return page_runs(page_summary(pages)).select(
        "run_date", "key", F.col("run_last_page").alias("last_page"), "valid_pages", "complete"
    ).distinct()


def page_run_status(responses: DataFrame, kind: str = "review") -> DataFrame:
    """Per sequence of pages with any response: run_date, key, last_page, valid_pages, complete."""
    return run_status_of(P.decode_pages(responses, kind))


def complete_reviews_of(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Reviews of decoded pages whose product-run is complete."""
    return _records_from_pages(chosen_pages(page_runs(page_summary(pages)).where("complete")), with_text)


def complete_reviews_from(review: DataFrame, with_text: bool = False) -> DataFrame:
    return complete_reviews_of(P.decode_pages(review, "review", with_text=with_text), with_text)


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows of product-runs whose planned pages all arrived valid."""
    return complete_reviews_from(landed(spark, data_dir, "review")).select(*P.REVIEW_RECORD_COLUMNS)


def incomplete_review_runs_of(pages: DataFrame) -> DataFrame:
    """Product-runs set aside because a planned review page is missing or bad."""
    status = run_status_of(pages).where(~F.col("complete"))
    return status.select(
        F.lit("review").alias("source"), "run_date", "key", "last_page", "valid_pages",
        F.when(F.col("last_page").isNull(), F.lit("no_page_count"))
        .otherwise(F.lit("missing_pages")).alias("reason"),
    )


# --------------------------------------------------------------------------
# Rejects


def rejects_of(**decoded: DataFrame) -> DataFrame:
    """Decoded responses that are unusable, by the name of their source."""
    cols = ["source", "response_id", "run_date", "key", "page", "status", "reason"]
    out = None
    for source, f in decoded.items():
        f = f.select(F.lit(source).alias("source"), "*").where(F.col("reason").isNotNull()).select(*cols)
        out = f if out is None else out.unionByName(f)
    return out.dropDuplicates(["source", "response_id"])


def ingest_rejects_from(listing: DataFrame, product: DataFrame, review: DataFrame) -> DataFrame:
    return rejects_of(
        listing=P.decode_pages(listing, "listing"),
        product=P.decode_products(product, ["id"]),
        review=P.decode_pages(review, "review"),
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response that ingestion sets aside, with the reason."""
    return ingest_rejects_from(
        landed(spark, data_dir, "listing"),
        landed(spark, data_dir, "product"),
        landed(spark, data_dir, "review"),
    )

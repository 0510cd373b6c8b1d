"""Warehouse model: the four dimensions and two facts, built from landed data.

A constellation schema: ``fact_daily_prices`` (a daily snapshot per
product) and ``fact_reviews`` (one row per review) share the product,
seller and calendar dimensions; reviews also point at ``dim_customers``.

Every "latest version" choice is an aggregate (``max_by`` over an ordering
struct), so a key that holds a large share of the rows is reduced map-side
before any shuffle.  The ``*_from`` functions take decoded frames so the
daily load can reuse one parse for several tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import calendar_rows, date_key, epoch_to_utc_date, key_to_date
from marketlake.operators.latest import latest_per_key
from marketlake.plans import ingest as I
from marketlake.session import stored

DIM_PRODUCTS_COLUMNS = (
    "product_id", "name", "price", "list_price", "original_price", "description",
    "category_id", "brand_name", "category_name",
)
DIM_SELLERS_COLUMNS = ("seller_id", "seller_link", "seller_logo", "seller_name", "store_id")
DIM_CUSTOMERS_COLUMNS = ("customer_id", "name", "fullname", "region", "created_time")
FACT_PRICES_COLUMNS = (
    "product_id", "price", "list_price", "original_price", "stock_qty", "quantity_sold",
    "seller_id", "date_id",
)
FACT_REVIEWS_COLUMNS = (
    "review_id", "customer_id", "product_id", "seller_id", "rating", "thank_count", "date_id",
)

PRODUCT_ORDER = ("run_date", "fetched_at", "response_id")
# Product fields that the price fact is made of.
PRICE_FIELDS = ("id", "price", "list_price", "original_price", "stock_qty", "quantity_sold", "current_seller")


def product_rows(valid_products: DataFrame) -> DataFrame:
    """Dimension-shaped columns of each valid product response."""
    return valid_products.select(
        "run_date", "fetched_at", "response_id",
        F.col("id").alias("product_id"),
        "name", "price", "list_price", "original_price", "description",
        F.col("categories.id").alias("category_id"),
        F.col("brand.name").alias("brand_name"),
        F.col("categories.name").alias("category_name"),
    )


def seller_rows(valid_products: DataFrame) -> DataFrame:
    return valid_products.where(F.col("current_seller.id").isNotNull()).select(
        "run_date", "fetched_at", "response_id",
        F.col("current_seller.id").alias("seller_id"),
        F.col("current_seller.link").alias("seller_link"),
        F.col("current_seller.logo").alias("seller_logo"),
        F.col("current_seller.name").alias("seller_name"),
        F.col("current_seller.store_id").alias("store_id"),
    )


def customer_rows(complete: DataFrame) -> DataFrame:
    return complete.where(F.col("customer_ref").isNotNull()).select(
        "run_date", "created_at", "review_id", "fetched_at", "page", "position",
        F.col("customer_ref").alias("customer_id"),
        "name",
        F.col("full_name").alias("fullname"),
        "region", "created_time",
    )


def dim_products_from(valid_products: DataFrame) -> DataFrame:
    rows = product_rows(valid_products)
    return latest_per_key(rows, ["product_id"], PRODUCT_ORDER, DIM_PRODUCTS_COLUMNS[1:])


def dim_products_of(product: DataFrame, valid_products: DataFrame) -> DataFrame:
    """:func:`dim_products_from` when ``valid_products`` lacks names and descriptions.

    Only each product's latest response is read again for them, so long texts
    of all other days are neither kept nor sorted.
    """
    latest = latest_per_key(valid_products, ["id"], PRODUCT_ORDER, ["response_id"])
    latest = stored(latest.select("response_id"), "latest-responses")
    return dim_products_from(I.valid_products(product.join(latest, "response_id", "left_semi")))


def dim_sellers_from(valid_products: DataFrame) -> DataFrame:
    rows = seller_rows(valid_products)
    return latest_per_key(rows, ["seller_id"], PRODUCT_ORDER, DIM_SELLERS_COLUMNS[1:])


def dim_customers_from(complete: DataFrame) -> DataFrame:
    rows = customer_rows(complete)
    order = ("run_date", "created_at", "review_id", "fetched_at", "page", "position")
    return latest_per_key(rows, ["customer_id"], order, DIM_CUSTOMERS_COLUMNS[1:])


def fact_daily_prices_from(valid_products: DataFrame) -> DataFrame:
    """One snapshot row per (product, run date): the day's latest valid response."""
    rows = valid_products.select(
        "run_date", "fetched_at", "response_id",
        F.col("id").alias("product_id"),
        "price", "list_price", "original_price", "stock_qty", "quantity_sold",
        F.col("current_seller.id").alias("seller_id"),
    )
    picked = latest_per_key(
        rows, ["product_id", "run_date"], ("fetched_at", "response_id"), FACT_PRICES_COLUMNS[1:-1]
    )
    return picked.select(*FACT_PRICES_COLUMNS[:-1], date_key("run_date").alias("date_id"))


def fact_reviews_from(complete: DataFrame) -> DataFrame:
    """One row per review id: its latest occurrence in a complete product-run."""
    rows = complete.where(F.col("review_id").isNotNull()).select(
        "review_id", "run_date", "fetched_at", "page", "position",
        "customer_id", "product_id", "seller_id", "rating", "thank_count",
        date_key(epoch_to_utc_date("created_at")).alias("date_id"),
    )
    return latest_per_key(
        rows, ["review_id"], ("run_date", "fetched_at", "page", "position"), FACT_REVIEWS_COLUMNS[1:]
    )


def dim_date_from(prices: DataFrame, reviews: DataFrame) -> DataFrame:
    keys = prices.select("date_id").unionByName(reviews.select("date_id"))
    return calendar_rows(keys)


# --------------------------------------------------------------------------
# Named queries over a data folder.


def _valid_products(spark, data_dir, run_date=None, fields=None):
    return I.valid_products(I.landed(spark, data_dir, "product", run_date), fields)


def _complete(spark, data_dir, run_date=None):
    return I.complete_reviews_from(I.landed(spark, data_dir, "review", run_date))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: each product's latest name, prices, description, category and brand."""
    return dim_products_from(_valid_products(spark, data_dir))


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension: each current seller's latest link, logo, name and store."""
    return dim_sellers_from(_valid_products(spark, data_dir, fields=["current_seller"]))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: each review author's version from their latest review."""
    return dim_customers_from(_complete(spark, data_dir))


def fact_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price snapshot per product and run date."""
    return fact_daily_prices_from(_valid_products(spark, data_dir, fields=PRICE_FIELDS))


def prices_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price snapshot with each product's latest ``category_id``."""
    valid = _valid_products(spark, data_dir, fields=(*PRICE_FIELDS, "categories"))
    return fact_daily_prices_from(valid).join(product_categories_from(valid), "product_id", "left")


def product_categories_from(valid_products: DataFrame) -> DataFrame:
    """Each product's latest ``category_id``."""
    rows = valid_products.withColumnRenamed("id", "product_id")
    return latest_per_key(rows, ["product_id"], PRODUCT_ORDER, [F.col("categories.id").alias("category_id")])


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, category_id) of every product."""
    return product_categories_from(_valid_products(spark, data_dir, fields=["id", "categories"]))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fact, one row per review id."""
    return fact_reviews_from(_complete(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows of every date a price or review fact refers to."""
    return dim_date_from(fact_daily_prices(spark, data_dir), fact_reviews(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product cost on each day, with the day's calendar attributes."""
    # Every fact date has a calendar row by construction, so the calendar
    # attributes are computed in place rather than joined: no shuffle.
    prices = fact_daily_prices(spark, data_dir).withColumn("date", key_to_date("date_id"))
    return prices.select(
        "product_id", "date", "price", "list_price", "original_price",
        F.date_format("date", "EEEE").alias("weekday"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )

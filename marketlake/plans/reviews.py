"""Review analytics over ``fact_reviews`` and the dimensions.

Aggregations are computed before joining a dimension, so a join carries
one row per group rather than one per review.  Per-group top-k uses a
ranking window that Spark plans with a partial group limit ahead of the
shuffle.  The as-of price lookup avoids a per-product window over reviews
(a product may hold a large share of them) by joining on an exact
(product, day) key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions.dates import epoch_to_utc_date, key_to_date, month_start
from marketlake.operators.latest import latest_per_key
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.session import ship_package


def _reviews(spark, data_dir):
    return M.fact_reviews(spark, data_dir)


def _avg_rating():
    return F.avg("rating").alias("avg_rating")


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count, average rating and count of each star value."""
    rows = _reviews(spark, data_dir).where(F.col("product_id").isNotNull())
    stars = [F.count(F.when(F.col("rating") == k, 1)).alias(f"stars_{k}") for k in range(1, 6)]
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"), _avg_rating(), *stars)


def rating_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review count and average rating per product, by writing month."""
    rows = _reviews(spark, data_dir).where(F.col("product_id").isNotNull() & F.col("date_id").isNotNull())
    rows = rows.withColumn("month", month_start(key_to_date("date_id")))
    return rows.groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("reviews"), _avg_rating())


def seller_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: reviews, products reviewed, average rating and share of low ratings."""
    rows = _reviews(spark, data_dir).where(F.col("seller_id").isNotNull())
    rated = F.col("rating").isNotNull()
    stats = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        _avg_rating(),
        (F.count(F.when(rated & F.col("rating").isin(1, 2), 1)) / F.count(F.when(rated, 1))).alias("share_low"),
    )
    sellers = M.dim_sellers(spark, data_dir).select("seller_id", "seller_name")
    return stats.join(sellers, "seller_id", "left").select(
        "seller_id", "seller_name", "reviews", "products", "avg_rating", "share_low"
    )


def customer_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewing customer: volume, breadth, period and average of their reviews."""
    review = I.landed(spark, data_dir, "review")
    complete = I.complete_reviews_from(review)
    rows = M.fact_reviews_from(complete).where(F.col("customer_id").isNotNull())
    stats = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
        _avg_rating(),
    )
    regions = M.dim_customers_from(complete).select("customer_id", "region")
    return stats.join(regions, "customer_id", "left")


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k products with the most reviews, with their names."""
    counts = _reviews(spark, data_dir).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    top = counts.orderBy(F.desc("reviews"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("reviews"), F.asc("product_id"))
    # At most k rows: ranking them in one partition and broadcasting them is bounded.
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    names = M.dim_products(spark, data_dir).select("product_id", "name")
    names = names.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    return top.join(names, "product_id", "left").select("rank", "product_id", "reviews", "name")


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per product, the k reviews other buyers thanked most."""
    rows = _reviews(spark, data_dir).where(F.col("product_id").isNotNull())
    w = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("thank_count"), F.asc("review_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "review_id", "thank_count")


def review_bursts(
    spark: SparkSession, data_dir: str, min_reviews: int = 5, factor: float = 3.0, days: int = 28
) -> DataFrame:
    """Days with unusually many reviews of a product against its previous four weeks."""
    rows = _reviews(spark, data_dir).where(F.col("product_id").isNotNull() & F.col("date_id").isNotNull())
    daily = rows.groupBy("product_id", "date_id").agg(F.count(F.lit(1)).alias("reviews"))
    daily = daily.withColumn("_day", F.unix_date(key_to_date("date_id")))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-days, -1)
    daily = daily.withColumn("baseline", F.coalesce(F.sum("reviews").over(w), F.lit(0)) / F.lit(float(days)))
    return daily.where(
        (F.col("reviews") >= min_reviews) & (F.col("reviews") >= F.lit(factor) * F.col("baseline"))
    ).select("product_id", "date_id", "reviews", "baseline")


def region_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers and average rating per customer region."""
    review = I.landed(spark, data_dir, "review")
    complete = I.complete_reviews_from(review)
    facts = M.fact_reviews_from(complete)
    regions = M.dim_customers_from(complete).select("customer_id", "region")
    rows = facts.join(regions, "customer_id", "left")
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("customer_id").alias("customers"),
        _avg_rating(),
    )


def late_reviews(spark: SparkSession, data_dir: str, min_lag_days: int = 2) -> DataFrame:
    """How long after being written reviews first appear in the crawl."""
    review = I.landed(spark, data_dir, "review")
    bounds = review.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    rows = I.complete_reviews_from(review).where(
        F.col("review_id").isNotNull() & F.col("created_at").isNotNull()
    )
    first = rows.groupBy("review_id").agg(
        F.min_by(F.struct("product_id", "created_at"), F.struct("run_date", "product_id")).alias("_f"),
        F.min("run_date").alias("first_seen"),
    )
    out = first.select(
        "review_id",
        F.col("_f.product_id").alias("product_id"),
        epoch_to_utc_date(F.col("_f.created_at")).alias("created_date"),
        "first_seen",
    ).withColumn("lag_days", F.datediff("first_seen", "created_date"))
    if bounds is None or bounds["lo"] is None:
        return out.where(F.lit(False))
    return out.where(
        F.col("created_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
        & (F.col("lag_days") >= min_lag_days)
    )


def review_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the product's price on the latest observed day at or before it."""
    reviews = _reviews(spark, data_dir).select("review_id", "product_id", "date_id")
    # The window carries prices over a product's distinct days, not its reviews,
    # so a product with a large share of all reviews stays small there.
    asked = reviews.where("product_id IS NOT NULL AND date_id IS NOT NULL").select("product_id", "date_id").distinct()
    observed = M.fact_daily_prices(spark, data_dir).select(
        "product_id", "date_id", F.struct("price", F.col("date_id").alias("price_date_id")).alias("_seen")
    )
    days = asked.withColumn("_asked", F.lit(True)).unionByName(observed, allowMissingColumns=True)
    w = Window.partitionBy("product_id").orderBy("date_id")
    latest = days.withColumn("_seen", F.last("_seen", ignorenulls=True).over(w)).where("_asked")
    return reviews.join(latest, ["product_id", "date_id"], "left").select(
        "review_id", "product_id", "date_id", "_seen.price", "_seen.price_date_id"
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers grouped by account-creation month, counted by review month."""
    review = I.landed(spark, data_dir, "review")
    complete = I.complete_reviews_from(review)
    facts = M.fact_reviews_from(complete).where(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
    customers = M.dim_customers_from(complete).select("customer_id", "created_time")
    rows = facts.join(customers, "customer_id")
    rows = rows.select(
        "customer_id",
        month_start(F.to_date("created_time")).alias("cohort_month"),
        month_start(key_to_date("date_id")).alias("review_month"),
    )
    return rows.groupBy("cohort_month", "review_month").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("reviews")
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references with no row in their dimension."""
    valid = M._valid_products(spark, data_dir, fields=M.PRICE_FIELDS)
    complete = I.complete_reviews_from(I.landed(spark, data_dir, "review"))
    prices = M.fact_daily_prices_from(valid)
    reviews = M.fact_reviews_from(complete)
    products = valid.select(F.col("id").alias("_k")).distinct()
    sellers = M.dim_sellers_from(valid).select(F.col("seller_id").alias("_k"))
    customers = M.dim_customers_from(complete).select(F.col("customer_id").alias("_k"))
    dates = M.dim_date_from(prices, reviews).select(F.col("date_id").alias("_k"))
    checks = [
        ("fact_daily_prices", prices, "product_id", products),
        ("fact_reviews", reviews, "product_id", products),
        ("fact_daily_prices", prices, "seller_id", sellers),
        ("fact_reviews", reviews, "seller_id", sellers),
        ("fact_reviews", reviews, "customer_id", customers),
        ("fact_daily_prices", prices, "date_id", dates),
        ("fact_reviews", reviews, "date_id", dates),
    ]
    out = None
    for table, fact, col, dim in checks:
        # Count per value first, so the anti join sees one row per value.
        counted = fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        missing = counted.join(dim, "_k", "left_anti").select(
            F.lit(table).alias("fact_table"), F.lit(col).alias("ref_column"),
            F.col("_k").alias("ref_value"), "rows",
        )
        out = missing if out is None else out.unionByName(missing)
    return out


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Texts with letters and their accents as single characters, as Unicode's form C has them."""
    return text.str.normalize("NFC")


def words_and_pairs(text: Column) -> Column:
    """The distinct words of a text and pairs of successive words, in lower case."""
    words = F.regexp_extract_all(F.lower(composed(text)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    # one element, so that the words are found once for both uses
    return F.flatten(F.transform(F.array(words), lambda w: F.array_distinct(F.concat(
        w, F.transform(F.slice(w, 2, F.size(w)), lambda second, i: F.concat(F.get(w, i), F.lit(" "), second))
    ))))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs of each category's bad reviews (1 or 2 stars), and how much likelier they are there.

    ``lift`` compares the share of bad reviews that hold a term with that of
    all others; one made-up review with and one without the term on each side
    keep rare terms from looking certain.
    """
    ship_package(spark)
    rows = I.complete_reviews_from(I.landed(spark, data_dir, "review"), with_text=True).where("review_id IS NOT NULL")
    rows = latest_per_key(rows, ["review_id"], ("run_date", "fetched_at", "page", "position"), ["product_id", "rating", "content"])
    rows = rows.where("rating BETWEEN 1 AND 5").join(M.product_categories(spark, data_dir), "product_id", "left")
    rows = rows.select("category_id", (F.col("rating") <= 2).alias("low"), words_and_pairs(F.col("content")).alias("terms"))
    low, other = F.count_if("low"), F.count_if(~F.col("low"))
    terms = rows.select("category_id", "low", F.explode("terms").alias("term"))
    counts = terms.groupBy("category_id", "term").agg(low.alias("low_reviews"), other.alias("other_reviews")).where("low_reviews > 0")
    totals = rows.where(F.size("terms") > 0).groupBy(F.col("category_id").alias("_category")).agg(low.alias("_low"), other.alias("_other"))
    found = counts.join(totals, F.col("category_id").eqNullSafe(F.col("_category")))
    lift = ((F.col("low_reviews") + 1) / (F.col("_low") + 2)) / ((F.col("other_reviews") + 1) / (F.col("_other") + 2))
    return found.select("category_id", "term", "low_reviews", "other_reviews", lift.alias("lift"))

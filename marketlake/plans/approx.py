"""Approximate answers with bounded memory per group.

* distinct reviewers: DataSketches HLL sketches (``hll_sketch_agg``), which
  stay in exact list mode for small sets and use about 16 KB per product
  at ``lgConfigK = 14`` (relative standard error about 0.8%);
* price quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  rank error at most ``n / accuracy``;
* most reviewed products: a frequent-items sketch (``approx_top_k``) whose
  estimates are off by at most about 0.0004 of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import ingest as I
from marketlake.plans import model as M

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
TRACKED_ITEMS = 10000


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product."""
    rows = M.fact_reviews(spark, data_dir).where(
        F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    sketches = rows.groupBy("product_id").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_s"))
    return sketches.select("product_id", F.hll_sketch_estimate("_s").cast("double").alias("distinct_customers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of prices per category and day."""
    rows = M.prices_with_category(spark, data_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("category_id", "date_id").agg(F.count(F.lit(1)).alias("products"), q.alias("_q"))
    return out.select(
        "category_id", "date_id", "products",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
    )


def top_items(df: DataFrame, column: str, k: int) -> DataFrame:
    """k values of ``column`` with the largest estimated counts: ``column``, est_count.

    A sketch keeps no item when all are about equally rare; the rest of the k
    rows are then other values, smallest first, at an estimate of 0.
    """
    items = df.select(column).where(F.col(column).isNotNull())
    sketch = items.agg(F.expr(f"approx_top_k({column}, {int(k)}, {TRACKED_ITEMS})").alias("top"))
    # At most k rows each: the size of the answer, not of the data.
    top = [(r["item"], float(r["count"])) for r in sketch.select(F.inline("top")).collect()]
    if len(top) < k:
        others = items.where(~F.col(column).isin([v for v, _ in top])) if top else items
        top += [(r[0], 0.0) for r in others.distinct().orderBy(column).limit(k - len(top)).collect()]
    kind = items.schema[column].dataType.simpleString()
    return df.sparkSession.createDataFrame(top, f"{column} {kind}, est_count double")


def approx_top_reviewed(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most reviewed products by review occurrences, from one bounded-memory pass."""
    return top_items(I.review_records_from(I.landed(spark, data_dir, "review")), "product_id", k)

"""Price, stock and listing analytics over the daily snapshot.

Most queries read ``fact_daily_prices``, which has at most one row per
product per day, so per-product windows stay small however large the
table grows.  The one query over raw intraday responses,
:func:`intraday_price_changes`, uses the bucketed comparison of
:mod:`marketlake.operators.sequence` because a single product may be
polled all day long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import key_to_date
from marketlake.operators.latest import latest_per_key
from marketlake.operators.sequence import changed, islands, with_previous, with_previous_bucketed
from marketlake.plans import ingest as I
from marketlake.plans import model as M

VERSION_ATTRIBUTES = M.DIM_PRODUCTS_COLUMNS[1:]


def _prices(spark, data_dir):
    return M.fact_daily_prices(spark, data_dir)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product's price differs from its previous observed day."""
    rows = with_previous(_prices(spark, data_dir), ["product_id"], ["date_id"], ["date_id", "price"])
    return rows.where(F.col("prev_date_id").isNotNull() & changed("price", "prev_price")).select(
        "product_id", "date_id", "prev_date_id",
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.when(F.col("prev_price") != 0, (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)
        .alias("pct_change"),
    )


def lowest_price_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days whose price is the lowest over the trailing 30 calendar days."""
    rows = _prices(spark, data_dir).where(F.col("price").isNotNull())
    rows = rows.withColumn("_day", F.unix_date(key_to_date("date_id")))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-29, 0)
    rows = rows.select(
        "product_id", "date_id", "price",
        F.min("price").over(w).alias("min_price_30d"),
        F.count(F.lit(1)).over(w).alias("observations"),
    )
    return rows.withColumn(
        "is_lowest", (F.col("observations") >= 2) & (F.col("price") == F.col("min_price_30d"))
    )


def daily_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product-day's discount against its list price and its original price."""
    rows = _prices(spark, data_dir).where(F.col("price").isNotNull())

    def disc(ref):
        return F.when(F.col(ref).isNotNull() & (F.col(ref) != 0), 1 - F.col("price") / F.col(ref))

    return rows.select(
        "product_id", "date_id", "price",
        disc("list_price").alias("discount_vs_list"),
        disc("original_price").alias("discount_vs_original"),
    )


def with_units_sold(prices: DataFrame) -> DataFrame:
    """Price rows with the ``units`` sold since the product's previous row that has a counter.

    Rows without a counter or without such a previous row are left out; a
    counter that fell gives null units.
    """
    rows = prices.where(F.col("quantity_sold").isNotNull())
    rows = with_previous(rows, ["product_id"], ["date_id"], ["date_id", "quantity_sold"])
    units = F.col("quantity_sold") - F.col("prev_quantity_sold")
    return rows.where(F.col("prev_date_id").isNotNull()).withColumns({
        "units": F.when(units >= 0, units),
        "days_covered": F.datediff(key_to_date("date_id"), key_to_date("prev_date_id")),
    })


def daily_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold between consecutive observations, from the cumulative sold counter."""
    rows = with_units_sold(_prices(spark, data_dir))
    return rows.select("product_id", "date_id", "prev_date_id", "units", "days_covered")


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every promotion's advertised discount next to the one against the lowest earlier price.

    A promotion is a run of observed days on which a product costs less than
    its list price.  ``prior_price`` is its lowest price in the 30 days before
    the first of them, so ``real_discount`` is 0 or less where the product had
    been as cheap all along.
    """
    rows = _prices(spark, data_dir).where("price > 0").withColumns({
        "_day": F.unix_date(key_to_date("date_id")),
        "_reduced": F.coalesce(F.col("price") < F.col("list_price"), F.lit(False)),
    })
    month_before = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-30, -1)
    rows = rows.withColumn("_prior", F.min("price").over(month_before))
    rows = with_previous(rows, ["product_id"], ["_day"], ["_reduced"])
    starts = F.col("_reduced") & ~F.coalesce(F.col("prev__reduced"), F.lit(False))
    rows = islands(rows, ["product_id"], ["_day"], starts, "_promotion")
    runs = rows.where("_reduced").groupBy("product_id", "_promotion").agg(
        F.min("date_id").alias("start_date_id"), F.max("date_id").alias("end_date_id"),
        F.min(F.struct("price", "date_id", "list_price")).alias("_best"),
        F.min(F.struct("date_id", "_prior"))["_prior"].alias("prior_price"),
    )
    price, list_price = F.col("_best.price"), F.col("_best.list_price")
    return runs.select(
        "product_id", "start_date_id", "end_date_id", price.alias("price"), list_price.alias("list_price"),
        (1 - price / list_price).alias("claimed_discount"), "prior_price",
        (1 - price / F.col("prior_price")).alias("real_discount"),
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive observations with zero stock."""
    rows = _prices(spark, data_dir).select(
        "product_id", "date_id", F.coalesce(F.col("stock_qty") == 0, F.lit(False)).alias("out")
    )
    rows = with_previous(rows, ["product_id"], ["date_id"], ["out"])
    starts = F.col("out") & ~F.coalesce(F.col("prev_out"), F.lit(False))
    rows = islands(rows, ["product_id"], ["date_id"], starts, "spell")
    return rows.where("out").groupBy("product_id", "spell").agg(
        F.min("date_id").alias("start_date_id"),
        F.max("date_id").alias("end_date_id"),
        F.count(F.lit(1)).alias("observed_days"),
    ).drop("spell")


def category_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and day: products observed and the spread of their prices."""
    return M.prices_with_category(spark, data_dir).groupBy("category_id", "date_id").agg(
        F.count("product_id").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def seller_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and day: products offered, total stock and average price."""
    rows = _prices(spark, data_dir).where(F.col("seller_id").isNotNull())
    return rows.groupBy("seller_id", "date_id").agg(
        F.count("product_id").alias("products"),
        F.sum("stock_qty").alias("total_stock"),
        F.avg("price").alias("avg_price"),
    )


def seller_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a product's current seller between observed days."""
    rows = _prices(spark, data_dir).where(F.col("seller_id").isNotNull())
    rows = with_previous(rows, ["product_id"], ["date_id"], ["seller_id"])
    return rows.where(F.col("prev_seller_id").isNotNull() & (F.col("seller_id") != F.col("prev_seller_id"))).select(
        "product_id", "date_id",
        F.col("prev_seller_id").alias("old_seller_id"),
        F.col("seller_id").alias("new_seller_id"),
    )


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of product attributes (a type 2 history)."""
    rows = M.product_rows(M._valid_products(spark, data_dir))
    daily = latest_per_key(rows, ["product_id", "run_date"], ("fetched_at", "response_id"), VERSION_ATTRIBUTES)
    daily = daily.withColumn("_attrs", F.struct(*VERSION_ATTRIBUTES))
    daily = with_previous(daily, ["product_id"], ["run_date"], ["_attrs"])
    diff = F.lit(False)
    for c in VERSION_ATTRIBUTES:
        diff = diff | changed(F.col(f"_attrs.{c}"), F.col(f"prev__attrs.{c}"))
    starts = F.col("prev__attrs").isNull() | diff
    daily = islands(daily, ["product_id"], ["run_date"], starts, "_version")
    versions = daily.groupBy("product_id", "_version").agg(
        F.min("run_date").alias("valid_from"),
        F.max_by("_attrs", "run_date").alias("_attrs"),
    )
    w = Window.partitionBy("product_id").orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    return versions.select(
        "product_id", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"_attrs.{c}").alias(c) for c in VERSION_ATTRIBUTES],
    )


def intraday_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change between consecutive responses of a product, within and across days."""
    rows = I.valid_products(I.landed(spark, data_dir, "product"), ["id", "price"]).select(
        F.col("id").alias("product_id"), "fetched_at", "response_id", "price"
    ).dropDuplicates(["response_id"])
    rows = with_previous_bucketed(
        rows, ["product_id"], ["fetched_at", "response_id"], ["fetched_at", "price"],
        bucket=F.date_trunc("hour", F.col("fetched_at")),
    )
    return rows.where(F.col("has_previous") & changed("price", "prev_price")).select(
        "product_id", "fetched_at",
        F.col("prev_fetched_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        "response_id",
    )


# --------------------------------------------------------------------------
# Listings


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that entered or left the listings since the previous run date."""
    listing = I.landed(spark, data_dir, "listing")
    dates = listing.select("run_date").distinct()
    # One row per run date: small whatever the data volume.
    prev_of = dates.select(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("prev_date")
    ).where(F.col("prev_date").isNotNull())
    listed = I.listing_product_ids_from(listing).where(F.col("product_id").isNotNull()).select(
        "run_date", "product_id"
    ).distinct()
    now = listed.join(F.broadcast(prev_of.select("run_date")), "run_date", "left_semi")
    shift = prev_of.select(F.col("run_date").alias("_next"), F.col("prev_date").alias("run_date"))
    before = listed.join(F.broadcast(shift), "run_date").select(
        F.col("_next").alias("run_date"), "product_id"
    )
    both = now.withColumn("_now", F.lit(True)).join(
        before.withColumn("_before", F.lit(True)), ["run_date", "product_id"], "full"
    )
    return both.where(F.col("_now").isNull() | F.col("_before").isNull()).select(
        "run_date", "product_id",
        F.when(F.col("_before").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def listing_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's rank in its category listing on each run date."""
    items = I.listing_product_ids(spark, data_dir).where(F.col("product_id").isNotNull())
    # Rank = listed ids on earlier pages + place among listed ids on its page.
    # Both windows are bounded by a page or by the page count, never by a category's size.
    in_page = Window.partitionBy("run_date", "category_id", "page").orderBy("position")
    items = items.withColumn("_in_page", F.row_number().over(in_page))
    per_page = items.groupBy("run_date", "category_id", "page").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_date", "category_id").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_page.select(
        "run_date", "category_id", "page", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = items.join(offsets, ["run_date", "category_id", "page"]).select(
        "run_date", "category_id", "product_id", (F.col("_offset") + F.col("_in_page")).cast("bigint").alias("rank")
    )
    return ranked.groupBy("run_date", "category_id", "product_id").agg(F.min("rank").alias("rank"))

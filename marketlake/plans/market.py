"""How prices move against the market: by category, seller, listing place and sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import date_key, key_to_date
from marketlake.operators.places import median, median_of_others, middle_values, value_places
from marketlake.operators.sequence import with_previous
from marketlake.plans import model as M
from marketlake.plans import prices as PR

#: Days before and after a price cut in which sales are compared, and days after a listing that prices are followed.
WEEK = 7


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chained price index per category: 100 on its first date.

    Each date moves the index by the geometric mean of its products' price
    ratios to their own last price, so products that come or go, and how dear
    they are, don't move it.
    """
    rows = M.prices_with_category(spark, data_dir).where("price > 0")
    rows = with_previous(rows, ["product_id"], ["date_id"], ["price"])
    step = F.log(F.col("price") / F.col("prev_price"))
    days = rows.groupBy("category_id", "date_id").agg(F.count("prev_price").alias("compared"), F.avg(step).alias("_step"))
    # One row per category and date from here on.
    so_far = Window.partitionBy("category_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    index = 100 * F.exp(F.sum(F.coalesce("_step", F.lit(0.0))).over(so_far))
    return days.select("category_id", "date_id", "compared", index.alias("price_index"))


def _against(price: Column, reference: Column) -> Column:
    return F.when(reference != 0, price / reference - 1)


def seller_price_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product-day's price against its category's median and the seller's other products.

    ``seller_repriced`` is the share of the seller's other products whose price
    differs from their last one: near 1 when a seller changes all prices at once.
    """
    rows = M.prices_with_category(spark, data_dir).where("price IS NOT NULL")
    rows = with_previous(rows, ["product_id"], ["date_id"], ["price"])
    rows = rows.select(
        "product_id", "date_id", "seller_id", "category_id", "price",
        F.col("prev_price").isNotNull().cast("int").alias("_known"),
        F.coalesce(F.col("price") != F.col("prev_price"), F.lit(False)).cast("int").alias("_changed"),
    )
    categories = middle_values(rows, ["category_id", "date_id"], "price")
    categories = categories.select(F.struct("category_id", "date_id").alias("_place"), F.struct("size", "low", "mid", "high").alias("_category"))
    own = rows.where("seller_id IS NOT NULL")
    sellers = middle_values(own, ["seller_id", "date_id"], "price")
    sellers = sellers.select("seller_id", "date_id", F.struct("size", "low", "mid", "high").alias("_seller"))
    changes = own.groupBy("seller_id", "date_id").agg(F.sum("_known").alias("_all_known"), F.sum("_changed").alias("_all_changed"))
    out = rows.withColumn("_place", F.struct("category_id", "date_id")).join(categories, "_place")
    out = out.join(sellers.join(changes, ["seller_id", "date_id"]), ["seller_id", "date_id"], "left")
    price, others = F.col("price"), F.col("_all_known") - F.col("_known")
    out = out.withColumns({"category_median": median("_category"), "seller_median": median_of_others("_seller", price)})
    return out.select(
        "product_id", "date_id", "seller_id", "category_id", "price", "category_median", "seller_median",
        _against(price, F.col("category_median")).alias("vs_category"),
        _against(price, F.col("seller_median")).alias("vs_seller"),
        F.when(others > 0, (F.col("_all_changed") - F.col("_changed")) / others).alias("seller_repriced"),
    )


def listing_position_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: do products further down the listing raise or cut prices in the week after?

    ``rank_correlation`` relates listing places to relative price changes after
    1 to 7 days, both as ranks, so single large changes don't decide it.
    """
    prices = M.fact_daily_prices(spark, data_dir).select("product_id", "price", key_to_date("date_id").alias("_day"))
    ranks = PR.listing_rank_history(spark, data_dir)
    now = prices.where("price > 0").withColumnRenamed("_day", "run_date")
    later = prices.where("price IS NOT NULL").withColumnRenamed("price", "_later")
    pairs = ranks.join(now, ["product_id", "run_date"]).withColumn("days_after", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
    pairs = pairs.withColumn("_day", F.date_add("run_date", F.col("days_after"))).join(later, ["product_id", "_day"])
    group = ["category_id", "days_after"]
    pairs = pairs.select(*group, "rank", (F.col("_later") / F.col("price") - 1).alias("change"))
    for value in ("rank", "change"):
        places = value_places(pairs, group, value)
        place = (F.col("before") + (F.col("n") + 1) / 2).alias(f"_{value}_place")
        pairs = pairs.join(places.select(*group, value, place), [*group, value])
    differ = (F.min("rank") < F.max("rank")) & (F.min("change") < F.max("change"))
    # Not corr: it divides by the spread in every group, also where the condition leaves its result out.
    spread = F.stddev_pop("_rank_place") * F.stddev_pop("_change_place")
    return pairs.groupBy(*group).agg(
        F.count("*").alias("pairs"), F.avg("change").alias("avg_change"),
        F.when(differ, F.covar_pop("_rank_place", "_change_place") / spread).alias("rank_correlation"),
    )


def price_cut_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every price cut, units sold per day in the week after it against the week before.

    Sales are known between two observations.  Each such stretch counts for
    the cuts on whose week it lies as a whole; those days are listed per
    stretch, at most eight, so that cuts find their sales by an exact key.
    """
    cuts = PR.price_changes(spark, data_dir).where("new_price < old_price").select("product_id", "date_id", "pct_change")
    sold = PR.daily_units_sold(spark, data_dir).where(F.col("units").isNotNull() & (F.col("days_covered") <= WEEK))
    begin, end = key_to_date("prev_date_id"), key_to_date("date_id")
    sides = F.array(
        F.struct(F.lit("before").alias("side"), end.alias("first"), F.date_add(begin, WEEK).alias("last")),
        F.struct(F.lit("after").alias("side"), F.date_sub(end, WEEK).alias("first"), begin.alias("last")),
    )
    sold = sold.select("product_id", "units", "days_covered", F.inline(sides))
    sold = sold.withColumn("date_id", F.explode(F.sequence("first", "last"))).withColumn("date_id", date_key("date_id"))

    def pace(side: str) -> Column:
        own = F.col("side") == side
        return (F.sum(F.when(own, F.col("units"))) / F.sum(F.when(own, F.col("days_covered")))).alias(f"units_{side}")

    weeks = sold.groupBy("product_id", "date_id").agg(pace("before"), pace("after"))
    uplift = F.when(F.col("units_before") != 0, F.col("units_after") / F.col("units_before") - 1)
    return cuts.join(weeks, ["product_id", "date_id"], "left").select(
        "product_id", "date_id", "pct_change", "units_before", "units_after", uplift.alias("uplift")
    )


def seller_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's estimated weekly units and revenue, and its share of the category's revenue.

    Units sold between two observations are spread evenly over the days
    between them, at the later price and for the later seller.  Weeks start on
    Monday; a long gap gives one row per week, not per day.
    """
    rows = PR.with_units_sold(M.prices_with_category(spark, data_dir)).where("units IS NOT NULL AND price > 0")
    first, last = F.date_add(key_to_date("prev_date_id"), 1), key_to_date("date_id")
    weeks = F.sequence(F.trunc(first, "week"), F.trunc(last, "week"), F.expr("INTERVAL 7 DAYS"))
    rows = rows.withColumn("week", F.explode(weeks))
    days = F.datediff(F.least(last, F.date_add("week", 6)), F.greatest(first, F.col("week"))) + 1
    units = F.col("units") * days / F.col("days_covered")
    sellers = rows.groupBy("category_id", "week", "seller_id").agg(
        F.sum(units).alias("units"), F.sum(units * F.col("price")).alias("revenue")
    )
    # One row per seller from here on.
    total = F.sum("revenue").over(Window.partitionBy("category_id", "week"))
    return sellers.withColumn("share", F.when(total != 0, F.col("revenue") / total))

"""Find offers of the same item under different product ids, by what sellers write in names.

Sellers word names freely, but model codes ("XT-500") and measures ("128GB")
are copied from the maker.  Offers meet in a block of one category and one set
of model codes; names without a code need the same words in any order.  Brand
and measures then split a block into items.  All steps are aggregates and
joins on keys, so an item with a great many offers makes no pairs of offers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.operators.latest import latest_per_key
from marketlake.operators.places import median, middle_values
from marketlake.plans import model as M
from marketlake.session import ship_package, stored

#: Brand names that stand for having none.
NO_BRAND = ("", "oem", "no brand", "khong thuong hieu")
#: An offer this many times dearer or cheaper than its item's median is a part, an accessory or a bundle.
PRICE_RANGE = 4


@F.pandas_udf(StringType())
def unaccented(text: pd.Series) -> pd.Series:
    """Lower-case letters without accents, which many sellers leave out."""
    return text.str.lower().str.normalize("NFD").str.replace(r"[\u0300-\u036f]", "", regex=True).str.replace("đ", "d")


def name_parts(name: Column) -> Column:
    """``codes``, ``measures`` and ``words`` of an unaccented name, each sorted and joined."""
    joined = F.regexp_replace(name, r"\b([a-z]+)-(\d+)", "$1$2")
    joined = F.regexp_replace(joined, r"\b(\d+) ?(gb|tb|mah|inch|mm|cm|ml|kg|hz)\b", "$1$2")
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))

    def those(found: Column, pattern: str) -> Column:
        return F.nullif(F.array_join(F.filter(found, lambda w: w.rlike(pattern)), " "), F.lit(""))

    # one element, so that a name is taken apart once for all three
    parts = F.transform(F.array(words), lambda w: F.struct(
        those(w, r"^[a-z]+\d+[a-z0-9]*$").alias("codes"), those(w, r"^\d+[a-z]+$").alias("measures"), those(w, ".").alias("words")
    ))
    return F.get(parts, F.lit(0))


def same_items(offers: DataFrame) -> DataFrame:
    """Offers of items that several product ids sell.

    ``offers`` has product_id (unique), category_id, brand_name, name, price and
    seller_id.  Returns item_id (the item's smallest product_id), product_id,
    seller_id, name, price, ``offers`` (product ids of the item),
    ``lowest_price`` and ``above_lowest``, the price relative to it.

    An offer without brand or measures belongs to the one item of its block
    that has them, and stands alone if there are several.  Offers without a
    name or a price above 0 are left out.
    """
    ship_package(offers.sparkSession)
    brand = unaccented(F.trim("brand_name"))
    rows = offers.where("price > 0").withColumn("_parts", name_parts(unaccented("name"))).where("_parts.words IS NOT NULL")
    rows = rows.select(
        "product_id", "seller_id", "name", "price",
        F.struct("category_id", F.coalesce("_parts.codes", "_parts.words").alias("model")).alias("_block"),
        F.when(~brand.isin(*NO_BRAND), brand).alias("_brand"), F.col("_parts.measures").alias("_measures"),
    )
    rows = stored(rows, "offers")
    traits = ("_brand", "_measures")
    blocks = rows.groupBy("_block").agg(F.count("*").alias("_n"), *(f(t).alias(f"{f.__name__}{t}") for t in traits for f in (F.min, F.max)))
    rows = rows.join(blocks.where("_n > 1"), "_block")
    for t in traits:
        several = F.col(f"min{t}") != F.col(f"max{t}")
        alone = F.concat(F.lit("?"), F.col("product_id").cast("string"))
        rows = rows.withColumn(t, F.coalesce(t, F.when(several, alone), f"min{t}", F.lit("")))
    rows = rows.select("product_id", "seller_id", "name", "price", F.struct("_block", *traits).alias("_item"))

    middle = middle_values(rows, ["_item"], "price").select("_item", F.struct("size", "low", "mid", "high").alias("_middle"))
    usual = F.col("price").between(median("_middle") / PRICE_RANGE, median("_middle") * PRICE_RANGE)
    rows = rows.join(middle, "_item").where(usual).drop("_middle")
    items = rows.groupBy("_item").agg(
        F.min("product_id").alias("item_id"), F.count("*").alias("offers"), F.min("price").alias("lowest_price")
    )
    return rows.join(items.where("offers > 1"), "_item").select(
        "item_id", "product_id", "seller_id", "name", "price", "offers", "lowest_price",
        (F.col("price") / F.col("lowest_price") - 1).alias("above_lowest"),
    )


def latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest name, price, brand, category and seller."""
    fields = ["id", "name", "price", "brand", "categories", "current_seller"]
    rows = M._valid_products(spark, data_dir, fields=fields).withColumnRenamed("id", "product_id")
    values = {"category_id": "categories.id", "brand_name": "brand.name", "seller_id": "current_seller.id"}
    columns = ["name", "price", *(F.col(path).alias(name) for name, path in values.items())]
    return latest_per_key(rows, ["product_id"], M.PRODUCT_ORDER, columns)


def same_item_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest offer next to the other offers of the same item."""
    return same_items(latest_offers(spark, data_dir))

"""Tell customers when a product they watch falls below their target price.

A watch is a row of customer_id, product_id, start_date_id and target_price.
Given alerts are kept in a table, so that every watch is answered once however
often, and over whatever dates, the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored
from marketlake.sinks.tables import TableSpec, Warehouse

WATCH = ("customer_id", "product_id", "start_date_id")

ALERT_TABLES = {
    "price_alerts": TableSpec(
        "price_alerts",
        "customer_id BIGINT, product_id BIGINT, start_date_id BIGINT, target_price DOUBLE, date_id BIGINT, price DOUBLE",
        WATCH,
        partition="date_id",
    ),
}


def alerts_due(watches: DataFrame, prices: DataFrame) -> DataFrame:
    """Every watch that a price has met, with ``date_id`` and ``price`` of the first that did.

    Only prices after the watch's start and below its target meet it.  Of
    several watches of a customer on a product the latest counts, with the
    highest target if they start together.  Watches with a null never alert.

    A product's prices travel as one list, at most one entry a day, so a
    product that many customers watch adds no row per watch and day.
    """
    known = watches.dropna(subset=[*WATCH, "target_price"])
    latest = known.groupBy("customer_id", "product_id").agg(F.max(F.struct("start_date_id", "target_price")).alias("_watch"))
    days = prices.where("price IS NOT NULL").groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("date_id", "price"))).alias("_days")
    )
    rows = latest.select("customer_id", "product_id", "_watch.*").join(days, "product_id")
    met = F.filter("_days", lambda day: (day["date_id"] > F.col("start_date_id")) & (day["price"] < F.col("target_price")))
    rows = rows.withColumn("_met", F.get(met, F.lit(0))).where("_met IS NOT NULL")
    return rows.select(*WATCH, "target_price", "_met.date_id", "_met.price")


def give_alerts(watches: DataFrame, prices: DataFrame, root: str) -> DataFrame:
    """The alerts due that were not given before; they are recorded below ``root``."""
    book = Warehouse(watches.sparkSession, root, ALERT_TABLES)
    book.ensure("price_alerts")
    given = book.read("price_alerts").select(*WATCH)
    new = stored(alerts_due(watches, prices).join(given, list(WATCH), "left_anti"), "alerts")
    book.append("price_alerts", new)
    return new

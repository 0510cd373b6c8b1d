"""Continuously maintained warehouse tables over landed responses.

Landed response files are read with ``readStream``; every query keeps its
progress in a checkpoint folder, so a restart after a stop neither loses
nor repeats input.  Sinks are keyed merges into the versioned tables of
:mod:`marketlake.sinks.tables`, which makes replaying a micro-batch after a
failure harmless.

* Prices and products: decoding is stateless; the choice of the best
  response per key is a streaming aggregate ``max(struct(order, values))``
  held in Spark's state store (one row per key).  The aggregate is
  commutative and idempotent, so rows may arrive in any order and any
  batching, retries days late included, and exact repeats change nothing.
  Changed keys (update mode) are upserted into the table.
* Reviews: a product-run counts only once all its planned pages are
  valid, and a later retry of a page may replace its content.  The state
  is therefore the best valid attempt of every page (and of every usable
  page 1), kept as a keyed merge; after each batch the review facts and
  customers are recomputed from that state with the same plans as the
  batch tables.  This costs a pass over the page state per batch.
* Rejects and hourly activity: stateless classification, keyed by
  response id, so every response is reported or counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import date_key
from marketlake.operators.latest import latest_per_key
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.session import fresh_dir
from marketlake.sinks.tables import TableSpec, Warehouse
from marketlake.sources import payloads as P
from marketlake.sources.landed import RESPONSE_SCHEMA, SOURCES

LIVE_TABLES = {
    "live_prices": TableSpec(
        "live_prices",
        "product_id BIGINT, price DOUBLE, list_price DOUBLE, original_price DOUBLE, stock_qty BIGINT, "
        "quantity_sold BIGINT, seller_id BIGINT, date_id BIGINT",
        ("product_id", "date_id"),
    ),
    "live_products": TableSpec(
        "live_products",
        "product_id BIGINT, name STRING, price DOUBLE, list_price DOUBLE, original_price DOUBLE, "
        "description STRING, category_id BIGINT, brand_name STRING, category_name STRING",
        ("product_id",),
    ),
    "live_rejects": TableSpec(
        "live_rejects",
        "source STRING, response_id BIGINT, run_date DATE, key BIGINT, page INT, status INT, reason STRING",
        ("source", "response_id"),
    ),
    "live_review_pages": TableSpec("live_review_pages", RESPONSE_SCHEMA + ", kind STRING", ("run_date", "key", "page", "kind")),
    "live_reviews": TableSpec(
        "live_reviews",
        "review_id BIGINT, customer_id BIGINT, product_id BIGINT, seller_id BIGINT, rating BIGINT, "
        "thank_count BIGINT, date_id BIGINT",
        ("review_id",),
    ),
    "live_customers": TableSpec(
        "live_customers",
        "customer_id BIGINT, name STRING, fullname STRING, region STRING, created_time TIMESTAMP_NTZ",
        ("customer_id",),
    ),
    "live_hourly_activity": TableSpec(
        "live_hourly_activity",
        "source STRING, hour TIMESTAMP_NTZ, responses BIGINT, ok_responses BIGINT",
        ("source", "hour"),
    ),
}


def landed_stream(spark: SparkSession, folder: str, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed attempts of one source from the Parquet tables in ``folder``
    named ``<table>.parquet`` or ``<table>-*.parquet``, single files or folders of part files."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{SOURCES[source]}*.parquet")


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
        if handle.exception():
            raise handle.exception()
    return handle


class LiveWarehouse:
    """Maintained tables and the checkpoints of the queries that feed them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, f"{self.root}/tables", LIVE_TABLES)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    # ------------------------------------------------------------ products
    def run_prices(self, folder: str, files_per_trigger: int | None = None, available_now: bool = True):
        stream = landed_stream(self.spark, folder, "product", files_per_trigger)
        valid = P.decode_products(stream).where(F.col("reason").isNull())
        best = valid.groupBy(F.col("id").alias("product_id"), "run_date").agg(
            F.max(
                F.struct(
                    "fetched_at", "response_id", "price", "list_price", "original_price", "stock_qty",
                    "quantity_sold", F.col("current_seller.id").alias("seller_id"),
                )
            ).alias("b")
        )
        rows = best.select(
            "product_id", "b.price", "b.list_price", "b.original_price", "b.stock_qty", "b.quantity_sold",
            "b.seller_id", date_key("run_date").alias("date_id"),
        )

        def sink(batch: DataFrame, _batch_id: int) -> None:
            self.wh.upsert("live_prices", batch, checked=True)

        w = rows.writeStream.outputMode("update").foreachBatch(sink)
        return _run(w, self.checkpoint("prices"), available_now)

    def run_products(self, folder: str, files_per_trigger: int | None = None, available_now: bool = True):
        stream = landed_stream(self.spark, folder, "product", files_per_trigger)
        rows = M.product_rows(P.decode_products(stream).where(F.col("reason").isNull()))
        attrs = M.DIM_PRODUCTS_COLUMNS[1:]
        best = rows.groupBy("product_id").agg(
            F.max(F.struct("run_date", "fetched_at", "response_id", *attrs)).alias("b")
        )
        out = best.select("product_id", *[F.col(f"b.{c}").alias(c) for c in attrs])

        def sink(batch: DataFrame, _batch_id: int) -> None:
            self.wh.upsert("live_products", batch, checked=True)

        w = out.writeStream.outputMode("update").foreachBatch(sink)
        return _run(w, self.checkpoint("products"), available_now)

    # ------------------------------------------------------------- rejects
    def run_rejects(self, folder: str, files_per_trigger: int | None = None, available_now: bool = True):
        frames = []
        for source in SOURCES:
            stream = landed_stream(self.spark, folder, source, files_per_trigger)
            decoded = P.decode_products(stream) if source == "product" else P.decode_pages(stream, source)
            frames.append(
                decoded.where(F.col("reason").isNotNull()).select(
                    F.lit(source).alias("source"), "response_id", "run_date", "key", "page", "status", "reason"
                )
            )
        rejects = frames[0].unionByName(frames[1]).unionByName(frames[2])

        def sink(batch: DataFrame, _batch_id: int) -> None:
            self.wh.upsert("live_rejects", batch.dropDuplicates(["source", "response_id"]), checked=True)

        w = rejects.writeStream.outputMode("append").foreachBatch(sink)
        return _run(w, self.checkpoint("rejects"), available_now)

    # ------------------------------------------------------- hourly counts
    def run_hourly_activity(self, folder: str, files_per_trigger: int | None = None, available_now: bool = True):
        frames = [
            landed_stream(self.spark, folder, s, files_per_trigger).select(
                F.lit(s).alias("source"), "response_id", "status", "fetched_at"
            )
            for s in SOURCES
        ]
        rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
        # A response id counts once; late rows still land in their own hour.
        once = rows.dropDuplicates(["source", "response_id"])
        counts = once.groupBy("source", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour")).agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("status") == 200, 1)).alias("ok_responses"),
        )

        def sink(batch: DataFrame, _batch_id: int) -> None:
            self.wh.upsert("live_hourly_activity", batch, checked=True)

        w = counts.writeStream.outputMode("update").foreachBatch(sink)
        return _run(w, self.checkpoint("hourly"), available_now)

    # ------------------------------------------------------------- reviews
    def run_reviews(self, folder: str, files_per_trigger: int | None = None, available_now: bool = True):
        stream = landed_stream(self.spark, folder, "review", files_per_trigger)
        cols = [c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]

        def sink(batch: DataFrame, _batch_id: int) -> None:
            decoded = P.decode_pages(batch, "review").select("response_id", "page_valid", "last_page")
            raw = batch.join(decoded, "response_id").dropDuplicates(["response_id"])
            keep = raw.where(F.col("page_valid")).withColumn("kind", F.lit("valid")).unionByName(
                raw.where((F.col("page") == 1) & F.col("last_page").isNotNull()).withColumn("kind", F.lit("usable"))
            ).select(*cols, "kind")
            self.wh.ensure("live_review_pages")
            state = self.wh.read("live_review_pages").unionByName(keep)
            best = latest_per_key(
                state, ["run_date", "key", "page", "kind"], ("fetched_at", "response_id"),
                [c for c in cols if c not in ("run_date", "key", "page")],
            ).select(*cols, "kind").persist()
            try:
                self.wh.replace("live_review_pages", best)
                complete = I.complete_reviews_from(best.drop("kind").dropDuplicates(["response_id"])).persist()
                self.wh.replace("live_reviews", M.fact_reviews_from(complete))
                self.wh.replace("live_customers", M.dim_customers_from(complete))
                complete.unpersist()
            finally:
                best.unpersist()

        w = stream.writeStream.outputMode("append").foreachBatch(sink)
        return _run(w, self.checkpoint("reviews"), available_now)

    def read(self, name: str) -> DataFrame:
        self.wh.ensure(name)
        return self.wh.read(name)


# --------------------------------------------------------------------------
# Named queries: stream the landed tables of a folder to the end and return
# the maintained table.


def _live(spark):
    return LiveWarehouse(spark, fresh_dir(spark, "live"))


def stream_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price snapshot, maintained as product responses land."""
    live = _live(spark)
    live.run_prices(data_dir)
    live.run_rejects(data_dir)
    return live.read("live_prices")


def stream_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension, kept current as product responses land."""
    live = _live(spark)
    live.run_products(data_dir)
    return live.read("live_products")


def stream_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected responses, reported as they land."""
    live = _live(spark)
    live.run_rejects(data_dir)
    return live.read("live_rejects")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and successful responses per source and fetch hour."""
    live = _live(spark)
    live.run_hourly_activity(data_dir)
    return live.read("live_hourly_activity")


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts (and customers alongside), maintained as review pages land."""
    live = _live(spark)
    live.run_reviews(data_dir)
    return live.read("live_reviews")

"""Read the landed raw-response tables.

Three Parquet tables share one layout, one row per response attempt:
``response_id, run_date, key, page, status, body, error, fetched_at``.
``listing_pages`` holds category listings, ``product_pages`` product
detail documents and ``review_pages`` review pages of a product.  A
retried write may land an exact copy of a row (same ``response_id``).

Readers only name the columns a plan needs, so Parquet column pruning
keeps the large ``body`` column off the scan whenever it is not used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source name of each landed table, as reported in outputs.
SOURCES = {"listing": "listing_pages", "product": "product_pages", "review": "review_pages"}

RESPONSE_COLUMNS = ("response_id", "run_date", "key", "page", "status", "body", "error", "fetched_at")

RESPONSE_SCHEMA = (
    "response_id BIGINT, run_date DATE, key BIGINT, page INT, status INT, "
    "body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_responses(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Landed attempts of one source ('listing', 'product' or 'review'),
    with the declared column types."""
    df = spark.read.parquet(table_path(data_dir, SOURCES[source]))
    return df.select(
        F.col("response_id").cast("bigint").alias("response_id"),
        F.col("run_date").cast("date").alias("run_date"),
        F.col("key").cast("bigint").alias("key"),
        F.col("page").cast("int").alias("page"),
        F.col("status").cast("int").alias("status"),
        F.col("body").cast("string").alias("body"),
        F.col("error").cast("string").alias("error"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
    )


def read_all_responses(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """All three sources in one frame with a leading ``source`` column.

    ``columns`` limits the columns read, so scans prune what is unused.
    """
    columns = list(columns or RESPONSE_COLUMNS)
    frames = [
        read_responses(spark, data_dir, s).select(F.lit(s).alias("source"), *columns)
        for s in SOURCES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

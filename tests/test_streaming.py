"""Maintained tables equal the batch tables whatever the arrival order, batching and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from comparing import rows_of_spark

from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.streaming.live import LiveWarehouse

TABLES = ("listing_pages", "product_pages", "review_pages")


def _landing(data_dir, parts=4, first=None):
    """Copies of the landed tables split into files, newest fetches first."""
    out = tempfile.mkdtemp(prefix="marketlake-landing-")
    for t in TABLES:
        table = pq.read_table(os.path.join(data_dir, f"{t}.parquet")).sort_by([("fetched_at", "descending")])
        n = table.num_rows
        step = max(1, -(-n // parts))
        chunks = [table.slice(i, step) for i in range(0, n, step)]
        for i, chunk in enumerate(chunks[: first if first is not None else len(chunks)]):
            pq.write_table(chunk, os.path.join(out, f"{t}-{i:03d}.parquet"))
    return out


def _add_rest(data_dir, landing, parts=4, first=2):
    for t in TABLES:
        table = pq.read_table(os.path.join(data_dir, f"{t}.parquet")).sort_by([("fetched_at", "descending")])
        n = table.num_rows
        step = max(1, -(-n // parts))
        chunks = [table.slice(i, step) for i in range(0, n, step)]
        for i, chunk in enumerate(chunks):
            if i >= first:
                pq.write_table(chunk, os.path.join(landing, f"{t}-{i:03d}.parquet"))


@pytest.fixture()
def live(spark):
    return LiveWarehouse(spark, tempfile.mkdtemp(prefix="marketlake-live-"))


def test_prices_and_products_any_order(spark, odd_dir, live):
    landing = _landing(odd_dir)
    live.run_prices(landing, files_per_trigger=1)
    live.run_products(landing, files_per_trigger=1)
    assert rows_of_spark(live.read("live_prices")) == rows_of_spark(M.fact_daily_prices(spark, odd_dir))
    assert rows_of_spark(live.read("live_products")) == rows_of_spark(M.dim_products(spark, odd_dir))


def test_restart_neither_loses_nor_repeats(spark, odd_dir, live):
    landing = _landing(odd_dir, first=2)
    live.run_prices(landing, files_per_trigger=1)
    live.run_rejects(landing, files_per_trigger=1)
    _add_rest(odd_dir, landing)
    live.run_prices(landing, files_per_trigger=1)
    live.run_rejects(landing, files_per_trigger=1)
    assert rows_of_spark(live.read("live_prices")) == rows_of_spark(M.fact_daily_prices(spark, odd_dir))
    assert rows_of_spark(live.read("live_rejects")) == rows_of_spark(I.ingest_rejects(spark, odd_dir))


def test_reviews_wait_for_complete_runs(spark, odd_dir, live):
    landing = _landing(odd_dir, parts=3)
    live.run_reviews(landing, files_per_trigger=1)
    assert rows_of_spark(live.read("live_reviews")) == rows_of_spark(M.fact_reviews(spark, odd_dir))
    assert rows_of_spark(live.read("live_customers")) == rows_of_spark(M.dim_customers(spark, odd_dir))


def test_hourly_activity_exact(spark, odd_dir, live):
    from pyspark.sql import functions as F

    from marketlake.sources.landed import read_all_responses

    landing = _landing(odd_dir)
    live.run_hourly_activity(landing, files_per_trigger=1)
    rows = read_all_responses(spark, odd_dir, ["response_id", "status", "fetched_at"]).dropDuplicates(
        ["source", "response_id"]
    )
    want = rows.groupBy("source", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("status") == 200, 1)).alias("ok_responses")
    )
    assert rows_of_spark(live.read("live_hourly_activity")) == rows_of_spark(want)

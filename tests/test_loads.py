"""Warehouse loads: rerun safety, backfill law, restart after a stop, merge rules."""

import datetime as dt
import tempfile

import pytest
from comparing import rows_of_spark

from marketlake.jobs import loads as L
from marketlake.operators import merge
from marketlake.plans import ingest as I
from marketlake.plans import model as M
from marketlake.sinks.tables import WAREHOUSE_TABLES, TableSpec, Warehouse

TABLES = list(WAREHOUSE_TABLES)


def _snapshot(wh):
    return {t: rows_of_spark(wh.read(t)) for t in TABLES}


def _expected_single_pass(spark, data_dir, run_dates=None):
    def landed(source):
        df = I.landed(spark, data_dir, source)
        if run_dates is not None:
            df = df.where(df.run_date.isin(*run_dates))
        return df

    valid = I.valid_products(landed("product"))
    complete = I.complete_reviews_from(landed("review"))
    prices = M.fact_daily_prices_from(valid)
    reviews = M.fact_reviews_from(complete)
    return {
        "dim_products": rows_of_spark(M.dim_products_from(valid)),
        "dim_sellers": rows_of_spark(M.dim_sellers_from(valid)),
        "dim_customers": rows_of_spark(M.dim_customers_from(complete)),
        "dim_date": rows_of_spark(M.dim_date_from(prices, reviews)),
        "fact_daily_prices": rows_of_spark(prices),
        "fact_reviews": rows_of_spark(reviews),
    }


def _root():
    return tempfile.mkdtemp(prefix="marketlake-wh-")


def test_daily_load_equals_queries_and_rerun_changes_nothing(spark, small_dir):
    d = dt.date(2024, 3, 1)
    root = _root()
    wh = L.load_day(spark, small_dir, root, d)
    first = _snapshot(wh)
    assert first == _expected_single_pass(spark, small_dir, [d])
    L.load_day(spark, small_dir, root, d)
    assert _snapshot(wh) == first


def test_backfill_equals_single_pass_over_all_dates(spark, small_dir):
    root = _root()
    counts = {r.table_name: r.row_count for r in L.backfill_loads(spark, small_dir, root, batch_days=30).collect()}
    wh = L.open_warehouse(spark, root)
    want = _expected_single_pass(spark, small_dir)
    assert _snapshot(wh) == want
    assert counts == {t: sum(want[t].values()) for t in TABLES}


def test_backfill_by_single_days_equals_one_batch(spark, small_dir):
    dates = L.landed_run_dates(spark, small_dir)[:4]
    a, b = _root(), _root()
    for d in dates:
        L.load_day(spark, small_dir, a, d)
    L.load_day(spark, small_dir, b, dates)
    assert _snapshot(L.open_warehouse(spark, a)) == _snapshot(L.open_warehouse(spark, b))


@pytest.mark.parametrize("stop_after", [1, 3, 5, 7])
def test_restart_after_stop_equals_clean_load(spark, small_dir, stop_after):
    prior, day = dt.date(2024, 2, 29), dt.date(2024, 3, 1)
    clean, stopped = _root(), _root()
    for root in (clean, stopped):
        L.load_day(spark, small_dir, root, prior)
    L.load_day(spark, small_dir, clean, day)
    with pytest.raises(L.LoadStopped):
        L.load_day(spark, small_dir, stopped, day, stop_after=stop_after)
    L.load_day(spark, small_dir, stopped, day)
    assert _snapshot(L.open_warehouse(spark, stopped)) == _snapshot(L.open_warehouse(spark, clean))


def test_backfill_resumes_after_the_last_loaded_date(spark, small_dir):
    dates = L.landed_run_dates(spark, small_dir)
    root = _root()
    L.load_day(spark, small_dir, root, dates[:10])
    L.backfill_loads(spark, small_dir, root)
    assert _snapshot(L.open_warehouse(spark, root)) == _expected_single_pass(spark, small_dir)


# --------------------------------------------------------------------------
# Merge rules on small hand-made tables.

KV = TableSpec("kv", "k BIGINT, a STRING, b STRING", ("k",))


def _kv(spark, rows, cols="k BIGINT, a STRING, b STRING"):
    return spark.createDataFrame(rows, cols)


def _store(spark):
    wh = Warehouse(spark, _root(), {"kv": KV})
    wh.replace("kv", _kv(spark, [(1, "x", "p"), (2, "y", "q")]))
    return wh


def _rows(wh):
    return sorted(tuple(r) for r in wh.read("kv").collect())


def test_upsert_replaces_matched_inserts_new_and_is_idempotent(spark):
    wh = _store(spark)
    src = _kv(spark, [(2, "Y", "Q"), (3, "z", "r")])
    wh.upsert("kv", src)
    assert _rows(wh) == [(1, "x", "p"), (2, "Y", "Q"), (3, "z", "r")]
    wh.upsert("kv", src)
    assert _rows(wh) == [(1, "x", "p"), (2, "Y", "Q"), (3, "z", "r")]


def test_upsert_null_overwrites_and_repeats_collapse(spark):
    wh = _store(spark)
    wh.upsert("kv", _kv(spark, [(2, None, "Q"), (2, None, "Q")]))
    assert _rows(wh) == [(1, "x", "p"), (2, None, "Q")]


def test_upsert_partial_columns_keep_stored_values(spark):
    wh = _store(spark)
    wh.upsert("kv", _kv(spark, [(2, "Y"), (3, "z")], "k BIGINT, a STRING"))
    assert _rows(wh) == [(1, "x", "p"), (2, "Y", "q"), (3, "z", None)]
    wh2 = _store(spark)
    wh2.upsert("kv", _kv(spark, [(2,), (3,)], "k BIGINT"))
    assert _rows(wh2) == [(1, "x", "p"), (2, "y", "q"), (3, None, None)]


@pytest.mark.parametrize("rows", [[(2, "Y", "Q"), (2, "Z", "Q")], [(None, "z", "r")]])
def test_upsert_rejects_bad_keys_and_leaves_target(spark, rows):
    wh = _store(spark)
    with pytest.raises(merge.KeyConflictError):
        wh.upsert("kv", _kv(spark, rows))
    assert _rows(wh) == [(1, "x", "p"), (2, "y", "q")]


def test_upsert_empty_source_changes_nothing(spark):
    wh = _store(spark)
    wh.upsert("kv", _kv(spark, []))
    assert _rows(wh) == [(1, "x", "p"), (2, "y", "q")]


def test_stopped_version_write_is_invisible(spark):
    wh = _store(spark)
    # A version folder without a commit marker, as a stopped write leaves it.
    spark.createDataFrame([(9, "n", "n")], "k BIGINT, a STRING, b STRING").write.parquet(
        wh.table_dir("kv") + "/v000099"
    )
    import os

    os.remove(wh.table_dir("kv") + "/v000099/_SUCCESS")
    assert _rows(wh) == [(1, "x", "p"), (2, "y", "q")]
    wh.upsert("kv", _kv(spark, [(3, "z", "r")]))
    assert _rows(wh) == [(1, "x", "p"), (2, "y", "q"), (3, "z", "r")]

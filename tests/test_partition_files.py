"""How many files a partitioned table gets."""

import os

from pyspark.sql import functions as F

from marketlake.jobs import loads as L


def test_a_date_is_not_spread_over_a_file_per_task(spark, tmp_path):
    wh = L.open_warehouse(spark, str(tmp_path))
    rows = spark.range(0, 1000, numPartitions=16).select(F.col("id").alias("product_id"), (20240501 + F.col("id") % 5).alias("date_id"))
    columns = [f.name for f in wh.tables["fact_daily_prices"].schema() if f.name not in rows.columns]
    wh.replace_partitions("fact_daily_prices", rows.select("*", *(F.lit(None).alias(c) for c in columns)))
    folder = tmp_path / "fact_daily_prices"
    assert all(len([f for f in os.listdir(folder / f"date_id={d}") if f.endswith(".parquet")]) == 1 for d in range(20240501, 20240506))
    assert wh.count("fact_daily_prices") == 1000

"""Price alerts on watches and prices made up for the test."""

from marketlake.jobs.alerts import alerts_due, give_alerts

WATCHES = "customer_id long, product_id long, start_date_id long, target_price double"
PRICES = "product_id long, date_id long, price double"


def test_every_watch_is_answered_once(spark, tmp_path):
    watches = spark.createDataFrame([
        (1, 7, 20240101, 10.0),  # met on the third
        (2, 7, 20240103, 10.0),  # the price of its own day doesn't count
        (3, 7, 20240101, 5.0), (3, 7, 20240102, 9.5), (3, 7, 20240102, 8.0),  # the latest counts
        (4, 8, 20240101, 99.0), (None, 7, 20240101, 99.0), (5, None, 20240101, 99.0), (6, 7, 20240101, None),
        (1, 7, 20240101, 10.0),
    ], WATCHES)
    days = [(7, 20240101, 1.0), (7, 20240102, 10.0), (7, 20240103, 9.0), (7, 20240104, None), (7, 20240105, 7.0), (None, 20240105, 1.0)]
    due = sorted(map(tuple, alerts_due(watches, spark.createDataFrame(days, PRICES)).collect()))
    assert due == [(1, 7, 20240101, 10.0, 20240103, 9.0), (2, 7, 20240103, 10.0, 20240105, 7.0), (3, 7, 20240102, 9.5, 20240103, 9.0)]

    given = []
    for until in range(1, len(days) + 1):
        given += give_alerts(watches, spark.createDataFrame(days[:until], PRICES), str(tmp_path / "book")).collect()
    assert sorted(map(tuple, given)) == due

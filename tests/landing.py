"""Landed responses made up for tests."""

import datetime as dt
import json

from marketlake.sources.landed import RESPONSE_SCHEMA

D1, D2, D3 = (dt.date(2024, 5, day) for day in (1, 2, 3))
TABLES = ("listing_pages", "product_pages", "review_pages")


def response(i, day, key, page, body, status=200, late=0):
    """One attempt; ``late`` is how many days after its run date it landed."""
    text = body if isinstance(body, str) else json.dumps(body)
    return (i, day, key, page, status, text, None, dt.datetime.combine(day + dt.timedelta(late), dt.time(8)))


def review_page(i, day, key, page, last, reviews, **more):
    return response(i, day, key, page, {"data": reviews, "paging": {"last_page": last}}, **more)


def write_tables(spark, folder, tables=TABLES, **rows):
    """Landed tables below ``folder``; returns its path."""
    for table in tables:
        spark.createDataFrame(rows.get(table, []), RESPONSE_SCHEMA).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)

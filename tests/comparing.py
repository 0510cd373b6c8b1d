"""Compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = ("listing_pages", "product_pages", "review_pages")


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 9):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )

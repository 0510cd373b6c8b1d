"""Calendar expressions, independent of the session and host time zones.

All instants are epoch seconds or TIMESTAMP_NTZ values holding UTC wall
time; nothing here calls a zone-aware conversion, so results are the same
under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Timestamps count microseconds in 64 bits, so they end this many seconds from the epoch.
TIMESTAMP_SECONDS = 9_200_000_000_000

# Output layout of the calendar dimension.
CALENDAR_COLUMNS = (
    "date_id", "date", "year", "month", "day", "weekday",
    "day_of_week", "week_of_year", "quarter", "is_weekend",
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date key yyyymmdd as BIGINT, e.g. 2024-03-01 -> 20240301."""
    d = _c(d)
    return F.year(d).cast("bigint") * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def key_to_date(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(k)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("bigint") % 100).cast("int"), (k % 100).cast("int")
    )


def epoch_to_utc_timestamp(e: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ of UTC wall time (1500000000 -> 2017-07-14 02:40:00).

    Null beyond the range of timestamps, as for seconds sent as microseconds.
    """
    e = _c(e)
    return F.timestamp_add("SECOND", F.when(F.abs(e) < TIMESTAMP_SECONDS, e), F.expr(EPOCH_NTZ))


def epoch_to_utc_date(e: Column | str) -> Column:
    """UTC calendar day of epoch seconds (1709251199 -> 2024-02-29); null beyond the range of timestamps."""
    e = _c(e)
    return F.date_from_unix_date(F.floor(F.when(F.abs(e) < TIMESTAMP_SECONDS, e) / 86400).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def calendar_rows(date_ids: DataFrame, key: str = "date_id") -> DataFrame:
    """One calendar row per distinct non-null date key of ``date_ids``.

    Attributes: English weekday name, ISO day of week (Monday 1), ISO week
    number beside the calendar year, quarter and a Saturday/Sunday flag.
    """
    keys = date_ids.select(F.col(key).cast("bigint").alias("date_id")).where(F.col("date_id").isNotNull()).distinct()
    return calendar_from_keys(keys)


def calendar_from_keys(keys: DataFrame) -> DataFrame:
    d = key_to_date("date_id")
    return keys.select(
        F.col("date_id"),
        d.alias("date"),
    ).select(
        "date_id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("weekday"),
        (F.weekday("date") + 1).alias("day_of_week"),
        F.weekofyear("date").alias("week_of_year"),
        F.quarter("date").alias("quarter"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )

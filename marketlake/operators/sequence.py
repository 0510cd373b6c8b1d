"""Compare each row with the previous row of the same key.

:func:`with_previous` is a plain ``lag`` window: right when every key has a
bounded number of rows (one per product per day, say).

:func:`with_previous_bucketed` gives the same result when one key may hold
a large share of all rows (a product polled all day).  Rows are first
compared within (key, bucket), where the bucket is a coarse, order-compatible
slice such as the hour of the timestamp, so no task holds more than one
bucket of one key.  The first row of each bucket then takes the last row of
the key's previous non-empty bucket, found from a per-bucket aggregate
(map-side combined) and a window over buckets, whose size is bounded by the
number of buckets, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in values])


def with_previous_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Like :func:`with_previous`; ``bucket`` must not decrease along ``order``.

    Adds ``<prefix><value>`` for each value and ``has_previous``.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.select(
        "*",
        F.lag(F.struct(*values)).over(w_in).alias("_prev_in"),
    )
    last_in_bucket = rows.groupBy(*keys, b).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    w_b = Window.partitionBy(*keys).orderBy(b)
    prev_bucket = last_in_bucket.select(*keys, b, F.lag("_last").over(w_b).alias("_prev_b"))
    joined = rows.join(prev_bucket, [*keys, b], "left")
    prev = F.when(F.col("_prev_in").isNotNull(), F.col("_prev_in")).otherwise(F.col("_prev_b"))
    out = joined.withColumn("_prev", prev)
    return out.select(
        *[c for c in df.columns],
        *[F.col(f"_prev.{c}").alias(prefix + c) for c in values],
        F.col("_prev").isNotNull().alias("has_previous"),
    )


def changed(new: Column | str, old: Column | str) -> Column:
    """True when two values differ, two NULLs counting as equal."""
    new = F.col(new) if isinstance(new, str) else new
    old = F.col(old) if isinstance(old, str) else old
    return ~new.eqNullSafe(old)


def islands(df: DataFrame, keys: Sequence[str], order: Sequence[str], starts: Column, name: str = "island") -> DataFrame:
    """Number maximal runs: a running count of ``starts`` within each key."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.when(starts, 1).otherwise(0)).over(w))

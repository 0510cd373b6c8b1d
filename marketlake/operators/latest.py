"""Pick one row per key by an ordering, with map-side pre-aggregation.

``max_by`` over a struct is an ordinary aggregate, so Spark plans it as a
partial aggregate before the shuffle and a final one after it.  Compared
with ``row_number()`` over a window this never gathers all rows of a key
into one task: a hot key (one product polled all day) costs one buffered
row per task, not one sorted partition holding a large share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str | Column],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    ``order`` is compared as a struct, field by field (NULL lowest).  Rows
    whose order ties are expected to be exact copies; include a unique
    tie-breaker in ``order`` otherwise.
    """
    value_struct = F.struct(*_cols(values))
    picked = df.groupBy(*keys).agg(F.max_by(value_struct, F.struct(*_cols(order))).alias("_picked"))
    return picked.select(*keys, "_picked.*")


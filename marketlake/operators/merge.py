"""Keyed merges as DataFrame plans: upsert, insert-if-absent, replace by date.

These return the merged table; :mod:`marketlake.sinks.tables` writes it.
Joins are anti/left joins on the key, which Spark can run as a broadcast
hash join when the incoming side is small (AQE decides at runtime from the
measured size) and as a shuffled join otherwise.  A full outer join is
avoided because it cannot use a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConflictError(ValueError):
    """The incoming rows have a null key or two different rows for one key."""


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_problems(source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys of ``source`` that are null or held by more than one distinct row.

    Exact repeated rows count once.
    """
    keys = _keys(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = source.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    return counted.where(null_key | (F.col("versions") > 1))


def check_keys(source: DataFrame, key: str | Sequence[str]) -> None:
    """Raise :class:`KeyConflictError` before any write when keys are unusable."""
    bad = key_problems(source, key).limit(5).collect()
    if bad:
        raise KeyConflictError(f"null or conflicting keys in incoming rows: {[r.asDict() for r in bad]}")


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """Select and cast ``df``'s columns to the column order and types of ``like``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def upsert(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Matched keys take every column the source carries (nulls included);
    columns the source lacks keep their stored values, or are null for new
    keys; unmatched target rows stay; nothing is deleted.

    The source must pass :func:`check_keys`; exact repeats are collapsed.
    """
    keys = _keys(key)
    src = source.distinct()
    missing = [c for c in target.columns if c not in src.columns]
    if missing:
        src = src.join(target.select(*keys, *missing), keys, "left")
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(conform(src, target))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Stored rows unchanged, plus each incoming row whose key is not stored."""
    keys = _keys(key)
    new = conform(rows, target).distinct().join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """All stored rows plus all incoming rows, with no key check."""
    return target.unionByName(conform(rows, target))

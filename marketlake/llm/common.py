"""What the corpus operators share: text rules, tables, distributed order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import stored
from marketlake.sources.landed import table_path

#: The characters that separate words, as they are and as a regular expression.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rows that one task orders or numbers at a time.
ROWS_AT_ONCE = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*values: Column, seed: int = 0) -> Column:
    """A number in (0, 1) that depends on the values and the seed alone."""
    return (F.xxhash64(F.lit(seed), *values).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / float(1 << 52)


def bucket_count(rows: int) -> int:
    return max(1024, rows // ROWS_AT_ONCE)


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over the rows of the
    same group that come earlier.

    ``bucket`` cuts a group into pieces that follow its order.  Pieces are
    summed first and every piece is ordered by itself, so a group of any size
    spreads over many tasks.  Columns ``group`` and ``bucket`` hold no nulls.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(group, bucket).agg(F.sum(amount).alias("_piece"))
    pieces = pieces.select(group, bucket, F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_earlier"))
    rows = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return rows.join(pieces, [group, bucket]).withColumn("before", F.col("_earlier") + F.col("_inside")).drop("_earlier", "_inside")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows``, stored, with ``position``: 0, 1, 2 ... in the given order.

    Spark deals the rows out by ranges and sorts every range; only the sizes
    of the ranges meet in one task.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(first, "_part").withColumn("position", F.col("_first") + inside).drop("_at", "_part", "_first")


def tiled(members: DataFrame, group: list[str], size: int) -> DataFrame:
    """``members`` (``group`` columns, ``id``), cut so that all pairs of a
    group can be compared in pieces of bounded size.

    A group beyond ``size`` members is cut into tiles, and every two of its
    tiles meet in one piece (``first``, ``second``); ``tile`` tells them apart.
    """
    tiles = members.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("_tiles"), F.count("*").alias("_n"))
    members = members.join(tiles.where("_n > 1"), group).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("_tiles")).cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    pieces = {"first": F.least("tile", "_other"), "second": F.greatest("tile", "_other")}
    return members.withColumns(pieces).drop("_tiles", "_n", "_other")


def per_piece(members: DataFrame, group: list[str], work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``work`` returns for the rows of every piece of :func:`tiled` members."""
    by = [*group, "first", "second"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            place = rows[by].to_numpy()
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(1)])
            found = [work(rows.iloc[i:j]) for i, j in zip(starts, starts[1:]) if j > i + 1]
            rest = rows.iloc[starts[-1] :]
            if found:
                yield pd.concat(found)
        if rest is not None and len(rest) > 1:
            yield work(rest)

    return members.repartition(*by).sortWithinPartitions(*by).mapInPandas(run, schema)

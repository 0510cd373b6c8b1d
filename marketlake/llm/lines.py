"""Drop lines that many documents repeat."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.common import BLANKS, LOWER, UPPER, read_table


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A to Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), UPPER, LOWER)


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, places: pd.Series) -> pd.Series:
    """The text without the lines at the given places."""

    def kept(text, places):
        gone = set(places.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([None if t is None else kept(t, p) for t, p in zip(text, places)], dtype=object)


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Every document without the lines that others repeat.

    Columns: ``doc`` (the row of ``docs`` as a struct), ``kept`` (the text
    that remains), ``n_lines`` (before) and ``n_dropped``.

    A line's key is :func:`line_key`.  Keys of ``min_chars`` characters or
    more that ``min_docs`` distinct doc_ids hold lose all their lines except
    in the largest doc_id.  Null and empty texts are one empty line.  Rows
    that repeat a doc_id are one document for the count.

    Only digests, ids and places of lines are counted and joined; texts move
    once, to meet the places of their dropped lines.  A line that a third of
    all documents hold is summed before it is dealt out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.xxhash64("doc_id", "text")
    lines = docs.select("doc_id", row.alias("row"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.where(F.char_length(F.trim("line", F.lit(BLANKS))) >= min_chars).withColumn("line", line_key(F.col("line")))
    lines = lines.select("doc_id", "row", "place", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    holders = lines.select("a", "b", "doc_id").distinct().groupBy("a", "b")
    common = holders.agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    dropped = lines.join(common, ["a", "b"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy("row").agg(F.collect_set("place").alias("places")).withColumnRenamed("row", "_row")
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), row.alias("row"))
    rows = rows.join(dropped, F.col("row") == F.col("_row"), "left")
    # only texts that lose lines go through Python
    changed = without_lines(F.when(F.col("places").isNotNull(), F.col("text")), F.col("places"))
    return rows.select(
        "doc", F.coalesce(changed, "text").alias("kept"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.greatest(F.lit(0), F.coalesce(F.size("places"), F.lit(0))).cast("long").alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many others repeat, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

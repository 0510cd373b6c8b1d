"""From documents to packed training sequences, one stored table after another.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept.  ``data_dir`` holds the tables that a stage needs besides, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, word_count
from marketlake.llm.lines import dedup_lines
from marketlake.llm.mixing import mixed_documents, prose_likeness
from marketlake.llm.packing import pack_documents
from marketlake.llm.shingles import distinct_documents
from marketlake.llm.toxicity import score_toxicity, toxicity_network
from marketlake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that are likelier toxic than not."""
    scored = score_toxicity(docs, toxicity_network(spark, data_dir))
    return scored.where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without lines that many documents repeat; null texts stay null."""
    rows = dedup_lines(docs)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return distinct_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in their target shares: documents repeat or go, prose the likeliest to stay."""
    return mixed_documents(docs, quality=prose_likeness(F.length("text"), word_count(F.col("text"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token spans in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

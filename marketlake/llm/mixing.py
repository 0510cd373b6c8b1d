"""Mix sources to target weights."""

from __future__ import annotations

from math import e

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import WORD, bucket_count, numbered, read_table, running_total, uniform, word_count
from marketlake.session import stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_id, source_size, target) from ``sizes`` (source, source_size).

    The sources, in code point order with null last, divide ``share`` times
    the total size by weight.  No target exceeds ``most`` times its source's
    size; what is above goes to the other sources by weight.  That amounts to
    one level for all: target = least(most * size, level * weight), found by
    raising the level until it settles.  Each step only brings two sums to
    the driver.
    """
    table = numbered(sizes, F.col("source").asc_nulls_last()).withColumnRenamed("position", "source_id")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_id") % len(weights) + 1).cast("int"))
    table = stored(table.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")), "sources")
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        capped = F.col("cap") <= level * F.col("weight")
        full, free = table.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        before, level = level, max(level, (budget - (full or 0)) / free) if free else level
    return table.select("source", "source_id", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, seed: int = 0, **targets) -> DataFrame:
    """How much of every document a mix of the sources takes.

    Columns: ``doc`` (the row of ``docs`` as a struct, so that its names
    cannot clash), ``size``, ``source_size``, ``target``, ``copies`` (whole
    ones) and ``part`` (words of one more copy, cut at the budget).

    A source is taken whole as often as its target allows.  The rest of the
    budget goes to documents in the order of exponential keys -ln(u) /
    quality, which draws without replacement and favours high ``quality``
    (any numbers above 0; null and NaN are 1, and 0 or less comes last).  u depends on doc_id, size and seed, so
    reruns agree.  A null source is a source of its own; empty texts have
    size 0 and take no budget; repeated rows count as often as they occur.
    ``docs`` is read twice.
    """
    weight = F.lit(1.0) if quality is None else F.nanvl(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    # only what division and logarithm cannot take is held back
    weight = F.greatest(F.lit(1e-300), F.least(F.lit(1e300), weight))
    rows = docs.select(F.struct("*").alias("doc"), "source", size.cast("long").alias("size"), weight.alias("_quality"))
    rows = rows.withColumn("key", -F.log(uniform(F.col("doc.doc_id"), F.col("size"), seed=seed)) / F.col("_quality"))
    # whatever the qualities, a step of e / n in log(key) holds about one row in n at most
    n = bucket_count(docs.count())
    rows = rows.withColumn("bucket", F.floor(F.log("key") * (n / e)).cast("long"))
    pieces = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("amount")), "mix")
    goals = source_targets(pieces.groupBy("source").agg(F.sum("amount").alias("source_size")), **targets)
    goals = stored(goals.withColumnRenamed("source", "_name"), "goals")
    rows = rows.join(goals, F.col("source").eqNullSafe(F.col("_name")))
    rows = running_total(rows, "source_id", "bucket", ["key", "doc.doc_id", "size"], "size")
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    rest = F.round(F.col("target") - copies * F.col("source_size")).cast("long") - F.col("before")
    return rows.select(
        "doc", "size", "source_size", "target", copies.alias("copies"),
        F.greatest(F.lit(0), F.least(F.col("size"), rest)).alias("part"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, as often as the mix takes them.

    The one document per source that its budget ends in is also taken in
    part: that copy's text ends after its last word within the budget.
    Documents without words appear once for every whole copy of their source,
    and once at least.
    """
    mix = mix_sources(docs, word_count(F.col("text")), **options)
    times = F.col("copies") + F.when((F.col("part") > 0) | (F.col("size") == 0) & (F.col("copies") == 0), 1).otherwise(0)
    rows = mix.withColumn("_copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
    cut = (F.col("_copy") > F.col("copies")) & (F.col("part") < F.col("size"))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(cut, F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")).otherwise(F.col("doc.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def prose_likeness(chars: Column, words: Column) -> Column:
    """1 where words have the length of prose (6 characters with the blank),
    less for lists of codes or single letters; null without words."""
    return F.exp(-F.abs(F.log(F.try_divide(chars, words * 6))))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    Per document: its size in words, its source's size and target, and the
    words taken, repeats counted.
    """
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.length("text").alias("chars")), "sizes")
    mix = mix_sources(sized, F.col("words"), prose_likeness(F.col("chars"), F.col("words")))
    return mix.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    )

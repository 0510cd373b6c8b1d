"""Fingerprints whose agreement estimates how much weighted vocabulary two texts share."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import numbered, read_table
from marketlake.session import stored

SAMPLES, AT_ONCE = 32, 8
BLANK_RUN = r"[\x20\x09-\x0D]+"


#: Bits of a hash that make one uniform number.
BITS = 21


def chance(h: Column, place: int) -> Column:
    """The uniform number in (0, 1) that the hash holds at a place from 0 to 2."""
    own = F.shiftrightunsigned(h, place * BITS).bitwiseAND(F.lit((1 << BITS) - 1))
    return (own + F.lit(0.5)) / float(1 << BITS)


def sample(term: Column, log_weight: Column, k: Column) -> Column:
    """What a term of this weight bids for the k-th place of a fingerprint.

    The term's hash gives r and c, each distributed as Gamma(2, 1), and a
    uniform b; the product of two uniform numbers has such a logarithm, but
    for its sign.  t = floor(log(weight) / r + b) rounds the weight to one of
    the term's own steps, and the bid is log(c) - r * (t + 1 - b), here as a
    whole number.  The lowest bid of a text wins.  Two texts have the same
    winner with the probability of their generalised Jaccard similarity: the
    sum of the smaller weights over the sum of the larger ones.
    """
    h = F.xxhash64(term, k)
    g = F.xxhash64(h)
    r = -F.log(chance(h, 0) * chance(h, 1))
    log_c = F.log(-F.log(chance(h, 2) * chance(g, 0)))
    b = F.shiftrightunsigned(g, 24) / float(1 << 40)
    step = F.floor(log_weight / r + b)
    return ((log_c - r * (step + 1 - b) + 256) * float(1 << 43)).cast("long")


def fingerprints(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The lowest bids per text: ``keys`` and an array ``bids``.

    ``terms`` has one row per text (``keys``), ``term`` and ``weight`` (above
    0).  A null weight makes no bid; without any, all places are null.

    Places are made eight at a time, each eight from its own copy of the
    terms: Java compiles the code for eight, but runs that for all slowly.
    """
    log_weight, groups = F.log("weight"), -(-samples // AT_ONCE)
    rows = terms.withColumn("eight", F.explode(F.array(*map(F.lit, range(groups)))))
    bids = [F.min(sample(F.col("term"), log_weight, F.col("eight") * AT_ONCE + k)).alias(f"bid{k}") for k in range(AT_ONCE)]
    found = rows.groupBy(*keys, "eight").agg(*bids).select(*keys, "eight", F.array(*(f"bid{k}" for k in range(AT_ONCE))).alias("bids"))
    parts = (F.max(F.when(F.col("eight") == i, F.col("bids"))) for i in range(groups))
    return found.groupBy(*keys).agg(F.concat(*parts).alias("bids"))


def signature(bids: list[Column], samples: int = SAMPLES) -> Column:
    """The fingerprint, ``samples`` whole numbers, of a text whose terms are
    dealt over several arrays of bids; -1 throughout if it has no terms."""
    low = F.lit((1 << 31) - 1)
    best = (F.least(*(b[k] for b in bids)) for k in range(samples))
    return F.array(*(F.coalesce(b.bitwiseAND(low), F.lit(-1)).cast("int") for b in best))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of places in which two fingerprints agree."""
    return reduce(add, ((a[k] == b[k]).cast("int") for k in range(samples))) / float(samples)


def as_text(fingerprint: Column, samples: int = SAMPLES) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[k].cast("long").bitwiseAND(F.lit((1 << 32) - 1))), 8, "0") for k in range(samples))))


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of the text after an edit.

    The edit replaces the last quarter of the characters (rounded down) by
    the first as many of the next document in the order of doc_id; after the
    last comes the first.  Columns: doc_id, n_chars, edited_sha256,
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint`` (arrays).

    Terms are words, weighted by how often they occur.  Null texts are empty.
    Rows that repeat both doc_id and text count once; a doc_id with several
    texts gives a row for each, in the order of their digests; a null doc_id
    comes first.

    The ring of neighbours is found on ids alone.  Texts move once, to meet
    what they borrow, and the words of a text are then counted where it lies.
    What stands before the edit is read once for both texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    rows = docs.groupBy("doc_id", "row").agg(F.max(F.char_length("text")).cast("long").alias("n_chars"), F.count("*").alias("times"))
    ring = numbered(rows, F.col("doc_id"), F.col("row"))
    last = F.lit(max(ring.count(), 1))
    after = ring.select(F.col("row").alias("next_row"), F.col("times").alias("next_times"), F.pmod(F.col("position") - 1, last).alias("position"))
    ring = stored(ring.join(after, "position").drop("position"), "ring")

    size = F.floor(F.col("n_chars") / 4).cast("int")
    gives = ring.select(F.col("next_row").alias("row"), F.col("row").alias("to"), size.alias("size"))
    texts = docs.select("row", "text")
    lent = texts.join(gives, "row").select(F.col("to").alias("row"), F.substring("text", F.lit(1), F.col("size")).alias("lent"))
    pairs = texts.join(ring, "row").join(lent, "row")
    pairs = pairs.withColumn("own", F.substring("text", F.lit(1), (F.col("n_chars") - size).cast("int")))
    # the edit may cut a word, so what follows the last blank before it is read with either end
    pairs = pairs.withColumn("open", F.substring_index("own", " ", -1))
    shared = F.substring("own", F.lit(1), F.char_length("own") - F.char_length("open"))
    old_end = F.concat("open", F.substring("text", (F.char_length("own") + 1), size))
    sha = F.sha2(F.concat("own", "lent"), 256)
    quarters = [F.conv(F.substring(sha, i, 16), 16, -10).cast("long").alias(f"sha{i}") for i in (1, 17, 33, 49)]
    keys = ["row", "sha1", "sha17", "sha33", "sha49", "rows"]
    parts = F.array(*(
        F.struct(part.alias("part"), F.lit(a).alias("in_old"), F.lit(b).alias("in_new"))
        for part, a, b in ((shared, 1, 1), (old_end, 1, 0), (F.concat("open", "lent"), 0, 1))
    ))
    pairs = pairs.select("row", *quarters, (F.col("times") * F.col("next_times")).alias("rows"), F.inline(parts))
    words = pairs.select(*keys, "in_old", "in_new", F.explode(F.split("part", BLANK_RUN)).alias("word"))
    words = words.select(*keys, F.xxhash64("word").alias("term"), *(
        F.when(F.col("word") != "", F.col(c)).otherwise(0).alias(c) for c in ("in_old", "in_new")
    ))
    counts = words.groupBy(*keys, "term").agg(F.sum("in_old").alias("old"), F.sum("in_new").alias("new"))
    # a term that both texts hold equally often bids once for both
    same = F.col("old") == F.col("new")
    bidders = F.when(same, F.array(F.struct(F.lit(0).alias("of"), F.col("old").alias("n")))).otherwise(
        F.array(F.struct(F.lit(1).alias("of"), F.col("old").alias("n")), F.struct(F.lit(2).alias("of"), F.col("new").alias("n")))
    )
    terms = counts.select(*keys, "term", F.inline(bidders)).withColumn("weight", F.when(F.col("n") > 0, F.col("n") / F.col("rows")))
    found = fingerprints(terms, [*keys, "of"], samples).groupBy(*keys).agg(
        *(F.max(F.when(F.col("of") == i, F.col("bids"))).alias(name) for i, name in enumerate(("both", "old", "new")))
    )
    found = found.withColumn("fingerprint", signature([F.col("both"), F.col("old")], samples))
    found = found.withColumn("edited_fingerprint", signature([F.col("both"), F.col("new")], samples)).drop("both", "old", "new")
    digest = F.lower(F.concat(*(F.lpad(F.hex(k), 16, "0") for k in keys[1:5])))
    found = found.withColumn("edited_sha256", digest).drop(*keys[1:]).join(ring, "row")
    found = stored(found, "fingerprints")
    following = found.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_row").drop("row", "next_row", "times", "next_times")


def corpus_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited copy and of the next document are."""
    found = edited_fingerprints(read_table(spark, data_dir, "documents"))
    own = F.col("fingerprint")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )

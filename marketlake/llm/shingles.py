"""Join documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketlake.llm.common import read_table
from marketlake.operators.components import connected_components
from marketlake.session import ship_package, stored

#: Words in a shingle; documents link when LINK percent of their union is shared.
WORDS, LINK = 5, 80
#: Groups whose counts make a document's point, and slots that count how common a shingle is.
GROUPS, SLOTS = 128, 1 << 18
#: Bits that tell which texts are needed again, as so many bitmaps of Spark's size.
BITMAPS, BITS = 1 << 10, 1 << 15

_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACES = _random.integers(0, 1 << 63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stirred(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _ODD
    return (h ^ (h >> np.uint64(29))) * _ODD ^ (h >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of characters other than blanks, A to Z in lower case.
    Fewer than five words are one shingle, none give an empty set.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    at = np.flatnonzero(~_BLANK[data])
    if not len(at):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(place.max(), _ODD)])
    words = stirred(np.add.reduceat(_BYTES[data[at]] * powers[place], first))
    if len(words) < WORDS:
        return stirred((words * _PLACES[: len(words)]).sum(keepdims=True) + _PLACES[WORDS:] * np.uint64(len(words)))
    n = len(words) - WORDS + 1
    return np.unique(stirred(sum(words[i : i + n] * _PLACES[i] for i in range(WORDS))))


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set: equal sets are one class."""
    return int(stirred(stirred(shingles ^ _ODD).sum(keepdims=True))[0].astype(np.int64))


def sizes_and_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document its set's size and id; last, how many sets of the partition hold each slot's shingles."""
    slots = np.zeros(SLOTS, np.int64)
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        for s in sets:
            np.add.at(slots, (s % np.uint64(SLOTS)).astype(np.int64), 1)
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "row": batch["row"], "n": [len(s) for s in sets], "id": [set_id(s) for s in sets], "slots": None
        })
    yield pd.DataFrame({"doc_id": [None], "row": [0], "n": [0], "id": [0], "slots": [slots.tobytes()]})


def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for slots in batch["slots"]:
            total += np.frombuffer(slots, np.int64)
    yield pd.DataFrame({"slots": [total.tobytes()]})


def rare_first(common: np.ndarray):
    """Every set's rarest shingles: so many that two sets that link share one of them.

    Linked sets share at least 80 % of the larger one, so they agree on one
    of the first n - ceil(0.8 n) + 1 shingles in any order that is the same
    for all.  Rare ones first keeps passages apart that many texts quote.
    ``place`` is a shingle's place in that order.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            keys, ids, sizes = [], [], []
            for text in batch["text"]:
                s = shingle_set(text)
                i = set_id(s)
                if len(s) and i not in seen:
                    seen.add(i)
                    n = len(s) - -(-LINK * len(s) // 100) + 1
                    keys.append(s[np.lexsort((s, common[s % np.uint64(SLOTS)]))[:n]].astype(np.int64))
                    ids.append(i)
                    sizes.append(len(s))
            if keys:
                repeats = [len(k) for k in keys]
                yield pd.DataFrame({
                    "key": np.concatenate(keys), "id": np.repeat(ids, repeats), "n": np.repeat(sizes, repeats),
                    "place": np.concatenate([np.arange(n) for n in repeats]),
                })

    return run


def row_bits(rows: DataFrame) -> np.ndarray:
    """A bit for every remainder that a ``row`` may have, set where ``rows`` hold it.

    The bits take the same few megabytes for any number of rows.
    """
    bit = F.pmod("row", F.lit(BITMAPS * BITS))
    maps = rows.groupBy(F.shiftright(bit, 15).alias("at")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(BITS - 1))).alias("bits"))
    bits = np.zeros((BITMAPS, BITS // 8), np.uint8)
    for r in maps.collect():
        bits[r["at"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def points_and_sets(bits: np.ndarray):
    """The partition's different sets with their points, one byte per group: 255 and more is 255.

    Only of texts whose ``row`` has its bit set.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            bit = batch["row"].to_numpy() % (BITMAPS * BITS)
            texts = batch["text"][(bits[bit >> 3] >> (bit & 7)) & 1 == 1]
            sets = {set_id(s): s for s in map(shingle_set, texts.drop_duplicates())}
            sets = [s for i, s in sets.items() if i not in seen]
            seen.update(map(set_id, sets))
            counts = (np.bincount((s >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets)
            points = [np.minimum(c, 255).astype(np.uint8).tobytes() for c in counts]
            yield pd.DataFrame({"id": [set_id(s) for s in sets], "point": points, "shingles": [s.tobytes() for s in sets]})

    return run


@F.pandas_udf(BooleanType())
def may_link(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the summed minima of two points leave room for a link; true
    where a count of 255 may stand for more."""
    if not len(a):
        return pd.Series([], dtype=bool)
    x, y = (np.frombuffer(b"".join(p), np.uint8).reshape(-1, GROUPS) for p in (a, b))
    shared, total = np.minimum(x, y).sum(1, dtype=np.int64), x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64)
    return pd.Series((100 * shared >= LINK * (total - shared)) | (x == 255).any(1) | (y == 255).any(1))


@F.pandas_udf(BooleanType())
def do_link(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets share enough."""

    def one(x, y):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= LINK * (len(x) + len(y) - shared)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)


def room_for_link(other: str) -> Column:
    """Whether two sets could link if the shingle at hand is the first that they share.

    What they share then lies at its ``place`` or later in both.  A pair that
    links passes at its first shared shingle, so it may be dropped at others.

    ``most`` is what a set can share from that place on.  It holds for the set
    whose rare shingles end first in the common order: the other set has all
    that they share of these among its own rare ones.  The larger ``most``
    therefore holds for every pair.
    """
    rest = (F.col("n") - F.col("place"), F.col(f"{other}n") - F.col(f"{other}place"))
    shared = F.least(*rest, F.greatest("most", f"{other}most"))
    return 100 * shared >= LINK * (F.col("n") + F.col(f"{other}n") - shared)


def ordered(other: str) -> tuple[Column, Column]:
    return F.least("id", f"{other}id").alias("a"), F.greatest("id", f"{other}id").alias("b")


def linked_pairs(pairs: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets link: first by their points, then exactly.

    Only sets that stand in a pair are built, each from one text that has it
    (and a few more, whose texts share a bit with these).  Texts stay where
    they are: no shuffle moves them.
    """
    pairs = stored(pairs.distinct(), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bits = row_bits(sizes.join(ends, "id", "left_semi").groupBy("id").agg(F.min("row").alias("row")))
    sets = texts.select("row", "text").mapInPandas(points_and_sets(bits), "id long, point binary, shingles binary")
    sets = stored(sets.dropDuplicates(["id"]), "sets")
    for column, test in (("point", may_link), ("shingles", do_link)):
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"_{side}")), side)
        pairs = pairs.where(test("_a", "_b")).select("a", "b")
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets overlap by 80 % or more.

    One row per row of ``docs``: doc_id, ``row`` (a hash of doc_id and text),
    ``n_shingles``, ``component_id``, the smallest doc_id that links lead to,
    and ``group``, which also tells groups without any doc_id apart.  No link is lost, however common its shingles.  Null and blank texts
    link with nothing.

    A document is a point: its shingles, hashed into 128 groups, give the
    counts.  The summed minima of two points bound what their sets share, and
    only pairs that this bound admits are compared shingle by shingle.

    Which points to compare comes from the rarest fifth of every set, of which
    linked sets share at least one shingle.  Sets with such a shingle in common
    are first compared with the most central of them and with one neighbour.
    What these links join needs no further comparison; then all pairs from
    different groups that still share a rare shingle are compared as well.  So
    a group of thousands of near copies costs about as many comparisons as it
    has texts.

    Equal sets count as one.  Ids of sets and shingles are 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # ids as text: pandas would turn a column of whole numbers with nulls into floating point
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    sizes = stored(texts.mapInPandas(sizes_and_slots, "doc_id string, row long, n long, id long, slots binary"), "sizes")
    slots = sizes.where("slots IS NOT NULL").select("slots").repartition(8).mapInPandas(summed, "slots binary").collect()
    common = sum(np.frombuffer(r["slots"], np.int64) for r in slots)
    # steps of 10 % are enough to tell common shingles from rare ones
    common = np.round(np.log1p(common) * 10).astype(np.int16)
    sizes = sizes.where("slots IS NULL").drop("slots").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    keys = texts.select("text").mapInPandas(rare_first(common), "key long, id long, n long, place long")
    by_key = Window.partitionBy("key")
    keys = keys.select("key", "id", "n", "place", F.min("id").over(by_key).alias("least"), F.max("id").over(by_key).alias("most"), F.count("*").over(by_key).alias("holders"))
    # a set that several partitions hold counts once
    keys = stored(keys.where("least < most").select("key", "id", "n", "place", "holders").dropDuplicates(["key", "id"]), "keys")

    # the text that others were copied from shares its rare shingles with most of them;
    # rare shingles that a set shares with none limit what it can share with others
    rare = F.col("n") - F.ceil(F.lit(LINK) * F.col("n") / 100) + 1
    own = Window.partitionBy("id")
    from_here = F.count("*").over(own.orderBy(F.desc("place")))
    keys = keys.select("key", "id", "n", "place", F.sum("holders").over(own).alias("central"), (F.col("n") - rare + from_here).alias("most"))
    keys = stored(keys, "keys")
    in_order = by_key.orderBy(F.desc("central"), "id")
    mates = F.array(*(f(F.struct("id", "n", "place", "most")).over(in_order) for f in (F.lag, F.first)))
    near = keys.select("id", "n", "place", "most", mates.alias("mates")).withColumn("other", F.explode("mates"))
    near = near.where(room_for_link("other.") & (F.col("id") != F.col("other.id")))
    links = stored(linked_pairs(near.select(*ordered("other.")), sizes, texts), "links")

    groups = connected_components(links).withColumnRenamed("node", "id")
    keys = keys.join(groups, "id", "left").select("key", "id", "n", "place", "most", F.coalesce("component", "id").alias("group"))
    several = keys.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("largest")).where("least < largest")
    keys = stored(keys.join(several, "key", "left_semi"), "keys")
    other = keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "most", "group")))
    apart = keys.join(other, "key").where((F.col("group") < F.col("other_group")) & room_for_link("other_"))
    more = linked_pairs(apart.select(*ordered("other_")), sizes, texts)
    groups = connected_components(links.union(stored(more, "links"))).withColumnRenamed("node", "id")

    rows = sizes.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    least = rows.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    rows = rows.join(least, "group", "left")
    return rows.select(
        "doc_id", "row", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "group",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of every group, one row with the smallest doc_id stays.

    Null and blank texts all stay.
    """
    members = near_duplicates(docs).where("n_shingles > 0").groupBy("group", "doc_id", "row").agg(F.count("*").alias("times"))
    members = stored(members, "members")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    marked = members.join(first, "group").select(F.col("row").alias("_row"), (F.col("row") == F.col("first.row")).alias("_stays"), "times")
    marked = stored(marked.where("NOT _stays OR times > 1"), "copies")
    same = F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_row")
    repeated = docs.join(marked.where("_stays").select("_row"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked.select("_row"), same, "left_anti").unionByName(repeated)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles and its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("row", "group")

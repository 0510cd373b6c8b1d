"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.session import ship_package, stored

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


@lru_cache(maxsize=2)
def encoder(folder: str):
    """The byte-level tokenizer whose files lie in ``folder``; one per Python process.

    Its added tokens, such as an end marker, have their own ids where a text spells them out.
    """
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, folder: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, closed by ``end_id``, as pieces of at most
    ``capacity`` ids: a shorter first piece, if any, then full ones.

    Columns: doc_id, piece, start, length, ids_crc32, and ``part`` and ``nth``,
    which number the pieces of each length within a partition.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(folder), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode.encode_to_numpy(text, allowed_special="all"), np.uint32(end_id)).astype("<u4")
                starts = range(len(ids) % capacity - capacity if len(ids) % capacity else 0, len(ids), capacity)
                for piece, start in enumerate(starts):
                    own = ids[max(start, 0) : start + capacity]
                    rows.append((doc_id, piece, max(start, 0), len(own), zlib.crc32(own), part, seen[len(own)]))
                    seen[len(own)] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]).astype(
                {"doc_id": batch["doc_id"].dtype}
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    # ids above 2^53 and nulls must not pass through floating point
    keyed = texts.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    out = keyed.mapInPandas(cut, schema.replace("doc_id long", "doc_id string"))
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_pair(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two lengths with the largest sum up to ``room``; ``free``: how many there are of each."""
    small = np.flatnonzero(free[: room + 1])
    if not len(small):
        return None
    at = np.searchsorted(small, room - small, side="right") - 1
    mates = small[np.maximum(at, 0)]
    # a length can't pair with itself unless there are two of it
    alone = (mates == small) & (free[small] < 2)
    mates = np.where(alone, small[np.maximum(at - 1, 0)], mates)
    fits = (at >= 0) & ~(alone & (at == 0)) & (small + mates <= room)
    if not fits.any():
        return None
    best = int(np.argmax(np.where(fits, small + mates, -1)))
    return int(small[best]), int(mates[best])


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Kinds of sequences: the lengths in one, and how many are made alike.

    A sequence starts with the longest piece left and takes the longest that
    fits until none does.  Then its smallest piece gives way to two others if
    those leave a smaller gap.  Whatever the size of the corpus, there are no
    more than ``capacity`` lengths, and each kind uses at least one of them
    up or down to a remainder, so the plan stays small.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free, lengths, gap = left.copy(), [], capacity
        while len(fits := np.flatnonzero(free[: gap + 1])):
            lengths.append(int(fits[-1]))
            free[lengths[-1]] -= 1
            gap -= lengths[-1]
        if gap and len(lengths) > 1:
            smallest = min(lengths)
            pair = best_pair(free, gap + smallest)
            if pair and sum(pair) > smallest:
                lengths.remove(smallest)
                lengths += pair
        used = np.bincount(lengths, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((lengths, times))
    return plan


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Places for all documents in sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``.

    Texts are tokenised once.  Pieces of one length are interchangeable, so
    the plan is made from the count of every length alone, and every piece
    finds its place from its number among those of its length.  Null texts
    are empty: one closing id.  Repeated rows are packed as often as they occur.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and
    must be readable on all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = stored(token_pieces(docs, folder, capacity, end_id), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    plan = packing_plan({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    # for every length: from which number on its pieces go to which kind of sequence
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken, first_id = dict.fromkeys(range(capacity + 1), 0), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((taken[length], first_id, offset))
            taken[length] += times
            offset += length
        first_id += times
    tables = {k: np.array(v, np.int64).T for k, v in places.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for one in np.unique(lengths):
            own = lengths == one
            first, ids, offsets = tables[int(one)]
            at = np.searchsorted(first, numbers[own], side="right") - 1
            sequence[own], offset[own] = ids[at] + numbers[own] - first[at], offsets[at]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    pieces = pieces.join(parts, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token spans in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))

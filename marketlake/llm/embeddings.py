"""Link embeddings that point the same way."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import per_piece, read_table, tiled
from marketlake.operators.components import connected_components
from marketlake.session import ship_package, stored

#: Width of the cells that a projection is cut into, for vectors of length 1.
WIDTH = 2.0
#: Unrelated vectors that may share a bucket, and vectors compared at a time.
STRANGERS, TILE = 16, 512


def same_cell(distance: float) -> float:
    """Probability that one projection puts two vectors at this distance into one cell."""
    x = WIDTH / distance
    return erf(x / sqrt(2)) - 2 / (sqrt(2 * pi) * x) * (1 - exp(-x * x / 2))


def table_sizes(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and tables, so that a bucket holds few unrelated
    vectors at any size, and a pair just similar enough meets with probability ``recall``."""
    width = max(4, ceil(log(max(n, 2) / STRANGERS) / -log(same_cell(sqrt(2)))))
    return width, ceil(log(1 - recall) / log(1 - same_cell(sqrt(2 - 2 * cosine)) ** width))


def bucket_keys(vectors: Column, width: int, tables: int, seed: int = 0) -> Column:
    """The bucket of every vector in every table: a hash of floor((a . v + b) / WIDTH)
    for ``width`` Gaussian directions a and offsets b."""

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [None] * len(batch)
            sizes = np.array([len(v) for v in batch])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                random = np.random.default_rng([seed, int(size)])
                directions, offsets = random.standard_normal((size, width * tables)), random.uniform(0, WIDTH, width * tables)
                mix = random.integers(1, 1 << 62, width * tables) * 2 + 1
                v = np.stack(batch.to_numpy()[own]).astype(np.float64)
                # a power of two first: lengths of very large or small numbers stay finite
                v = np.ldexp(v, -np.frexp(np.abs(v).max(1, keepdims=True))[1])
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                cells = np.floor((v @ directions + offsets) / WIDTH).astype(np.int64)
                # the length of the vectors counts too: cells near zero are alike for all
                for i, row in zip(own, (cells * mix).reshape(len(own), tables, width).sum(2) + (int(size) << 40)):
                    out[i] = row
            yield pd.Series(out, dtype=object)

    return keys(vectors)


def near_pairs(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one bucket, or between two tiles of a large one.

    Pairs that an earlier table already brought together are left to it.
    Returns per vector the copies it is linked to and one member of its group.
    """
    table, first, second = rows[["table", "first", "second"]].iloc[0]
    v = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    v = np.ldexp(v, -np.frexp(np.abs(v).max(1, keepdims=True))[1])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = np.triu(v @ v.T >= cosine, 1)
    if first != second:
        tile = rows["tile"].to_numpy()
        near &= tile[:, None] != tile[None, :]
    a, b = np.nonzero(near)
    if table and len(a):
        keys = np.stack(rows["keys"].to_numpy())[:, :table]
        new = ~(keys[a] == keys[b]).any(1)
        a, b = a[new], b[new]
    copies, group, before = rows["copies"].to_numpy(), np.arange(len(rows)), None
    while len(a) and not np.array_equal(group, before):
        before = group.copy()
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    ids, own = rows["id"].to_numpy(), links > 0
    return pd.DataFrame({"id": ids[own], "links": links[own].astype(np.int64), "mate": ids[group][own]})


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.995) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``) of at least this cosine.

    Returns per row vec_id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (vec_id = component_id).

    Several tables of p-stable hashes put vectors into buckets, and all pairs
    in a bucket are compared exactly, in double precision; none below
    ``cosine`` is linked, and one just at it is found with probability
    ``recall``, closer ones more surely.  Null, zero and non-finite vectors
    and those with null components link with nothing, vectors of different
    lengths never with each other.

    Equal vectors are one vector with a number of copies, so copies cost
    nothing.  Buckets beyond 512 vectors are cut into tiles that meet in
    pairs, each pair of tiles a piece of work of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False)
    )
    digest = (F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = vectors.select("vec_id", "embedding", *digest, usable.alias("usable"))
    found = rows.where("usable").groupBy("a", "b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("embedding").alias("vector")
    )
    found = stored(found, "vectors")
    width, tables = table_sizes(found.count(), cosine, recall)
    found = stored(found.withColumn("keys", bucket_keys(F.col("vector"), width, tables)), "vectors")

    places = found.select("id", F.posexplode("keys").alias("table", "key"))
    members = tiled(places, ["table", "key"], TILE).join(found.select("id", "copies", "vector", "keys"), "id")
    links = per_piece(members, ["table", "key"], lambda rows: near_pairs(rows, cosine), "id long, links long, mate long")
    links = stored(links, "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("id", "mate")).withColumnRenamed("node", "id")
    classes = found.select("a", "b", "id", "copies").join(counts, "id", "left").join(groups, "id", "left").withColumn("usable", F.lit(True))
    component = F.coalesce("component", "id", "vec_id")
    return rows.drop("embedding").join(classes, ["a", "b", "usable"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.95 or more, and its group."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))

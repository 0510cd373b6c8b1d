"""Cut a corpus into shards of equal bytes that hold similar documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import ROWS_AT_ONCE, read_table, running_total
from marketlake.session import stored

#: Bits of a coordinate: its value, then a digest of the text that orders equal values.
VALUE_BITS, DIGEST_BITS, STEP_BITS = 20, 40, 12
#: Texts whose copies weigh more than this share of a shard are placed first.
HEAVY = 0.002


def metadata(text: Column) -> dict[str, Column]:
    """The dimensions: length, script and layout, all functions of the text."""
    size = F.octet_length(text)
    return {
        "length": F.log2(size + 1.0),
        "script": size / F.greatest(F.lit(1), F.char_length(text)),
        "layout": F.log2(F.size(F.split(text, "\n")) / (size + 1.0)),
    }


def by_node(node: str, values: dict[int, Column | int]) -> Column:
    out = F.lit(None)
    for k, v in values.items():
        out = F.when(F.col(node) == k, v).otherwise(out)
    return out


def split_at(points: DataFrame, goals: dict[int, float], slack: float) -> dict[int, int]:
    """For every node the coordinate below which ``goals[node]`` bytes lie.

    Reads ``points`` (node, at, size) once per 12 bits of the coordinate, until
    what is undecided weighs less than ``slack``.  A pass brings at most 4096
    sums per node to the driver.
    """
    low, under, open_, bits = dict.fromkeys(goals, 0), dict.fromkeys(goals, 0), set(goals), VALUE_BITS + DIGEST_BITS
    while open_ and bits:
        bits -= STEP_BITS
        inside = points.where(F.col("node").isin(*open_)).withColumn("low", by_node("node", {k: F.lit(low[k]) for k in open_}))
        inside = inside.withColumn("step", F.shiftright(F.col("at") - F.col("low"), bits))
        sums = inside.where(F.col("step").between(0, (1 << STEP_BITS) - 1)).groupBy("node", "step").agg(F.sum("size").alias("size"))
        steps: dict[int, list] = {k: [] for k in open_}
        for r in sums.collect():
            steps[r["node"]].append((r["step"], r["size"]))
        for k, found in steps.items():
            for step, size in sorted(found):
                if under[k] + size > goals[k]:
                    break
                under[k] += size
            else:
                step, size = (1 << STEP_BITS) - 1, 0
            low[k] += step << bits
            if size <= slack:
                # the nearer edge of what is undecided
                low[k] += (1 << bits) if goals[k] - under[k] > size / 2 else 0
                open_ = open_ - {k}
    return low


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """A shard for every document, by a k-d tree over the texts' metadata.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``
    and ``shard``, 0 to ``shards`` - 1, of nearly equal bytes.

    A node that holds several shards is cut along the dimension in which it
    is widest, at the weighted median (with an odd number of shards: in
    proportion), until every leaf is one shard.  Equal texts are one point
    and stay together.  A text with many copies, which no cut could halve, is
    placed whole in the emptiest shard first, and the tree fills what each
    shard has left; only if its copies outweigh a shard are they dealt out.
    Null texts count as empty ones, repeated rows as often as they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dims = metadata(text)
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("digest"), *(v.alias(k) for k, v in dims.items()),
    )
    rows = stored(rows, "points")
    ends = rows.agg(F.sum("size").alias("all"), *(f(k).alias(f"{f.__name__}_{k}") for k in dims for f in (F.min, F.max))).first()
    room = dict.fromkeys(range(shards), (ends["all"] or 0) / shards)

    # copies that weigh too much for a cut: at most shards / HEAVY texts
    heavy = rows.groupBy("digest").agg(F.sum("size").alias("weight")).where(F.col("weight") > HEAVY * room[0]).collect()
    placed, giant = [], []
    for r in sorted(heavy, key=lambda r: (-r["weight"], r["digest"])):
        shard = max(room, key=room.get)
        if r["weight"] <= room[shard]:
            room[shard] -= r["weight"]
            placed.append((r["digest"], shard))
        else:
            giant.append((r["digest"], None))
    known = docs.sparkSession.createDataFrame(placed + giant, "digest long, placed int").withColumn("heavy", F.lit(True))
    rows = rows.join(F.broadcast(known), "digest", "left")
    spread = F.when(F.col("heavy") & F.col("placed").isNull(), F.xxhash64("digest", "doc_id")).otherwise(F.col("digest"))
    tie = spread.bitwiseAND(F.lit((1 << DIGEST_BITS) - 1))
    top = (1 << VALUE_BITS) - 1

    def coordinate(k: str) -> Column:
        low, high = ends[f"min_{k}"] or 0.0, ends[f"max_{k}"] or 0.0
        value = F.round((F.col(k) - low) / ((high - low) or 1.0) * top).cast("long")
        return F.shiftleft(value, DIGEST_BITS).bitwiseOR(tie)

    points = rows.select("doc_id", "size", "text_crc32", "placed", *(coordinate(k).alias(k) for k in dims))
    points = stored(points, "points")
    tree: dict[int, tuple[int, int]] = {0: (0, shards)}  # node, by its first shard: the shards it holds
    node = F.lit(0)
    while any(b - a > 1 for a, b in tree.values()):
        light = points.where("placed IS NULL").withColumn("node", node)
        wide = {r["node"]: r for r in light.groupBy("node").agg(*((F.max(k) - F.min(k)).alias(k) for k in dims)).collect()}
        cuts = {a: (a + b) // 2 for a, b in tree.values() if b - a > 1 and a in wide}
        along = {a: max(dims, key=lambda k: wide[a][k]) for a in cuts}
        at = light.select("node", "size", by_node("node", {a: F.col(k) for a, k in along.items()}).alias("at"))
        inside = {r["node"]: r["size"] for r in at.groupBy("node").agg(F.sum("size").alias("size")).collect()}
        part = {a: sum(room[i] for i in range(a, m)) / (sum(room[i] for i in range(*tree[a])) or 1) for a, m in cuts.items()}
        found = split_at(at, {a: inside[a] * part[a] for a in cuts}, slack=1e-4 * (ends["all"] or 0) / shards)
        old = node
        for a, m in cuts.items():
            node = F.when((old == a) & (F.col(along[a]) >= found[a]), m).otherwise(node)
        halves = [(a, b, (a + b) // 2) for a, b in tree.values()]
        tree = {a: (a, b) for x, y, m in halves for a, b in ([(x, m), (m, y)] if y - x > 1 else [(x, y)])}
    return points.select("doc_id", "size", "text_crc32", F.coalesce(F.col("placed"), node).cast("int").alias("shard"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with every document's place in its shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = stored(shard_documents(docs), "shards")
    pieces = max(64, rows.count() // ROWS_AT_ONCE)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces))).withColumn("one", F.lit(1))
    rows = running_total(rows, "shard", "piece", ["doc_id", "text_crc32"], "one")
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("before").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )

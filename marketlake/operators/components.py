"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has two columns of one orderable type, in any direction and
    with repeats; edges with a null end and loops are ignored.  The component
    is its smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.  The
    number of passes grows with the logarithm of the longest chain, not with
    its length, and no step gathers a node's neighbours in one place.  Every
    pass is written to the shared work folder, so a lost executor repeats one
    pass at most.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    links, before = stored(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct()
            )
        before = state
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("first"))
        least = least.select("node", F.least("node", "first").alias("first"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("first").alias("lo"))
        large = stored(large.distinct(), "components")
        least = large.groupBy("hi").agg(F.min("lo").alias("first"))
        small = large.join(least, "hi").where("lo > first").select("lo", "first")
        links = stored(small.union(least.select("hi", "first")).toDF("hi", "lo").distinct(), "components")

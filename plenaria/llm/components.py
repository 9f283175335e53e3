"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``u`` and ``v``, longs) with the smallest node it reaches.

    Alternates two steps that point every node at the smallest node near it
    (large star and small star).  The number of rounds grows with the logarithm
    of the longest path, each round is written to the shared work folder, and
    no node's neighbours are ever gathered in one row.  Loops, repeated edges
    and edges with a null end are ignored; an empty table gives an empty one.
    """
    usable = F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    links = saved(
        edges.where(usable).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), "least")
        links = saved(small.where("u != least").select("u", F.col("least").alias("v")).distinct(), "links")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if found == before:
            break
        before = found
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)

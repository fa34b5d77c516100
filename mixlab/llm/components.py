"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.tables import stored


def hang_on_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest node among u and all its partners."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` (u, v).

    In turn every node hands its larger partners, then its smaller ones, to the
    smallest of them, until all links are stars around the roots. Rounds grow with
    the logarithm of the number of nodes, and a node's partners are only ever
    aggregated or joined, not gathered.
    """
    links = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = hang_on_least(links.union(links.select("v", "u")))
        larger = both.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = hang_on_least(larger)
        moved = smaller.select("u", "least").union(smaller.filter("v <> least").select("v", "least"))
        links = stored(moved.toDF("u", "v").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import stored


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """(node, component): for every node of ``links`` (columns ``a`` and ``b``)
    the smallest node it is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  Each
    step keeps what is connected and shortens the paths, so the number of rounds
    grows with the logarithm of the longest path.  Only minima are gathered for
    a node, never its neighbours, so a node with very many links is no burden."""
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), job)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = (joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
                   .union(least.select("a", "least")).distinct())
        following = stored(smaller, job)
        if following.count() == links.count() and following.exceptAll(links).isEmpty():
            break
        links = following
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

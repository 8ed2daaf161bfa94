"""Connected components of a graph given as links, and joins on a key that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.storage import stored


def join_hot(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on the bigint column ``key`` where one key may hold a large share of ``left``.

    Adaptive execution splits a large key only if both sides are shuffled for the
    join itself. A side that was just grouped by the key is not, so the join uses
    the key's complement, which is spread anew.
    """
    flipped = "__flipped"
    right = right.withColumn(flipped, F.bitwise_not(key)).drop(key)
    return left.withColumn(flipped, F.bitwise_not(key)).join(right, flipped, how).drop(flipped)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has bigint columns ``a`` and ``b`` in any order, repeats and self-links
    allowed; rows with a null are ignored. Each round ties every node's larger
    neighbours to its smallest one, then every node and its smaller neighbours to
    the smallest of them. The links end as stars around the smallest nodes, after
    a number of rounds that grows with the logarithm of the longest path. Links
    stay in shared files; nothing but their count and checksum reaches the driver.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, mark = _round(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = join_hot(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = join_hot(large, least, "a", "inner").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = large.groupBy("a").agg(F.min("b").alias("b"))
        links, after = _round(pairs.unionByName(small).distinct())
        if after == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = after


def _round(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, stored, with their count and checksum."""
    links = stored(links, "links")
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(row)

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.sinks import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for rows of links ``a``, ``b``.

    The smallest node of a component has no row of its own.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows.  Distances shrink by a constant factor, and no
    task ever gathers the neighbours of a node: minima are combined before the
    shuffle and joined back.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def checksum(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = staged(ordered(links), "links")
    known = checksum(links)
    while known[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = ordered(hang(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = hang(large)
        links = staged(ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b")))), "links")
        now = checksum(links)
        if now == known:
            break
        known = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))

"""Connected components of a large set of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a, b: BIGINT) can reach: rows (node, component).

    Every round points each node's neighbours at its smallest neighbour,
    first the larger ones, then the smaller ones and the node itself, so
    paths shrink to stars in a logarithmic number of rounds.  Each round is
    written to the shared folder.  Nodes without links have no row.
    """
    stars = written(_ordered(links).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # stars has a > b, so its neighbours below a are the b, those above b the a
        larger = stars.select(F.col("b").alias("node"), F.col("a").alias("other"))
        large = larger.join(lowest.withColumnRenamed("a", "node"), "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = _ordered(large).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = written(_ordered(small).distinct(), "links")
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

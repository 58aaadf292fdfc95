"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node`` and ``component`` for every node that has a link to
    another; links to itself and repeated links change nothing.

    Links are turned into stars around ever smaller nodes until nothing moves.
    Each step takes a minimum per node and joins it back, so a node with very
    many links is pre-aggregated and its rows can be split between tasks.  The
    steps' results are kept in the checkpoint folder.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    while True:
        # A node's larger neighbours move to its smallest one.
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("a", "_m").alias("_m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
        large = large.union(least.where("_a != _m").select("_a", "_m")).distinct()
        # A node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("_m")).withColumnRenamed("a", "_a")
        small = large.join(lowest, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_m").alias("b")).where("a != b")
        stars = small.union(lowest.select("_a", "_m")).distinct().checkpoint()
        # Done once every node has one link, up or down: then all links are rays of separate stars.
        ends = stars.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
        mixed = ends.groupBy("e.n").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down")).where("up > 1 or up + down > 1 and up > 0")
        if mixed.isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )

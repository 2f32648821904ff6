"""Connected components of a large graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.workspace import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the links (a, b).

    In each round every node hands its larger neighbours, and then its smaller
    ones, to the smallest node it knows, until all components are stars.  The
    number of rounds grows with the logarithm of the graph's size.  Each round
    is written to the shared folder, so a lost executor costs one round.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # a is always the larger node.
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ends.where("a != b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        handed = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

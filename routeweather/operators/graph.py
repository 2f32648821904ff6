"""The route network of the flights as a graph of airports.

Both algorithms iterate over small vertex tables (one row per airport)
while the edge weights are aggregated once from the flights, map-side.
Each round's result is checkpointed to the shared checkpoint folder, which
keeps the plan short and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.workspace import ensure_checkpoint_dir


def route_edges(clean: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight = number of flight rows)."""
    return clean.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def route_vertices(clean: DataFrame) -> DataFrame:
    """Distinct origin and destination codes: faa."""
    return clean.select(F.explode(F.array("origin", "dest")).alias("faa")).distinct()


def connected_components(clean: DataFrame) -> DataFrame:
    """faa, component (smallest code of its component), size.

    Minimum-label propagation over undirected edges: each round every
    vertex takes the smallest label among itself and its neighbours, until
    no label changes.  That takes as many rounds as the network's diameter.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    directed = route_edges(clean).select("src", "dst")
    edges = directed.union(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = edges.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = route_vertices(clean).select("faa", F.col("faa").alias("component")).checkpoint()
    unchanged = False
    while not unchanged:
        offered = edges.join(labels, edges["src"] == labels["faa"]).select(
            F.col("dst").alias("faa"), F.col("component")
        )
        updated = (
            labels.unionByName(offered).groupBy("faa").agg(F.min("component").alias("component"))
        ).checkpoint()
        unchanged = (
            updated.join(labels.withColumnRenamed("component", "_old"), "faa")
            .where(F.col("component") != F.col("_old"))
            .isEmpty()
        )
        labels = updated
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("faa", "component", "size")


def hub_rank(
    clean: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """faa, rank, out_flights, in_flights: weighted PageRank of the airports.

    rank(v) = (1-d)/N + d * (sum over u with out-weight W(u) > 0 of
    rank(u) * w(u,v) / W(u) + sum over u with W(u) = 0 of rank(u) / N).
    The mass of airports without departures is spread evenly; it enters each
    round as a scalar subquery, so no row is paired with all vertices.  Runs
    until the L1 change of a round is below `tol`, and fails if `max_rounds`
    are not enough for that.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    edges = route_edges(clean).checkpoint()
    vertices = route_vertices(edges.toDF("origin", "dest", "flights"))
    out_w = edges.groupBy(F.col("src").alias("faa")).agg(F.sum("weight").alias("out_flights"))
    in_w = edges.groupBy(F.col("dst").alias("faa")).agg(F.sum("weight").alias("in_flights"))
    degrees = (
        vertices.join(out_w, "faa", "left")
        .join(in_w, "faa", "left")
        .select(
            "faa",
            F.coalesce(F.col("out_flights"), F.lit(0)).cast("long").alias("out_flights"),
            F.coalesce(F.col("in_flights"), F.lit(0)).cast("long").alias("in_flights"),
        )
        .checkpoint()
    )
    n = degrees.count()
    if n == 0:
        return degrees.select("faa", F.lit(None).cast("double").alias("rank"), "out_flights", "in_flights")
    transitions = (
        edges.join(out_w.withColumnRenamed("faa", "src"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out_flights")).alias("p"))
        .checkpoint()
    )
    dangling = degrees.where(F.col("out_flights") == 0).select("faa")
    ranks = degrees.select("faa", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    for round_no in range(1, max_rounds + 1):
        contrib = (
            transitions.join(ranks.withColumnRenamed("faa", "src"), "src")
            .groupBy(F.col("dst").alias("faa"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        lost = ranks.join(dangling, "faa", "left_semi").agg(F.sum("rank")).scalar()
        new = degrees.select("faa").join(contrib, "faa", "left").select(
            "faa",
            (
                F.lit(base)
                + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.coalesce(lost, F.lit(0.0)) / n)
            ).alias("rank"),
        ).checkpoint()
        done = False
        if round_no % check_every == 0:
            delta = (
                new.join(ranks.withColumnRenamed("rank", "_old"), "faa")
                .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))))
                .first()[0]
            )
            done = delta is not None and delta < tol
        ranks = new
        if done:
            break
    else:
        raise RuntimeError(f"the ranks still changed by more than {tol} after {max_rounds} rounds")
    return ranks.join(degrees, "faa").select("faa", "rank", "out_flights", "in_flights")

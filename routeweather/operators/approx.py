"""Approximate aggregates: mergeable sketches combined map-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.functions.dates import parse_date
from routeweather.operators.cleaning import filter_date_range


def approx_airport_distinct_flights(clean: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct (carrier, flight number) per origin and month.

    HyperLogLog sketches of 2**`log_buckets` buckets, which list the values
    themselves, and so count them exactly, as long as they are few.  Rows
    without a flight number are left out.
    """
    flights = clean.where(F.col("op_carrier_fl_num").isNotNull())
    number = F.col("op_carrier_fl_num").cast("string")
    flight = F.concat(F.coalesce("op_carrier", F.lit("")), F.lit(" "), number)
    return flights.groupBy(
        "origin", F.year("fl_date").alias("year"), F.month("fl_date").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(flight, F.lit(log_buckets)))
        .cast("double")
        .alias("est_flights")
    )


def approx_route_delay_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: n non-NULL arrival delays and approximate p50 and p90.

    Each value is one of the route's delays whose rank is within n/accuracy
    of the exact rank.
    """
    delays = clean.where(F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9], accuracy)
    agg = delays.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("origin", "dest", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def route_day_delay_summaries(clean: DataFrame, accuracy: int = 4096) -> DataFrame:
    """fl_date, origin, dest, delays: one quantile sketch of the arrival delays of each route and day.

    Sketches can be merged, so stored ones answer any period without the flights.
    One holds up to `accuracy` values as they are; beyond that a rank is off by about
    3 / `accuracy` of all values at most.
    """
    delays = clean.where(F.col("arr_delay").isNotNull())
    return delays.groupBy("fl_date", "origin", "dest").agg(
        F.kll_sketch_agg_double("arr_delay", accuracy).alias("delays")
    )


def period_delay_quantiles(summaries: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """sdate, edate, origin, dest, n, p50 and p90 of the days `start` to `end`, from stored summaries alone."""
    days = filter_date_range(summaries, "fl_date", start, end)
    routes = days.groupBy("origin", "dest").agg(F.kll_merge_agg_double("delays").alias("_delays"))
    return routes.select(
        parse_date(start).alias("sdate"),
        parse_date(end).alias("edate"),
        "origin",
        "dest",
        F.kll_sketch_get_n_double("_delays").alias("n"),
        F.kll_sketch_get_quantile_double("_delays", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_delays", F.lit(0.9)).alias("p90"),
    )


def approx_heavy_routes(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least `min_share` of all flights, with their share.

    Route counts are combined map-side; the total is the sum of the route
    counts, so the flights are scanned once.
    """
    routes = clean.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("_n")).persist()
    total = routes.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return routes.where(F.lit(False)).select("origin", "dest", F.lit(None).cast("double").alias("est_share"))
    share = F.col("_n") / F.lit(float(total))
    return routes.where(share >= min_share).select("origin", "dest", share.alias("est_share"))

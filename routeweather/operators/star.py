"""The star schema: route-day fact and flights, dates and airports dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.functions.dates import date_parts, weekday_index
from routeweather.functions.numbers import safe_ratio
from routeweather.operators.cleaning import deal_rows
from routeweather.operators.weather import restrict_stations

ROUTE_DAY = ["fl_date", "origin", "dest"]
# The columns that the route-day measures and the flights dimension are made from.
MEASURED = [
    "op_carrier_fl_num", "arr_delay", "weather_delay", "crs_elapsed_time", "actual_elapsed_time",
    "cancelled", "diverted", "cancellation_code",
]
SCHEDULED = ["op_carrier", "op_carrier_fl_num", "crs_dep_time", "crs_arr_time"]
FLIGHT_GROUP = ["carrier", "fl_num", "origin", "dest", "crs_dep_time", "crs_arr_time", "weekday"]


def route_day_metrics(
    clean: DataFrame,
    *,
    late_minutes: float = 30,
    overrun_ratio: float = 1.15,
    weather_code: str = "B",
    extra_keys: tuple[str, ...] = (),
    listed: Sequence[str] = (),
) -> DataFrame:
    """Delay, duration and cancellation measures per (fl_date, origin, dest).

    sums of arrival and weather delay, of scheduled and actual elapsed time,
    of the cancelled and diverted flags; the count of flight numbers; the
    ratio of actual to scheduled time (a ratio of sums, NULL on a zero or
    NULL divisor); and counts of flights more than `late_minutes` late,
    of flights whose own actual/scheduled quotient exceeds `overrun_ratio`,
    and of cancellations coded exactly `weather_code`.  A sum over only
    NULLs is NULL.  One aggregation with a map-side partial step.
    `extra_keys` adds grouping columns (for example a streaming event time)
    that are not part of the output.  With `listed`, the array column
    `flights` holds these columns of each flight.
    """
    flights = [F.collect_list(F.struct(*listed)).alias("flights")] if listed else []
    quotient = safe_ratio(F.col("actual_elapsed_time"), F.col("crs_elapsed_time"))
    agg = clean.groupBy(*extra_keys, *ROUTE_DAY).agg(
        F.sum("arr_delay").alias("sum_delays_arrival"),
        F.sum("weather_delay").alias("sum_delays_weather"),
        F.count("op_carrier_fl_num").alias("qty_flights"),
        F.sum("crs_elapsed_time").alias("scheduled_el_time"),
        F.sum("actual_elapsed_time").alias("actual_el_time"),
        F.sum("cancelled").alias("sum_cancelled"),
        F.sum("diverted").alias("sum_diverted"),
        F.count_if(F.col("arr_delay") > F.lit(late_minutes)).alias("delays_above_30"),
        F.count_if(quotient > F.lit(overrun_ratio)).alias("delays_above_15perc"),
        F.count_if(F.col("cancellation_code") == F.lit(weather_code)).alias("count_weather_canc"),
        *flights,
    )
    ratio = safe_ratio(F.col("actual_el_time"), F.col("scheduled_el_time"))
    return agg.select(
        *ROUTE_DAY,
        *[ratio.alias(m) if m == "actual_vs_sch_time" else F.col(m) for m in schemas.ROUTE_DAY_MEASURES],
        *(["flights"] if listed else []),
    )


def listed_route_days(clean: DataFrame) -> DataFrame:
    """Route-day measures with the schedules of the day's flights in `flights`.

    Clean flights come dealt by route and day, so they are summed up where they are.
    Flights that are stored first and summed up later need another shuffle, whose
    tasks grow with them.
    """
    return route_day_metrics(clean, listed=SCHEDULED)


def airport_codes(clean: DataFrame, columns: tuple[str, str] = ("origin", "dest")) -> DataFrame:
    """Distinct codes used as origin or destination, in one scan: faa."""
    codes = F.explode(F.array(*[F.col(c) for c in columns])).alias("faa")
    return clean.select(codes).where(F.col("faa").isNotNull()).distinct()


def flights_dimension(clean: DataFrame) -> DataFrame:
    """First and last flight date per carrier, number, route, scheduled
    times and weekday (Monday 0).  NULL values form their own groups.

    A flight's days are spread over all input splits, so they are brought together
    before they are grouped.
    """
    days = clean.select(
        F.col("op_carrier").alias("carrier"),
        F.col("op_carrier_fl_num").alias("fl_num"),
        "origin",
        "dest",
        "crs_dep_time",
        "crs_arr_time",
        weekday_index(F.col("fl_date")).alias("weekday"),
        "fl_date",
    )
    return (
        deal_rows(days, FLIGHT_GROUP)
        .groupBy(*FLIGHT_GROUP)
        .agg(
            F.min("fl_date").alias("first_flight_in_ds"),
            F.max("fl_date").alias("last_flight_in_ds"),
        )
    )


def dates_dimension(clean: DataFrame) -> DataFrame:
    """Each day with at least one flight, with its calendar parts."""
    days = clean.select("fl_date").distinct()
    parts = date_parts(F.col("fl_date"))
    return days.select(
        "fl_date",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["week_of_year"].alias("week_of_year"),
        weekday_index(F.col("fl_date")).alias("day_of_week"),
    )


def airports_dimension(observations: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Distinct station descriptions, optionally limited to `codes`.

    A code shared by several stations gives several rows, so faa is not a
    key: joining on it can multiply rows.
    """
    if codes is not None:
        observations = restrict_stations(observations, codes)
    return observations.select(*[f.name for f in schemas.AIRPORTS_TABLE.fields]).distinct()


def route_weather_fact(
    route_days: DataFrame,
    precip: DataFrame,
    *,
    arrival_key: str = "dest",
    how: str = "inner",
) -> DataFrame:
    """Route-day measures with precipitation at both ends.

    pcpn_dep is the airport-day precipitation at (fl_date, origin), pcpn_arr
    at (fl_date, `arrival_key`).  `arrival_key='origin'` looks the arrival
    value up at the departure airport, so pcpn_arr equals pcpn_dep.  With the
    default inner joins, route-days without a match at either end drop;
    `how='left'` keeps them with NULL precipitation.

    `precip` has one row per (faa, date), so the joins never multiply rows.
    It grows with airports and days only, so each task looks its share up in a
    hash table; sorting would hold the task's route-days in memory.
    """
    if arrival_key not in ("dest", "origin"):
        raise ValueError("arrival_key must be 'dest' or 'origin'")
    precip = precip.hint("shuffle_hash")
    dep = precip.select(
        F.col("date").alias("fl_date"),
        F.col("faa").alias("origin"),
        F.col("cumulative_pcpn").alias("pcpn_dep"),
    )
    arr = precip.select(
        F.col("date").alias("fl_date"),
        F.col("faa").alias(arrival_key),
        F.col("cumulative_pcpn").alias("pcpn_arr"),
    )
    fact = route_days.join(dep, ["fl_date", "origin"], how).join(arr, ["fl_date", arrival_key], how)
    return fact.select(*[f.name for f in schemas.FACT_TABLE.fields])

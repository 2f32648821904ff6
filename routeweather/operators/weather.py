"""Daily station observations from raw precipitation responses.

A response lists stations; each carries metadata and an undated series of
daily measurements that starts on the request's first day.  The operators
here unnest that document with generators and projections only: dates come
from array positions, so no window or sort is needed until observations
from overlapping responses are reconciled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.functions.codes import (
    exact_code_count,
    extract_faa,
    extract_faa_loose,
    join_identifiers,
    station_codes,
)
from routeweather.functions.dates import observation_calendar, parse_date
from routeweather.functions.numbers import (
    MEASURE_DECIMAL,
    array_element,
    parse_measure,
)
from routeweather.operators.nested import date_series, explode_series, flatten_structs
from routeweather.operators.nearest import nearest_of_day
from routeweather.sources.responses import STATUS_OK, parse_bodies
from routeweather.workspace import ensure_checkpoint_dir


def station_entries(responses: DataFrame) -> DataFrame:
    """One row per station entry of each usable body.

    Columns: response_id, sdate, fetched_at, station_pos (index in the data
    array, from 0), meta (struct) and series (array of day arrays).

    Which bodies are usable is decided by `parse_bodies` alone.  Each element is
    read by itself: one that is not an object gives a row of NULLs and leaves
    its neighbours alone.
    """
    usable = parse_bodies(responses).select("response_id", "sdate", "fetched_at", "stations")
    # An outer explode, since for the other kind Spark parses each body once more to filter it.
    entries = explode_series(usable, "stations", position="station_pos", alias="station").where(
        F.col("station_pos").isNotNull()
    )
    entry = schemas.STATION_ENTRY.simpleString()
    return entries.select(
        "response_id",
        "sdate",
        "fetched_at",
        "station_pos",
        F.try_variant_get("station", "$", entry).alias("station"),
    ).select(
        "response_id",
        "sdate",
        "fetched_at",
        "station_pos",
        F.col("station.meta").alias("meta"),
        F.col("station.data").alias("series"),
    )


def response_stations(responses: DataFrame) -> DataFrame:
    """Flat metadata rows, one per station entry of each usable body.

    The metadata struct is flattened generically, so its fields become
    columns whatever order the keys came in.
    """
    entries = station_entries(responses).select(
        "response_id",
        F.col("station_pos").alias("position"),
        F.struct("meta").alias("m"),
        join_identifiers(F.col("meta.sids")).alias("sids_text"),
        F.coalesce(F.array_size("series"), F.lit(0)).alias("n_days"),
    )
    flat = flatten_structs(entries)
    return flat.select(
        "response_id", "position", "uid", "name", "state", "elev", "ll", "sids", "sids_text", "n_days",
    )


def flatten_bodies(responses: DataFrame) -> DataFrame:
    """One row per usable body, with every leaf of its nested schema as a column.

    Each column is an array with one value per element of the body's data
    array, in its order.  An absent value, and every value of an element that
    is not an object, is NULL at its position.
    """
    entry = schemas.STATION_ENTRY.simpleString()
    usable = parse_bodies(responses).where(F.col("status") == STATUS_OK).select(
        "response_id",
        F.transform("stations", lambda station: F.try_variant_get(station, "$", entry)).alias("station"),
    )
    return flatten_structs(usable).select(
        "response_id", "name", "state", "uid", "elev", "ll", "sids", "data"
    )


def station_series_days(responses: DataFrame) -> DataFrame:
    """Each series element as a dated row: sdate + its index.

    A station with an empty or absent series gives one row with NULL index,
    date = sdate and NULL value.  Nothing is filtered or de-duplicated.
    """
    entries = station_entries(responses).select(
        "response_id", "station_pos", F.col("meta.uid").alias("uid"), "sdate", "series"
    )
    days = date_series(entries, "series", "sdate", position="i", alias="element")
    return days.select(
        "response_id",
        "station_pos",
        "uid",
        "i",
        "date",
        array_element(F.col("element"), 0).alias("value"),
    )


def _observation_rows(responses: DataFrame, exact: bool) -> DataFrame:
    entries = station_entries(responses)
    sids = F.col("meta.sids")
    faa = extract_faa(sids) if exact else F.nullif(extract_faa_loose(sids), F.lit(""))
    stations = entries.select(
        "response_id",
        "sdate",
        "fetched_at",
        "station_pos",
        F.col("meta.uid").alias("uid"),
        F.col("meta.name").alias("name"),
        faa.alias("faa"),
        F.col("meta.state").alias("state"),
        array_element(F.col("meta.ll"), 0).alias("long"),
        array_element(F.col("meta.ll"), 1).alias("lat"),
        F.col("meta.elev").alias("elev"),
        "series",
    ).where(F.col("faa").isNotNull())
    days = date_series(stations, "series", "sdate", position="i", alias="element")
    raw = array_element(F.col("element"), 0)
    cal = observation_calendar(F.col("date"))
    return days.withColumn("pcpn_raw", raw).select(
        "uid",
        "name",
        "faa",
        "state",
        "long",
        "lat",
        "elev",
        "date",
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["day"].alias("day"),
        cal["day_of_year"].alias("day_of_year"),
        "pcpn_raw",
        parse_measure(F.col("pcpn_raw")).alias("pcpn"),
        "response_id",
        "fetched_at",
        "station_pos",
    )


def latest_per_station_day(rows: DataFrame) -> DataFrame:
    """One row per (uid, date): the one from the latest fetch.

    Ties on fetched_at go to the larger response_id.  Spark applies the
    rank-1 filter per partition before the shuffle, so re-fetched days
    collapse map-side.
    """
    order = Window.partitionBy("uid", "date").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("station_pos")
    )
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def station_observations(responses: DataFrame, *, exact: bool = True) -> DataFrame:
    """Daily precipitation per station carrying an airport code.

    Only usable bodies count.  A station's airport code is the id of its
    first identifier of type exactly 3 (`exact=False` uses the loose rule,
    which also accepts type 32); stations without one drop.  Element i of a
    series is dated sdate + i; an empty series gives one row dated sdate with
    NULL values.  pcpn is the measurement when it is a plain decimal, else
    NULL.  When several responses cover a station-day, the latest fetch
    wins.
    """
    rows = latest_per_station_day(_observation_rows(responses, exact))
    return rows.select(*schemas.OBSERVATION_COLUMNS)


def airport_day_precip(observations: DataFrame) -> DataFrame:
    """Daily precipitation per airport code: faa, date, cumulative_pcpn.

    Stations sharing a code are added, not averaged; the total is NULL when
    every value is NULL.  Values are added as exact decimals, so the result
    does not depend on the order of addition.
    """
    value = F.col("pcpn").try_cast(MEASURE_DECIMAL)
    return observations.groupBy("faa", "date").agg(
        F.sum(value).cast("double").alias("cumulative_pcpn")
    )


def station_calendar(observations: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every station's days from `start` to `end`: uid, date, faa, long, lat, pcpn, missing.

    A day is missing without an observation or with the measurement absent or 'M'.
    Code and place are those of a station's latest observation.
    """
    stations = observations.groupBy("uid").agg(
        F.max_by(F.struct("faa", "long", "lat"), "date").alias("place")
    )
    days = stations.select(
        "uid", "place.*", F.explode(F.sequence(parse_date(start), parse_date(end))).alias("date")
    )
    measured = observations.select("uid", "date", "pcpn", "pcpn_raw")
    missing = F.col("pcpn_raw").isNull() | (F.col("pcpn_raw") == "M")
    return days.join(measured, ["uid", "date"], "left").withColumn("missing", missing).drop("pcpn_raw")


def fill_missing_precip(
    observations: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Every station's days from `start` to `end`, missing ones filled from the nearest station.

    A missing day takes the value of the nearest station that measured on that day
    (ties: smaller uid); `donor` and `distance_km` say which.  Filled values are not
    passed on.  Stations without coordinates neither give nor take.
    """
    ensure_checkpoint_dir(observations.sparkSession)
    days = station_calendar(observations, start, end).checkpoint()
    measured = days.where(F.col("pcpn").isNotNull())
    nearest = nearest_of_day(days.where("missing"), measured)
    given = measured.select("date", F.col("uid").alias("donor"), F.col("pcpn").alias("given"))
    return (
        days.join(nearest, ["uid", "date"], "left")
        .join(given, ["donor", "date"], "left")
        .select("uid", "date", "faa", F.coalesce("given", "pcpn").alias("pcpn"), "donor", "distance_km")
    )


def missing_days_by_code(observations: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """faa, date: the days from `start` to `end` that a station with that code is missing, each once."""
    return station_calendar(observations, start, end).where("missing").select("faa", "date").distinct()


def restrict_stations(observations: DataFrame, codes: DataFrame, code_col: str = "faa") -> DataFrame:
    """Observations whose airport code occurs in `codes`, compared exactly."""
    keys = codes.select(F.col(code_col).alias("_code")).distinct()
    return observations.join(keys, observations["faa"] == keys["_code"], "left_semi")


def station_faa_codes(stations: DataFrame) -> DataFrame:
    """Per station: uid, faa (exact type-3 rule, NULL when none), n_codes."""
    return stations.select(
        "uid",
        extract_faa(F.col("sids")).alias("faa"),
        exact_code_count(F.col("sids")).alias("n_codes"),
    )


def station_faa_codes_loose(stations: DataFrame) -> DataFrame:
    """The loose and exact airport-code rules side by side, per station."""
    loose = extract_faa_loose(F.col("sids"))
    exact = extract_faa(F.col("sids"))
    return stations.select(
        "uid",
        loose.alias("faa_loose"),
        exact.alias("faa_exact"),
        (loose != F.coalesce(exact, F.lit(""))).alias("differs"),
    )


def response_coverage(responses: DataFrame) -> DataFrame:
    """Per request (request_sids, sdate, edate): fetch counts and gaps.

    fetches counts its rows and ok_fetches the usable ones; last_ok is the
    usable response fetched last (ties to the larger response_id), and
    codes_missing lists, ascending and comma-joined, the requested codes
    for which no station of that body has an identifier '<code> 3'.
    Both are NULL when no fetch was usable.
    """
    parsed = parse_bodies(responses)
    ok = F.col("status") == STATUS_OK
    none = F.array().cast("array<string>")
    present = F.flatten(
        F.transform(
            "stations",
            lambda station: F.coalesce(station_codes(F.try_variant_get(station, "$.meta.sids", "array<string>")), none),
        )
    )
    requested = F.split(F.col("request_sids"), ",")
    missing = F.array_join(
        F.array_sort(F.array_except(requested, F.coalesce(present, none))),
        ",",
    )
    per = parsed.select(
        "request_sids", "sdate", "edate", "response_id", "fetched_at",
        ok.alias("ok"), F.when(ok, missing).alias("missing"),
    )
    best = F.max_by(
        F.struct("response_id", "missing"),
        F.when(F.col("ok"), F.struct("fetched_at", "response_id")),
    )
    agg = per.groupBy("request_sids", "sdate", "edate").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("ok").alias("ok_fetches"),
        best.alias("best"),
    )
    return agg.select(
        "request_sids", "sdate", "edate", "fetches", "ok_fetches",
        F.col("best.response_id").alias("last_ok"),
        F.col("best.missing").alias("codes_missing"),
    )


def station_missing_days(observations: DataFrame, start, end) -> DataFrame:
    """Completeness of each station's daily record within [start, end].

    Observations hold one row per (uid, date), so counting rows counts
    days.  faa is the station's code on its latest date.
    """
    in_period = F.col("date").between(parse_date(start), parse_date(end))
    period_days = F.datediff(parse_date(end), parse_date(start)) + 1
    agg = observations.groupBy("uid").agg(
        F.max_by("faa", "date").alias("faa"),
        F.count_if(in_period).cast("int").alias("days_present"),
        F.count_if(in_period & F.col("pcpn").isNotNull()).cast("int").alias("days_valued"),
    )
    return agg.select(
        "uid",
        "faa",
        "days_present",
        "days_valued",
        (F.col("days_present") - F.col("days_valued")).alias("days_unvalued"),
        (period_days - F.col("days_present")).cast("int").alias("days_absent"),
    )


def airport_station_coverage(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Per airport code of the flights: flights, stations carrying it, status.

    status is 'none', 'one' or 'shared' for 0, 1 or more stations.  A flight
    counts once per code even when origin and destination are equal.
    """
    flights = clean.select(
        F.explode(F.array_distinct(F.array("origin", "dest"))).alias("faa")
    ).groupBy("faa").agg(F.count(F.lit(1)).alias("flights"))
    carriers = stations.select(
        F.explode(F.array_distinct(station_codes(F.col("sids")))).alias("faa")
    ).groupBy("faa").agg(F.count(F.lit(1)).alias("stations"))
    joined = flights.join(carriers, "faa", "left").withColumn(
        "stations", F.coalesce(F.col("stations"), F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("stations") == 0, "none").when(F.col("stations") == 1, "one").otherwise("shared")
    )
    return joined.select("faa", "flights", "stations", status.alias("status"))


def station_day_gaps(observations: DataFrame, start, end) -> DataFrame:
    """Runs of consecutive days in [start, end] without a usable measurement,
    per station: uid, faa, start_date, end_date, days.

    A day is a gap when the station has no row for it or its pcpn is NULL.
    Each station's calendar is generated from the period (one row per day,
    bounded by the period's length), joined to its observations, and
    consecutive gap days share date - row_number, as in any
    gaps-and-islands grouping; the window holds one station's days.
    """
    stations = observations.groupBy("uid").agg(F.max_by("faa", "date").alias("faa"))
    calendar = stations.select(
        "uid", "faa", F.explode(F.sequence(parse_date(start), parse_date(end))).alias("date")
    )
    valued = observations.where(F.col("pcpn").isNotNull()).select("uid", "date").distinct()
    gaps = calendar.join(valued, ["uid", "date"], "left_anti")
    order = Window.partitionBy("uid").orderBy("date")
    runs = gaps.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(order)))
    return runs.groupBy("uid", "faa", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_run")

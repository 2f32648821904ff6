"""The inputs of one study: landed tables, a date range and derived tables.

`Study` reads each landed table once under its declared schema and builds
the shared intermediate tables lazily, so a job that needs clean flights
and observations gets one plan per table and reuses it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.operators import cleaning, star, weather
from routeweather.sources import tables
from routeweather.workspace import fresh_dir

# Default study period, both days inclusive.
STUDY_START = "2016-07-01"
STUDY_END = "2017-06-30"


@dataclass
class Study:
    spark: SparkSession
    data_dir: str
    start: str | dt.date = STUDY_START
    end: str | dt.date = STUDY_END
    # Landed flights and fetched responses, where they are not tables of `data_dir`.
    landed_flights: DataFrame | None = None
    fetched_responses: DataFrame | None = None
    # Leave out observations dated outside the period.
    weather_in_period: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def flight_records(self) -> DataFrame:
        if self.landed_flights is not None:
            return self.landed_flights
        return tables.read_flight_records(self.spark, self.data_dir)

    @cached_property
    def weather_stations(self) -> DataFrame:
        return tables.read_weather_stations(self.spark, self.data_dir)

    @cached_property
    def weather_responses(self) -> DataFrame:
        if self.fetched_responses is not None:
            return self.fetched_responses
        return tables.read_weather_responses(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean flights.  They are not persisted: jobs read them once, or store them first."""
        return cleaning.clean_flights(self.flight_records, self.start, self.end)

    def flights(self, *columns: str) -> DataFrame:
        """Clean flights with date, origin, destination and `columns` only."""
        if "clean" in self.__dict__:
            return self.clean.select(*dict.fromkeys([*cleaning.FLIGHT_KEYS, *columns]))
        return cleaning.clean_flights(self.flight_records, self.start, self.end, columns=columns)

    @cached_property
    def in_range(self) -> DataFrame:
        """Flights in the period with date, origin and destination set, repeats
        not removed.

        Enough for results that do not depend on how often a row occurs
        (distinct values, minimum and maximum): such jobs read only the
        columns they use and skip the full-row de-duplication shuffle.
        """
        return cleaning.drop_null_keys(
            cleaning.filter_date_range(self.flight_records, "fl_date", self.start, self.end)
        )

    @cached_property
    def observations(self) -> DataFrame:
        rows = weather.station_observations(self.weather_responses)
        if self.weather_in_period:
            rows = cleaning.filter_date_range(rows, "date", self.start, self.end)
        return rows

    @cached_property
    def precip(self) -> DataFrame:
        return weather.airport_day_precip(self.observations)

    @cached_property
    def codes(self) -> DataFrame:
        return star.airport_codes(self.in_range)

    @cached_property
    def route_days(self) -> DataFrame:
        return star.route_day_metrics(self.flights(*star.MEASURED))

    def fact(self, arrival_key: str = "dest") -> DataFrame:
        key = ("fact", arrival_key)
        if key not in self._cache:
            self._cache[key] = star.route_weather_fact(
                self.route_days, self.precip, arrival_key=arrival_key
            )
        return self._cache[key]

    @cached_property
    def flights_table(self) -> DataFrame:
        return star.flights_dimension(self.in_range)

    @cached_property
    def dates_table(self) -> DataFrame:
        return star.dates_dimension(self.in_range)

    @cached_property
    def airports_table(self) -> DataFrame:
        return star.airports_dimension(self.observations, self.codes)

    def store_inputs(self) -> None:
        """Write clean flights and observations once, for all tables built from them."""
        days, observed = fresh_dir(self.spark, "route_days"), fresh_dir(self.spark, "observations")
        star.listed_route_days(self.flights(*star.MEASURED, *star.SCHEDULED)).write.parquet(days)
        self.observations.write.parquet(observed)
        self.use_route_days(self.spark.read.parquet(days))
        self.observations = self.spark.read.parquet(observed)

    def use_route_days(self, stored: DataFrame) -> None:
        """Build the tables from stored `listed_route_days` of the period."""
        self.route_days = stored.drop("flights")
        self.in_range = stored.select(*star.ROUTE_DAY, F.inline("flights"))
        self.codes = star.airport_codes(self.route_days)
        self.dates_table = star.dates_dimension(self.route_days)

    def star_tables(self) -> dict[str, DataFrame]:
        """The four tables in load order."""
        return {
            "flights": self.flights_table,
            "dates": self.dates_table,
            "airports": self.airports_table,
            "final_dataset": self.fact(),
        }

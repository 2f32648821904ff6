"""Jobs over the raw precipitation responses and the station list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routeweather.operators import weather
from routeweather.plans.study import Study
from routeweather.sources import requests as planner
from routeweather.sources import responses as bodies
from routeweather.sources.fetch import fetch_unanswered
from routeweather.workspace import fresh_dir

# Endpoint of the multi-station precipitation service used when planning.
DEFAULT_SERVICE_URL = "http://weather.invalid/MultiStnData"


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation per station and day; bad bodies are quarantined."""
    study = Study(spark, data_dir)
    write_quarantine(spark, study)
    return study.observations


def airport_day_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).precip


def fill_missing_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return weather.fill_missing_precip(study.observations, study.start, study.end)


def restrict_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return weather.restrict_stations(study.observations, study.codes)


def write_quarantine(spark: SparkSession, study: Study, path: str | None = None) -> str:
    """Write every unusable response with its status; returns the folder."""
    path = path or fresh_dir(spark, "quarantine_responses")
    parsed = bodies.parse_bodies(study.weather_responses)
    bodies.quarantine_responses(parsed).write.mode("overwrite").parquet(path)
    return path


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response classified as ok, error, invalid or missing.

    The unusable ones are written to a quarantine table first.
    """
    study = Study(spark, data_dir)
    write_quarantine(spark, study)
    return bodies.classify_responses(study.weather_responses)


def response_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.response_stations(Study(spark, data_dir).weather_responses)


def flatten_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.flatten_bodies(Study(spark, data_dir).weather_responses)


def station_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_series_days(Study(spark, data_dir).weather_responses)


def station_faa_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_faa_codes(Study(spark, data_dir).weather_stations)


def station_faa_codes_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_faa_codes_loose(Study(spark, data_dir).weather_stations)


def response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.response_coverage(Study(spark, data_dir).weather_responses)


def station_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return weather.station_missing_days(study.observations, study.start, study.end)


def airport_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return weather.airport_station_coverage(study.clean, study.weather_stations)


def station_requests(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_SERVICE_URL) -> DataFrame:
    """Requests for the airports of the clean flights over the study period."""
    study = Study(spark, data_dir)
    return planner.station_requests(study.codes, study.start, study.end, base_url)


def fetch_and_land(
    spark: SparkSession,
    data_dir: str,
    fetcher=None,
    *,
    base_url: str = DEFAULT_SERVICE_URL,
    landing: str | None = None,
    partitions: int = 8,
    calls_per_second: float | None = None,
    route: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Plan requests for the clean flights' airports, fetch them on the
    executors and land each body once; returns the landed responses.

    Requests that `landing` already answers are not sent again.  `partitions` caps
    the number of concurrent calls to the service and `calls_per_second` their rate.  `route` may
    rewrite the planned requests, for example to send them through a proxy.
    """
    requests = station_requests(spark, data_dir, base_url)
    if route:
        requests = route(requests)
    landing = landing or fresh_dir(spark, "landed_responses")
    return fetch_unanswered(requests, landing, fetcher, partitions=partitions, calls_per_second=calls_per_second)


def station_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without a usable measurement per station, for re-fetching."""
    study = Study(spark, data_dir)
    return weather.station_day_gaps(study.observations, study.start, study.end)


def weather_refetch_plan(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_SERVICE_URL) -> DataFrame:
    """Requests that fetch every missing day of every airport code again."""
    study = Study(spark, data_dir)
    missing = weather.missing_days_by_code(study.observations, study.start, study.end)
    return planner.refetch_requests(missing, base_url)


def response_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that weather bodies really hold, with types and counts."""
    return bodies.audit_fields(Study(spark, data_dir).weather_responses)

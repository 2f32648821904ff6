"""Jobs that build the star schema and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeweather.operators import star
from routeweather.plans.study import Study


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed flights in the study period, exact repeats removed, keys set."""
    return Study(spark, data_dir).clean


def route_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-day delay and cancellation measures before weather is joined."""
    return Study(spark, data_dir).route_days


def route_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact: route-day measures with precipitation at both airports."""
    return Study(spark, data_dir).fact("dest")


def route_weather_fact_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with arrival precipitation looked up at the departure airport."""
    return Study(spark, data_dir).fact("origin")


def flights_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).flights_table


def dates_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).dates_table


def airports_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).airports_table


def airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).codes


def route_weather_fact_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route-day of the clean flights, with precipitation where the
    airport-day has a weather row (NULL otherwise): the fact without the
    silent loss of route-days at airports that have no station."""
    study = Study(spark, data_dir)
    return star.route_weather_fact(study.route_days, study.precip, how="left")

"""Landed input tables, read as Parquet under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeweather import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of landed tables."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else (
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table under a declared schema (no inference pass).

    Filters and column selections applied later reach the scan, so only the
    needed columns and row groups are read.
    """
    return spark.read.schema(schema).parquet(path)


def read_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "flight_records"), schemas.FLIGHT_RECORDS)


def read_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "weather_stations"), schemas.WEATHER_STATIONS)


def read_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "weather_responses"), schemas.WEATHER_RESPONSES)

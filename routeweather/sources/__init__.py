"""Readers: landed tables, CSV folders, response bodies and service requests."""
from routeweather.sources.json import scan_json
from routeweather.sources.requests import station_requests, window_starts
from routeweather.sources.responses import (
    classify_responses,
    parse_bodies,
    quarantine_responses,
)
from routeweather.sources.tables import (
    read_flight_records,
    read_table,
    read_weather_responses,
    read_weather_stations,
)

__all__ = [
    "classify_responses",
    "parse_bodies",
    "quarantine_responses",
    "read_flight_records",
    "read_table",
    "read_weather_responses",
    "read_weather_stations",
    "scan_json",
    "station_requests",
    "window_starts",
]

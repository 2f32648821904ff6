"""Scalar column expressions, all built from Spark's JVM-side functions.

They are safe under ANSI mode: divisions, casts and array lookups give
NULL where a plain expression would throw.
"""

from routeweather.functions.codes import (
    exact_code_count,
    extract_faa,
    extract_faa_loose,
    join_identifiers,
    station_codes,
)
from routeweather.functions.dates import (
    date_offset,
    date_parts,
    month_close,
    observation_calendar,
    parse_date,
    weekday_index,
)
from routeweather.functions.numbers import (
    array_element,
    parse_measure,
    safe_ratio,
)

__all__ = [
    "array_element",
    "date_offset",
    "date_parts",
    "exact_code_count",
    "extract_faa",
    "extract_faa_loose",
    "join_identifiers",
    "month_close",
    "observation_calendar",
    "parse_date",
    "parse_measure",
    "safe_ratio",
    "station_codes",
    "weekday_index",
]

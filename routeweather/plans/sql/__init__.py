"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the landed tables
as views named flight_records, weather_stations and weather_responses.
Shared pieces are spliced in by placeholder: {clean} (clean flights),
{observations} (daily station observations), {fact} (the route-weather
fact), {arrival} (the column the arrival precipitation is matched on) and
{join} (the kind of precipitation join).
The test suite runs them in DuckDB and compares the results with the jobs.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose reference is another job's SQL with a different arrival key.
_VARIANTS = {
    "route_weather_fact_as_coded": ("route_weather_fact", "origin", "JOIN"),
    "route_weather_fact_all_routes": ("route_weather_fact", "dest", "LEFT JOIN"),
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The expanded reference SQL of job `name`."""
    base, arrival, join = _VARIANTS.get(name, (name, "dest", "JOIN"))
    text = _read(base)
    text = text.replace("{fact}", _read("route_weather_fact"))
    text = text.replace("{arrival}", arrival).replace("{join}", join)
    text = text.replace("{clean}", _read("_clean"))
    return text.replace("{observations}", _read("_observations"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    ]
    return sorted(names + list(_VARIANTS))

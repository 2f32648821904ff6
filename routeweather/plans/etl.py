"""The whole run: from landed CSV files and the weather service to loaded warehouse tables.

A run keeps a record of its finished steps beside their results.  Started again
with the same folder after a failure, it goes on where it stopped: files are not
read again, the service is not called again, and no table is loaded twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.functions.dates import parse_date
from routeweather.operators import cleaning, star
from routeweather.plans.storage import stage_tables
from routeweather.plans.study import STUDY_END, STUDY_START, Study
from routeweather.plans.weather import DEFAULT_SERVICE_URL, write_quarantine
from routeweather.sinks import warehouse
from routeweather.sources.csv import scan_csv
from routeweather.sources.fetch import Fetcher, fetch_unanswered
from routeweather.sources.requests import station_requests


class RunRecord:
    """The finished steps of a run and what each has left: a folder or a number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def result(self, step: str) -> str | None:
        """What a finished step has left; None if it never finished."""
        try:
            row = self.spark.read.schema("result string").json(f"{self.root}/_steps/{step}").first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row["result"] if row else None

    def once(self, step: str, work: Callable[[], object]) -> str:
        """The result of `work`, which runs only if no earlier attempt finished this step."""
        result = self.result(step)
        if result is None:
            result = str(work())
            row = self.spark.createDataFrame([(result,)], "result string").coalesce(1)
            row.write.mode("append").json(f"{self.root}/_steps/{step}")
        return result

    def stored(self, step: str, write: Callable[[str], object]) -> str:
        """The folder that a step has filled; one that a failed attempt left half full is not used again."""

        def fill() -> str:
            path = f"{self.root}/{step}-{uuid.uuid4().hex[:12]}"
            write(path)
            return path

        return self.once(step, fill)


def load_once(record: RunRecord, staged: str, namespace: str, table: str) -> None:
    """Append a staged table, unless an earlier attempt did so without noting it."""
    spark, name = record.spark, f"{namespace}.{table}"
    before = int(record.once(f"rows_before_{table}", spark.table(name).count))

    def load() -> int:
        if spark.table(name).count() == before:
            warehouse.load_staged(spark, staged, namespace, table)
        return spark.table(name).count()

    record.once(f"load_{table}", load)


def run_etl(
    spark: SparkSession,
    csv_folder: str,
    root: str,
    namespace: str,
    start: str | dt.date,
    end: str | dt.date,
    *,
    fetcher: Fetcher | None = None,
    route: Callable[[DataFrame], DataFrame] | None = None,
    base_url: str = DEFAULT_SERVICE_URL,
    windows: tuple[str | dt.date, str | dt.date] = (STUDY_START, STUDY_END),
    partitions: int = 8,
    calls_per_second: float | None = None,
) -> None:
    """Bring the days `start` to `end` from landed flights and the weather service into the warehouse.

    Every CSV file of `csv_folder` and its sub-folders is read by its header.  The
    weather is asked for in the weeks of `windows` that overlap the period, so that
    runs for different periods send the same requests; `route` may rewrite the
    planned requests, for example to send them through a proxy.  Replies without
    a data array are set aside under `root`.  The four tables are staged there as CSV,
    all of them are checked, and each is appended to its typed table in `namespace`,
    which is created if absent.

    After a failure, call it again with the same arguments.  Only one run may load a
    table at a time.
    """
    record = RunRecord(spark, root)

    def landed_flights(path: str) -> None:
        # Stored first, so that the text is parsed only once.
        landed = scan_csv(spark, csv_folder, schemas.FLIGHT_RECORDS, recursive=True)
        cleaning.drop_null_keys(cleaning.filter_date_range(landed, "fl_date", start, end)).write.parquet(path)

    def route_days(path: str) -> None:
        landed = spark.read.parquet(record.stored("landed", landed_flights))
        columns = [*star.MEASURED, *star.SCHEDULED]
        star.listed_route_days(cleaning.clean_flights(landed, start, end, columns=columns)).write.parquet(path)

    days = spark.read.parquet(record.stored("route_days", route_days))

    def fetch() -> str:
        # One folder for all attempts: a later one asks only for what has no answer yet.
        path = f"{record.root}/responses"
        requests = station_requests(star.airport_codes(days), *windows, base_url)
        requests = requests.where((F.col("sdate") <= parse_date(end)) & (F.col("edate") >= parse_date(start)))
        requests = route(requests) if route else requests
        fetch_unanswered(requests, path, fetcher, partitions=partitions, calls_per_second=calls_per_second)
        return path

    responses = spark.read.schema(schemas.WEATHER_RESPONSES).parquet(record.once("responses", fetch))
    study = Study(spark, None, start, end, fetched_responses=responses, weather_in_period=True)
    study.use_route_days(days)
    record.stored("quarantine", lambda path: write_quarantine(spark, study, path))
    study.observations = spark.read.parquet(record.stored("observations", study.observations.write.parquet))

    def stage(path: str) -> None:
        stage_tables(spark, study.star_tables(), path).write.parquet(f"{path}/_report")

    staged = record.stored("staged", stage)
    written = {row["table"] for row in spark.read.parquet(f"{staged}/_report").where("written").collect()}
    tables = [table for table in schemas.LOAD_ORDER if table in written]
    warehouse.create_tables(spark, namespace)
    record.once("checked", lambda: sum(warehouse.validate_staged(spark, staged, tables).values()))
    for table in tables:
        load_once(record, staged, namespace, table)

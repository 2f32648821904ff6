"""Staging, publishing and storage jobs for the star schema."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.operators import quality
from routeweather.plans.study import STUDY_END, STUDY_START, Study
from routeweather.plans.weather import write_quarantine
from routeweather.sinks import warehouse
from routeweather.sinks.csv import read_staged, stage_csv
from routeweather.sinks.parquet import read_partitioned, write_partitioned
from routeweather.workspace import fresh_dir


def fresh_namespace() -> str:
    """A new catalog namespace name for one publishing run."""
    return f"routeweather_{uuid.uuid4().hex[:12]}"


def staged_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.csv"


def _stage_one(name: str, df: DataFrame, root: str, mode: str) -> tuple[str, int, bool]:
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.count()
        if rows > 0:
            stage_csv(kept, staged_path(root, name), schemas.STAR_TABLES[name], mode)
    finally:
        kept.unpersist()
    return name, rows, rows > 0


def stage_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    mode: str = "overwrite",
    parallel: int = 4,
) -> DataFrame:
    """Stage each non-empty table as headerless CSV in <root>/<table>.csv.

    Each table is persisted, counted and then written from the persisted
    copy, so it is computed once.  An empty table is not written and its
    earlier files stay.  The tables are independent Spark jobs and are
    submitted from `parallel` threads, so small tables do not leave the
    cluster idle.  Returns table, rows, written, in the given order.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_stage_one, name, df, root, mode) for name, df in tables.items()]
        report = [f.result() for f in futures]
    return spark.createDataFrame(report, "table string, rows bigint, written boolean")


def run_staging(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    *,
    start: str | dt.date = STUDY_START,
    end: str | dt.date = STUDY_END,
    mode: str = "overwrite",
    flights: DataFrame | None = None,
    responses: DataFrame | None = None,
    weather_in_period: bool = False,
) -> tuple[str, DataFrame]:
    """Build the four tables for the days `start` to `end` and stage them under `root`.

    Flights and responses come from the tables of `data_dir` unless given, for
    example from `scan_csv` and `fetch_and_land`.  Flights are cleaned and bodies
    parsed once, for all four tables.
    """
    root = root or fresh_dir(spark, "staging")
    study = Study(
        spark, data_dir, start, end, landed_flights=flights, fetched_responses=responses,
        weather_in_period=weather_in_period,
    )
    study.store_inputs()
    write_quarantine(spark, study, f"{root}/_quarantine_responses")
    return root, stage_tables(spark, study.star_tables(), root, mode)


def stage_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole staging job; returns one row per table: table, rows, written."""
    _, report = run_staging(spark, data_dir)
    return report


def staged_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A staged table, empty where nothing has been staged yet."""
    schema = schemas.STAR_TABLES[table]
    try:
        return read_staged(spark, staged_path(root, table), schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def next_staging_day(spark: SparkSession, root: str, first: str | dt.date = STUDY_START) -> dt.date:
    """The day after the latest staged flight day, or `first` where none is staged."""
    latest = staged_table(spark, root, "dates").agg(F.max("fl_date")).first()[0]
    return latest + dt.timedelta(days=1) if latest else dt.date.fromisoformat(str(first))


def staging_catch_up(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[str] = ("2016-12-31", "2017-03-31", "2017-06-30"),
) -> DataFrame:
    """Regular staging runs, each from where the last one ended up to the next of `ends`.

    The first run replaces what is staged, later ones append.  Returns per run
    and table its period, the rows it built and the rows staged after it.
    """
    root = fresh_dir(spark, "staging")
    report = []
    for run, end in enumerate(map(dt.date.fromisoformat, ends), start=1):
        start = next_staging_day(spark, root)
        _, built = run_staging(
            spark, data_dir, root, start=start, end=end,
            mode="overwrite" if run == 1 else "append", weather_in_period=True,
        )
        for row in built.collect():
            staged = staged_table(spark, root, row["table"]).count()
            report.append((run, row["table"], start, end, row["rows"], staged))
    return spark.createDataFrame(
        report, "run int, table string, sdate date, edate date, rows bigint, rows_staged bigint"
    )


def _skipped(report: DataFrame) -> list[str]:
    return [r["table"] for r in report.where(~F.col("written")).collect()]


def publish_star_schema(spark: SparkSession, data_dir: str, mode: str = "append", runs: int = 1) -> DataFrame:
    """Stage, then create the typed tables and load them in load order.

    Tables go to a fresh namespace under the shared work folder; `runs`
    repeats the publish (append doubles the rows, overwrite does not).
    """
    root, report = run_staging(spark, data_dir)
    namespace = fresh_namespace()
    warehouse.create_namespace(spark, namespace, f"{root}/_warehouse")
    result = None
    for _ in range(runs):
        result = warehouse.publish(spark, root, namespace, mode=mode, skipped=_skipped(report))
    return result


def publish_star_schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun-safe publishing: every run replaces each table's contents."""
    return publish_star_schema(spark, data_dir, mode="overwrite", runs=2)


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged fact loaded once into an empty typed table."""
    root, _ = run_staging(spark, data_dir)
    namespace = fresh_namespace()
    warehouse.create_namespace(spark, namespace, f"{root}/_warehouse")
    warehouse.create_tables(spark, namespace, ["final_dataset"])
    warehouse.load_staged(spark, root, namespace, "final_dataset", "append")
    return spark.table(f"{namespace}.final_dataset")


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports table staged as CSV and read back by position."""
    path = fresh_dir(spark, "airports_csv")
    stage_csv(Study(spark, data_dir).airports_table, path, schemas.AIRPORTS_TABLE)
    return read_staged(spark, path, schemas.AIRPORTS_TABLE)


def write_partitioned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations stored as Parquet partitioned by year, then faa."""
    path = fresh_dir(spark, "observations")
    write_partitioned(Study(spark, data_dir).observations, path, ["year", "faa"])
    return read_partitioned(spark, path, schemas.OBSERVATIONS)


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, check): violations and ok, for key_unique, length and not_empty."""
    checks = []
    for name, df in tables.items():
        keys = schemas.TABLE_KEYS[name]
        if keys:
            checks.append(quality.key_violations(df, keys).select(F.lit(name).alias("table"), F.lit("key_unique").alias("check"), "violations"))
        if schemas.CODE_LENGTHS[name]:
            checks.append(quality.length_violations(df, schemas.CODE_LENGTHS[name]).select(F.lit(name).alias("table"), F.lit("length").alias("check"), "violations"))
        checks.append(quality.emptiness(df).select(F.lit(name).alias("table"), F.lit("not_empty").alias("check"), "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("ok", F.col("violations") == 0)


def validate_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the star schema and check the staged tables before publishing."""
    root, report = run_staging(spark, data_dir)
    written = {r["table"] for r in report.where("written").collect()}
    staged = {}
    for name, schema in schemas.STAR_TABLES.items():
        if name in written:
            staged[name] = read_staged(spark, staged_path(root, name), schema)
        else:
            staged[name] = spark.createDataFrame([], schema)
    return validate_tables(staged)

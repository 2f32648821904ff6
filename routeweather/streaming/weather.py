"""Streaming upserts: daily observations and the corrected fact.

Both keep a Parquet table partitioned by month and, per micro-batch,
rewrite only the months the batch touches (dynamic partition overwrite).
Replaying a batch after a failure gives the same table, so the
foreachBatch sinks are safe to retry from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.operators import cleaning, star, weather
from routeweather.plans.maintenance import merge_into_month_partitions
from routeweather.plans.study import STUDY_END, STUDY_START
from routeweather.sinks.parquet import replace_partitions, table_exists, write_partitioned
from routeweather.sources import responses as bodies
from routeweather.streaming.flights import read_landing
from routeweather.workspace import ensure_checkpoint_dir

_KEEP = ["fetched_at", "station_pos"]


def read_responses_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.WEATHER_RESPONSES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_observation_table(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schemas.OBSERVATIONS.fields])


def upsert_observations(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, quarantine: str) -> list:
    """Merge a batch of responses into the observation table; returns the
    months touched.  A stored station-day is replaced only by a row from a
    later fetch (then a larger response_id)."""
    parsed = bodies.parse_bodies(batch)
    bodies.quarantine_responses(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    rows = weather.latest_per_station_day(weather._observation_rows(batch, exact=True))
    rows = rows.withColumn("obs_month", F.trunc("date", "month"))
    months = [r[0] for r in rows.select("obs_month").distinct().collect()]
    if not months:
        return []
    if table_exists(spark, table):
        stored = spark.read.parquet(table).where(F.col("obs_month").isin(months)).select(*rows.columns)
        rows = weather.latest_per_station_day(stored.unionByName(rows))
    write_partitioned(rows.checkpoint(), table, ["obs_month"], "overwrite", dynamic=True)
    return months


def observations_to_table(
    spark: SparkSession, landing: str, table: str, checkpoint: str, quarantine: str, files_per_batch: int = 1
) -> None:
    """Keep the observation table current as responses land."""
    ensure_checkpoint_dir(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_observations(spark, batch, batch_id, table, quarantine)

    query = (
        read_responses_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def recompute_fact_months(spark: SparkSession, months: list, flights_table: str, obs_table: str, fact_table: str) -> None:
    """Recompute the fact of `months` from the stored latest flights and
    observations and replace those months of the fact table."""
    if not months or not table_exists(spark, flights_table) or not table_exists(spark, obs_table):
        return
    flights = spark.read.parquet(flights_table).where(F.col("fl_month").isin(months))
    obs = spark.read.parquet(obs_table).where(F.col("obs_month").isin(months))
    fact = star.route_weather_fact(star.route_day_metrics(flights), weather.airport_day_precip(obs))
    fact = fact.withColumn("fl_month", F.trunc("fl_date", "month"))
    replace_partitions(fact, fact_table, "fl_month", months)


def corrected_fact_streams(
    spark: SparkSession, flight_landing: str, response_landing: str, root: str,
    start=STUDY_START, end=STUDY_END, files_per_batch: int = 1,
) -> None:
    """Run the weather and flight streams over what has landed.

    Each flight batch is cleaned and merged into the latest-version flight
    table; each response batch is upserted into the observation table.
    Either way the touched months of the fact are recomputed and replaced.
    """
    ensure_checkpoint_dir(spark)
    flights_table, obs_table, fact_table = f"{root}/flights_latest", f"{root}/observations", f"{root}/fact"

    def weather_batch(batch: DataFrame, batch_id: int) -> None:
        months = upsert_observations(spark, batch, batch_id, obs_table, f"{root}/quarantine")
        recompute_fact_months(spark, months, flights_table, obs_table, fact_table)

    def flight_batch(batch: DataFrame, _batch_id: int) -> None:
        clean = cleaning.clean_flights(batch, start, end, persist=True)
        try:
            months = [r[0] for r in clean.select(F.trunc("fl_date", "month")).distinct().collect()]
            if not months:
                return
            merge_into_month_partitions(spark, flights_table, clean, exists=table_exists(spark, flights_table))
        finally:
            clean.unpersist()
        recompute_fact_months(spark, months, flights_table, obs_table, fact_table)

    for source, each, ckpt in (
        (read_responses_stream(spark, response_landing, files_per_batch), weather_batch, f"{root}/_ckpt_weather"),
        (read_landing(spark, flight_landing, files_per_batch), flight_batch, f"{root}/_ckpt_flights"),
    ):
        query = source.writeStream.foreachBatch(each).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
        query.awaitTermination()


def read_fact_table(spark: SparkSession, root: str) -> DataFrame:
    stored = spark.read.parquet(f"{root}/fact")
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FACT_TABLE.fields])

"""Streaming jobs over flight records as they land.

A month closes at 00:00 UTC a fixed number of days (45 by default) after
its last day; a flight row counts only if it landed before the close of its
flight month.  Later rows are dropped and reported per landed file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeweather import schemas
from routeweather.functions.dates import month_close
from routeweather.operators import cleaning, star
from routeweather.plans.study import STUDY_END, STUDY_START
from routeweather.sinks.parquet import write_partitioned
from routeweather.streaming.months import emit_closed_months, store_by_month

CLOSE_AFTER_DAYS = 45
# What a departure window is told by.
WINDOW = ["origin", "window_start"]
# Folder levels of the de-duplicated table.
PARTITIONS = [T.StructField("batch", T.LongType()), T.StructField("landed_day", T.DateType())]


def read_landing(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed flight files as a stream, oldest file first."""
    return (
        spark.readStream.schema(schemas.FLIGHT_RECORDS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def with_close(df: DataFrame, grace_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Adds month_close and late (landed at or after the close)."""
    close = month_close(F.col("fl_date"), grace_days)
    return df.withColumn("month_close", close).withColumn(
        "late", F.coalesce(F.col("loaded_at") >= F.col("month_close"), F.lit(False))
    )


def counting_rows(rows: DataFrame, start=STUDY_START, end=STUDY_END, grace_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Rows that count: landed before their month closed, in [start, end],
    with date, origin and destination set.  Repeats are still in."""
    in_time = with_close(rows, grace_days).where(~F.col("late")).drop("late", "month_close")
    return cleaning.drop_null_keys(cleaning.filter_date_range(in_time, "fl_date", start, end))


def with_window_start(rows: DataFrame) -> DataFrame:
    """Adds window_start, the full hour of the scheduled departure.

    The scheduled departure is the flight day plus crs_dep_time read as hhmm,
    on the local clock without a zone.  Rows without one drop.
    """
    hour = F.floor(F.col("crs_dep_time") / 100).cast("int")
    start = F.to_timestamp_ntz(F.col("fl_date").cast("string")) + F.make_interval(hours=hour)
    return rows.withColumn("window_start", start).dropna(subset=["window_start"])


def departure_windows(rows: DataFrame) -> DataFrame:
    """Departures, cancellations and mean departure delay per origin and hour."""
    return rows.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("cancelled").alias("cancelled"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def late_rows_by_file(stream: DataFrame, grace_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Per landed file: rows, rows landed after their month closed, first and
    last landing time.  Rows without a flight date are never late."""
    rows = with_close(stream, grace_days)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def run_replacing(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run a complete-mode aggregation, replacing `path` with each batch's
    full result."""

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        df.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def dedup_to_table(spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Write each distinct landed row once, whatever the order in which rows land.

    Equal rows have the same landing day, so a batch is compared only with the
    stored rows of its own landing days.  Each batch has its own folder, which a
    repeated batch overwrites.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date")).alias("landed_day")
        marks = list(cleaning.ROW_MARKS)
        new = cleaning.deal_rows(cleaning.mark_rows(batch, batch.columns), marks).distinct()
        if batch_id > 0:
            schema = T.StructType([*schemas.FLIGHT_RECORDS.fields, *PARTITIONS])
            stored = spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)
            same_days = stored.join(batch.select(day).distinct(), "landed_day", "left_semi")
            # Only the marks of stored rows are shuffled.
            new = new.join(cleaning.mark_rows(same_days.select(*batch.columns), []), marks, "left_anti")
        write_partitioned(new.select(*batch.columns, day), f"{path}/batch={batch_id}", ["landed_day"])

    query = (
        read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def route_days_to_table(
    spark: SparkSession, landing: str, root: str, as_of: dt.datetime | None = None, files_per_batch: int = 1,
) -> None:
    """Route-day measures of each month closed by `as_of` (default: now), and late rows per file in <root>/late."""
    columns = [*star.ROUTE_DAY, *star.MEASURED, "source_file"]
    store_by_month(
        read_landing(spark, landing, files_per_batch), root, "fl_date",
        lambda batch: cleaning.mark_rows(counting_rows(batch), columns),
    )
    emit_closed_months(spark, root, "fl_date", star.ROUTE_DAY, star.route_day_metrics, CLOSE_AFTER_DAYS, as_of)
    run_replacing(
        late_rows_by_file(read_landing(spark, landing, files_per_batch)), f"{root}/late", f"{root}/_checkpoint_late"
    )


def windows_to_table(
    spark: SparkSession, landing: str, root: str, as_of: dt.datetime | None = None, files_per_batch: int = 1,
) -> None:
    """Hourly departure windows of each month closed by `as_of` (default: now)."""
    columns = [*WINDOW, "cancelled", "dep_delay", "source_file"]
    store_by_month(
        read_landing(spark, landing, files_per_batch), root, "window_start",
        lambda batch: cleaning.mark_rows(with_window_start(counting_rows(batch)), columns),
    )
    emit_closed_months(spark, root, "window_start", WINDOW, departure_windows, CLOSE_AFTER_DAYS, as_of)

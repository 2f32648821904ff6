"""Monthly results of a landing stream, written once after the month closes.

Flight rows keep landing for weeks after their day, so a month's figures are
final only when the month closes.  The stream therefore only stores the rows
that count, by month, and each closed month is summarised by an ordinary Spark
aggregation over its own partition.  Nothing is held in streaming state, and the
order in which files land does not matter.

Below `root`, `rows/batch=<id>/period=<month>` holds the stored rows and
`out/period=<month>/through_batch=<id>` the results, with the last batch that
they cover.  A repeated batch overwrites its own folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.functions.dates import month_close
from routeweather.operators.cleaning import ROW_MARKS, deal_rows
from routeweather.sinks.parquet import table_exists, write_partitioned

PERIOD, THROUGH = "period", "through_batch"


def store_by_month(stream: DataFrame, root: str, day: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Store the prepared rows of everything available by the month of column `day`."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn(PERIOD, F.trunc(day, "month"))
        write_partitioned(rows, f"{root}/rows/batch={batch_id}", [PERIOD])

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).withColumn(PERIOD, F.col(PERIOD).cast("date"))


def emit_closed_months(
    spark: SparkSession, root: str, day: str, keys: Sequence[str], summarise: Callable[[DataFrame], DataFrame],
    grace_days: int, as_of: dt.datetime | None = None,
) -> None:
    """Summarise each stored month that has closed by `as_of` (default: now) and has no result yet.

    `summarise` gets the distinct stored rows, dealt by `keys`; its result must hold `day`.
    """
    rows, done = _read(spark, f"{root}/rows"), _read(spark, f"{root}/out")
    if rows is None:
        return
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    due = rows.where(month_close(F.col(PERIOD), grace_days) <= now).select(PERIOD).distinct()
    if done is not None:
        due = due.join(done.select(PERIOD).distinct(), PERIOD, "left_anti")
    # Calendar months: a short list, used to read only their partitions.
    months = [r[0] for r in due.collect()]
    if not months:
        return
    last = rows.agg(F.max("batch")).first()[0]
    closed = deal_rows(rows.where(F.col(PERIOD).isin(months)).drop("batch", PERIOD), keys).distinct()
    result = summarise(closed.drop(*ROW_MARKS)).withColumn(PERIOD, F.trunc(day, "month")).withColumn(THROUGH, F.lit(last))
    write_partitioned(result, f"{root}/out", [PERIOD, THROUGH], dynamic=True)


def read_emitted(spark: SparkSession, root: str) -> DataFrame:
    """The results of all months emitted so far."""
    return spark.read.parquet(f"{root}/out").drop(PERIOD, THROUGH)


def missed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the rows that were delivered only after their month's result was written.

    They landed in time by their own clock and stay stored, but no result holds
    them: remove the month's folder from `out` to have it summarised again.
    """
    rows, done = spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/out")
    late = rows.join(done.select(PERIOD, THROUGH).distinct(), PERIOD).where(F.col("batch") > F.col(THROUGH))
    return late.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))

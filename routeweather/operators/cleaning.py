"""Cleaning of landed flight records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.functions.dates import parse_date

FLIGHT_KEYS = ("fl_date", "origin", "dest")

# Rows that one task compares; a whole flight row takes some 300 bytes.
ROWS_PER_TASK = 250_000
# Two hashes of a whole row, which stand for the columns that a job doesn't read.
ROW_MARKS = ("_mark_a", "_mark_b")


def filter_date_range(
    df: DataFrame, column: str, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Rows whose `column` lies between `start` and `end`, both inclusive.

    NULL dates drop.  On partitioned or Parquet input the predicate reaches
    the scan.
    """
    return df.where(F.col(column).between(parse_date(start), parse_date(end)))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = FLIGHT_KEYS) -> DataFrame:
    """Rows where none of `keys` is NULL."""
    return df.dropna(how="any", subset=list(keys))


def deal_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`df` dealt out by `keys`, to a number of tasks that grows with its rows.

    So a task groups or compares no more rows of a large table than of a small
    one.  The rows are counted first, which reads only what their filters need.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def mark_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only `columns` of `df`, with 128 bits of hashes that tell its whole rows apart."""
    nulls = [F.col(c).isNull() for c in df.columns]
    whole = [*nulls, *df.columns]
    marks = [F.xxhash64(F.lit(seed), *whole).alias(name) for seed, name in enumerate(ROW_MARKS)]
    return df.select(*dict.fromkeys(columns), *marks)


def dedup_rows(
    df: DataFrame, keys: Sequence[str] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Exact repeats removed over all columns, NULL equal to NULL.

    Rows are dealt by `keys` (default: all columns) before they are compared:
    few landed rows repeat, so comparing them within each input split first would
    only hold whole splits in memory.  Groupings and windows whose keys include
    `keys` need no further shuffle.

    With `columns`, the result has only `keys` and these.  Whole rows still decide
    what is a repeat, but hashes stand for the other columns in the shuffle.
    """
    keys = keys or df.columns
    if columns is not None:
        df = mark_rows(df, [*keys, *columns])
    return deal_rows(df, keys).distinct().drop(*ROW_MARKS)


def clean_flights(
    raw: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    *,
    keys: Sequence[str] = FLIGHT_KEYS,
    columns: Sequence[str] | None = None,
    persist: bool = False,
) -> DataFrame:
    """Landed flight rows within [start, end], de-duplicated, with all keys set.

    Text is kept as stored (no trimming or case folding).  The date filter
    runs first, so it is pushed into the scan; the NULL-key filter follows, so
    that rows without keys don't meet in one task.  The rows come dealt by
    `keys`.  With `columns`, they have only `keys` and these columns.  With
    `persist`, the result is kept (memory, then disk) for the several tables
    built from it.
    """
    clean = dedup_rows(drop_null_keys(filter_date_range(raw, "fl_date", start, end), keys), keys, columns)
    if persist:
        clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    return clean

"""Fetch planned requests from the precipitation service on the executors.

Each request row becomes one landed response row.  Fetching happens inside
`mapInPandas`, so requests are spread over the tasks of the cluster instead
of being made one by one from the driver.  Because every action or task
retry of a lazy plan would call the service again, the fetched bodies are
written once (`land_responses`) and read back from storage.  `fetch_unanswered` does
so portion by portion and goes on after a failure with what has no answer yet.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeweather import schemas
from routeweather.sinks.parquet import table_exists
from routeweather.workspace import ensure_checkpoint_dir

Fetcher = Callable[[str], tuple[int | None, str | None]]

FETCHED = T.StructType(
    [
        T.StructField("request_sids", T.StringType()),
        T.StructField("sdate", T.DateType()),
        T.StructField("edate", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def http_fetcher(timeout: float = 60.0, retries: int = 3, backoff: float = 2.0) -> Fetcher:
    """A fetcher for http(s) and file URLs with a time-out and bounded retries.

    It returns (status, body decoded as UTF-8); a call that never answers
    gives (None, None).  Server errors are retried; their last body is kept
    so that it can be quarantined.  Characters that a URL may not hold, like the
    space of a padded airport code, are percent-encoded for the call only.
    """

    def fetch(url: str) -> tuple[int | None, str | None]:
        status: int | None = None
        body: str | None = None
        url = urllib.parse.quote(url, safe="%:/?#[]@!$&'()*+,;=~")
        for attempt in range(retries):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    return status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if err.code < 500:
                    return status, body
            except (OSError, HTTPException, ValueError):
                status, body = None, None
            time.sleep(backoff * (attempt + 1))
        return status, body

    return fetch


def paced(fetch: Fetcher, seconds: float, delay: float = 0.0) -> Fetcher:
    """`fetch` with at least `seconds` between the starts of two calls, and `delay` before the first."""
    due = time.monotonic() + delay

    def call(url: str) -> tuple[int | None, str | None]:
        nonlocal due
        time.sleep(max(0.0, due - time.monotonic()))
        due = time.monotonic() + seconds
        return fetch(url)

    return call


def fetch_responses(
    requests: DataFrame,
    fetcher: Fetcher | None = None,
    *,
    partitions: int | None = None,
    calls_per_second: float | None = None,
) -> DataFrame:
    """Fetch each request (columns sids, sdate, edate, url) on the executors.

    `partitions` caps how many requests run at once against the service.  With
    `calls_per_second`, which needs `partitions`, the tasks share that rate: each
    takes an equal part of it and they start one after another.  What a fetcher
    repeats on its own comes on top.
    Output: request_sids, sdate, edate, url, fetched_at, http_status, body.
    """
    if calls_per_second and not partitions:
        raise ValueError("calls_per_second needs a number of partitions to share it")
    plain = fetcher or http_fetcher()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = plain
        if calls_per_second:
            fetch = paced(plain, partitions / calls_per_second, TaskContext.get().partitionId() / calls_per_second)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = fetch(row.url)
                out.append(
                    {
                        "request_sids": row.sids,
                        "sdate": row.sdate,
                        "edate": row.edate,
                        "url": row.url,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None),
                        "http_status": status,
                        "body": body,
                    }
                )
            frame = pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    todo = requests.select("sids", "sdate", "edate", "url")
    if partitions:
        todo = todo.repartition(partitions)
    return todo.mapInPandas(run, FETCHED)


def land_responses(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched bodies once and return them read back from `path`.

    response_id is a stable hash of the request URL and the fetch time, so
    a re-fetch of the same request gets a new id.
    """
    landed = fetched.select(
        F.xxhash64("url", "fetched_at").alias("response_id"),
        "request_sids",
        "sdate",
        "edate",
        "fetched_at",
        "http_status",
        "body",
    )
    landed.write.mode("append").parquet(path)
    return spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path)


def is_answered() -> Column:
    """Whether a landed response settles its request; server errors, refusals for haste and silence don't."""
    status = F.col("http_status")
    return F.coalesce((status < 500) & (status != 429), F.lit(False))


def fetch_unanswered(
    requests: DataFrame,
    path: str,
    fetcher: Fetcher | None = None,
    *,
    partitions: int = 8,
    calls_per_second: float | None = None,
    portion: int = 1000,
) -> DataFrame:
    """Fetch the requests that have no answer at `path` yet, land them there and return all it holds.

    About `portion` requests are landed at a time.  After a failure, call it again with
    the same path: what has landed is not asked for again.  A request is known by its
    station codes and dates, so its URL may change between the attempts.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    if table_exists(spark, path):
        landed = spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path).where(is_answered())
        answered = landed.select(F.col("request_sids").alias("sids"), "sdate", "edate")
        requests = requests.join(answered, ["sids", "sdate", "edate"], "left_anti")
    # Fixed before the first portion lands, since landing changes what is unanswered.
    waiting = requests.select("sids", "sdate", "edate", "url").checkpoint()
    portions = max(1, -(-waiting.count() // portion))
    for number in range(portions):
        chosen = waiting.where(F.pmod(F.xxhash64("sids", "sdate", "edate"), F.lit(portions)) == number)
        fetched = fetch_responses(chosen, fetcher, partitions=partitions, calls_per_second=calls_per_second)
        land_responses(spark, fetched, path)
    return spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path)

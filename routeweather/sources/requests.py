"""Requests to the multi-station precipitation service.

Airport codes are cut into batches and crossed with consecutive date
windows, so that each request stays small and the fetches can run in
parallel on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeweather.functions.dates import parse_date

# Query parameters the service needs besides dates and station ids: daily
# precipitation only, JSON output, and these station metadata fields.
REQUEST_ELEMENTS = "pcpn"
REQUEST_OUTPUT = "json"
REQUEST_META = "name,state,ll,uid,elev,sids"


def window_starts(start: str | dt.date, end: str | dt.date, window_days: int) -> F.Column:
    """Array of the first days of consecutive `window_days`-day windows."""
    return F.sequence(
        parse_date(start), parse_date(end), F.expr(f"INTERVAL {int(window_days)} DAYS")
    )


def request_url(base_url: str, codes: str) -> F.Column:
    """The address that asks for the days `sdate` to `edate` of the codes in column `codes`."""
    return F.concat(
        F.lit(base_url + "?sdate="),
        F.date_format("sdate", "yyyy-MM-dd"),
        F.lit("&edate="),
        F.date_format("edate", "yyyy-MM-dd"),
        F.lit(f"&elems={REQUEST_ELEMENTS}&sids="),
        F.col(codes),
        F.lit(f"&output={REQUEST_OUTPUT}&meta={REQUEST_META}"),
    )


def station_requests(
    codes: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    base_url: str,
    *,
    code_col: str = "faa",
    batch_size: int = 8,
    window_days: int = 7,
) -> DataFrame:
    """One request per (batch of codes, date window).

    Codes are de-duplicated, sorted by code point and cut in that order into
    batches of `batch_size` (the last may be shorter), numbered from 0.
    Windows are `window_days` long from `start`; the last ends at `end`.
    No codes means no requests.

    Output: batch, sdate, edate, sids (comma-joined codes), url.

    Numbering the codes needs one ordered pass over the distinct codes;
    their number is bounded by the airport-code space, not by flight volume.
    """
    distinct = codes.select(F.col(code_col).alias("code")).where(F.col("code").isNotNull()).distinct()
    numbered = distinct.withColumn(
        "batch",
        ((F.row_number().over(Window.orderBy("code")) - 1) / F.lit(batch_size)).cast("int"),
    )
    batches = numbered.groupBy("batch").agg(
        F.array_join(F.array_sort(F.collect_list("code")), ",").alias("sids")
    )
    end_date = parse_date(end)
    windows = batches.select(
        "batch", "sids", F.explode(window_starts(start, end, window_days)).alias("sdate")
    ).withColumn("edate", F.least(F.date_add("sdate", window_days - 1), end_date))
    return windows.select("batch", "sdate", "edate", "sids", request_url(base_url, "sids").alias("url"))


def refetch_requests(missing: DataFrame, base_url: str, window_days: int = 7) -> DataFrame:
    """The fewest requests of one code and at most `window_days` days that cover all of `missing` (faa, date).

    A code's first request starts on its earliest missing day, each further one on
    the earliest day that is not yet covered, and each ends on the last missing day
    within its reach.  Any other plan must have a request for each of these first
    days, since no two of them fit into one.

    Output: faa, sdate, edate, missing_days, url.  A code's days are handled together;
    there are never more of them than days in the period.
    """
    window = "struct<sdate:date,edate:date,missing_days:int>"

    def cover(windows: F.Column, day: F.Column) -> F.Column:
        last = F.try_element_at(windows, F.lit(-1))
        inside = day < F.date_add(last["sdate"], window_days)
        longer = F.struct(last["sdate"], day, last["missing_days"] + 1).cast(window)
        rest = F.slice(windows, 1, F.greatest(F.size(windows) - 1, F.lit(0)))
        new = F.struct(day, day, F.lit(1)).cast(window)
        return F.when(inside, F.array_append(rest, longer)).otherwise(F.array_append(windows, new))

    days = missing.where(F.col("faa").isNotNull()).groupBy("faa").agg(F.sort_array(F.collect_set("date")).alias("days"))
    windows = F.aggregate("days", F.array().cast(f"array<{window}>"), cover)
    return days.select("faa", F.inline(windows)).withColumn("url", request_url(base_url, "faa"))

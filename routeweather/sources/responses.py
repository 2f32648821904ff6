"""Raw response bodies of the precipitation service: parse and classify.

A usable body is a JSON object holding an array `data` of stations.  The
service also returns error objects, HTML pages and truncated text, and some
calls time out with no body at all.  `from_json` silently gives NULL for
all of these, so bodies are classified explicitly and the unusable ones are
set aside instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeweather import schemas
from routeweather.workspace import ensure_checkpoint_dir

STATUS_OK = "ok"
STATUS_ERROR = "error"
STATUS_INVALID = "invalid"
STATUS_MISSING = "missing"


def parse_bodies(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds `parsed` (the body under the declared nested schema), `status`,
    `value` (the body, untyped), `stations` (the elements of its data array, also
    untyped) and `n_entries`.

    status is 'ok' for a JSON object with a `data` array, 'error' for any
    other JSON object, 'invalid' for text that is not a JSON object (HTML
    and truncated text included) and 'missing' for a NULL body.  The HTTP
    status does not decide it.
    """
    body = F.col(body_col)
    parsed = F.from_json(body, schemas.RESPONSE_BODY)
    # A parser stops where the first value ends.  Within brackets, text that
    # follows it makes the whole invalid or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    alone = (F.array_size(values) == 1) & F.regexp_replace(body, r"\s+$", "").endswith("}")
    value = F.when(alone, F.get(values, F.lit(0)))
    stations = F.try_variant_get(value, "$.data", "array<variant>")
    status = (
        F.when(body.isNull(), F.lit(STATUS_MISSING))
        .when(F.try_variant_get(value, "$", "map<string,variant>").isNull(), F.lit(STATUS_INVALID))
        .when(stations.isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_ERROR))
    )
    return responses.withColumns({"parsed": parsed, "value": value, "status": status, "stations": stations, "n_entries": F.array_size(stations)})


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, http_status, status, n_stations, message.

    n_stations is the size of the data array of usable bodies; message is
    the `error` value of error objects, as text.
    """
    parsed = parse_bodies(responses)
    ok = F.col("status") == STATUS_OK
    return parsed.select(
        "response_id",
        "http_status",
        "status",
        F.when(ok, F.col("n_entries")).alias("n_stations"),
        F.when(F.col("status") == STATUS_ERROR, F.col("parsed.error")).alias("message"),
    )


def quarantine_responses(parsed: DataFrame) -> DataFrame:
    """The unusable responses of `parse_bodies` output, with their status."""
    return parsed.where(F.col("status") != STATUS_OK).select(
        "response_id",
        "request_sids",
        "sdate",
        "edate",
        "fetched_at",
        "http_status",
        "status",
        F.col("parsed.error").alias("message"),
        "body",
    )


def _declared(data_type: T.DataType, path: str = "") -> Iterator[str]:
    """The paths of all fields and elements of a type."""
    if path:
        yield path
    if isinstance(data_type, T.StructType):
        for field in data_type.fields:
            yield from _declared(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(data_type, T.ArrayType):
        yield from _declared(data_type.elementType, f"{path}[]")


def audit_fields(responses: DataFrame, schema: T.StructType = schemas.RESPONSE_DATA) -> DataFrame:
    """Every field that JSON objects among the bodies hold, declared in `schema` or not.

    path (keys joined by '.', '[]' for a step into an array), type, n_values, n_bodies
    (responses with at least one) and declared.  Bodies are taken apart level by
    level, each stored before the next, so nesting may be of any depth.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    level = parse_bodies(responses).where(F.col("status").isin(STATUS_OK, STATUS_ERROR)).select(
        "response_id", F.lit("").alias("path"), "value"
    )
    counts = []
    while True:
        inner = level.withColumnRenamed("value", "_parent").lateralJoin(spark.tvf.variant_explode(F.col("_parent").outer()))
        step = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).otherwise(
            F.concat("path", F.when(F.col("path") != "", ".").otherwise(""), "key")
        )
        scalar = F.schema_of_variant("value")
        kind = (
            F.when(F.is_variant_null("value"), "null")
            .when(F.try_variant_get("value", "$", "array<variant>").isNotNull(), "array")
            .when(F.try_variant_get("value", "$", "map<string,variant>").isNotNull(), "object")
            .when(scalar == "STRING", "string")
            .when(scalar == "BOOLEAN", "boolean")
            .otherwise("number")
        )
        level = inner.select("response_id", step.alias("path"), kind.alias("type"), "value").checkpoint()
        counts.append(level.groupBy("path", "type").agg(F.count(F.lit(1)).alias("n_values"), F.count_distinct("response_id").alias("n_bodies")))
        level = level.where(F.col("type").isin("array", "object")).select("response_id", "path", "value")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, counts).withColumn("declared", F.col("path").isin(list(_declared(schema))))

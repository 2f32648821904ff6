"""Whole JSON documents stored as files, such as saved service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeweather import schemas


def scan_json(spark: SparkSession, path: str, schema: StructType | None = schemas.RESPONSE_BODY) -> DataFrame:
    """Each file under `path` parsed as one JSON document (multiLine).

    With a schema (by default the precipitation response), no inference
    pass is made; `schema=None` infers one.  A file that is not valid JSON
    fails the read instead of giving an all-NULL row.  The source file is
    kept in `source_path`.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path).withColumn("source_path", F.col("_metadata.file_path"))

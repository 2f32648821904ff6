"""Typed warehouse tables in the session catalog, loaded from staged CSV.

Tables are Parquet tables declared with the warehouse types: codes as
VARCHAR(n), whose length Spark enforces on insert (trailing spaces beyond
the length are dropped, longer values fail), and measures as FLOAT.  Loads
are positional, like a bulk COPY without a column list.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeweather import schemas
from routeweather.sinks.csv import read_staged


def _qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def create_tables(spark: SparkSession, namespace: str, tables: Sequence[str] = schemas.LOAD_ORDER) -> None:
    """Create the typed tables if absent."""
    for table in tables:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualified(namespace, table)} "
            f"({schemas.WAREHOUSE_DDL[table]}) USING parquet"
        )


def drop_tables(spark: SparkSession, namespace: str, tables: Sequence[str] = schemas.LOAD_ORDER) -> None:
    """Drop the typed tables if present."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(namespace, table)}")


def load_schema(table: str) -> T.StructType:
    """Read schema of a staged table under the warehouse types.

    VARCHAR(n) cannot be a read type, so codes are read as text and the
    table enforces their length.
    """
    ddl = T.StructType.fromDDL(schemas.WAREHOUSE_DDL[table])
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.VarcharType, T.CharType)) else f.dataType)
            for f in ddl.fields
        ]
    )


def read_for_load(spark: SparkSession, staging_root: str, table: str) -> DataFrame:
    return read_staged(spark, f"{staging_root.rstrip('/')}/{table}.csv", load_schema(table))


def validate_staged(spark: SparkSession, staging_root: str, tables: Sequence[str]) -> dict[str, int]:
    """Check every staged table before anything is loaded; returns row counts.

    Every line is parsed under the warehouse types (a malformed number or
    date fails the read) and no code may exceed its declared length once
    trailing spaces are dropped.  Raises ValueError naming the bad tables.
    """
    counts: dict[str, int] = {}
    problems = []
    for table in tables:
        df = read_for_load(spark, staging_root, table)
        limits = schemas.CODE_LENGTHS[table]
        too_long = reduce(
            lambda a, b: a | b,
            [F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False)) for c, n in limits.items()],
            F.lit(False),
        )
        # Counting every column forces each value of each line to be parsed.
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(too_long).alias("too_long"),
            *[F.count(c).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        ).first()
        counts[table] = row["rows"]
        if row["too_long"]:
            problems.append(f"{table}: {row['too_long']} rows with codes longer than declared")
    if problems:
        raise ValueError("staged tables failed validation: " + "; ".join(problems))
    return counts


def load_staged(
    spark: SparkSession, staging_root: str, namespace: str, table: str, mode: str = "append"
) -> None:
    """Load one staged table into its typed table by column position.

    `mode='append'` adds the rows; `mode='overwrite'` writes them to a new
    location through a loading table (so the declared types are enforced)
    and then points the table at it, which replaces its contents in one
    catalog change.
    """
    df = read_for_load(spark, staging_root, table)
    target = _qualified(namespace, table)
    if mode == "append":
        df.write.insertInto(target)
        return
    if mode != "overwrite":
        raise ValueError("mode must be 'append' or 'overwrite'")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Location'").first()[1]
    version = f"{location.rstrip('/')}__v{uuid.uuid4().hex[:12]}"
    loader = _qualified(namespace, f"{table}__load_{uuid.uuid4().hex[:8]}")
    spark.sql(f"CREATE TABLE {loader} ({schemas.WAREHOUSE_DDL[table]}) USING parquet LOCATION '{version}'")
    try:
        df.write.insertInto(loader)
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{version}'")
        spark.catalog.refreshTable(f"{namespace}.{table}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {loader}")


def publish(
    spark: SparkSession,
    staging_root: str,
    namespace: str,
    tables: Sequence[str] = schemas.LOAD_ORDER,
    mode: str = "append",
    skipped: Sequence[str] = (),
) -> DataFrame:
    """Create the tables if absent, validate all staged tables, then load
    them in load order.  Returns table, rows_loaded, rows_total.

    Tables in `skipped` (empty at staging) are not loaded and report 0.
    """
    create_tables(spark, namespace)
    todo = [t for t in schemas.LOAD_ORDER if t in tables and t not in skipped]
    counts = validate_staged(spark, staging_root, todo)
    for table in todo:
        load_staged(spark, staging_root, namespace, table, mode)
    report = []
    for table in schemas.LOAD_ORDER:
        if table not in tables:
            continue
        total = spark.table(f"{namespace}.{table}").count()
        report.append((table, int(counts.get(table, 0)), int(total)))
    return spark.createDataFrame(report, "table string, rows_loaded bigint, rows_total bigint")

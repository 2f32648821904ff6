"""Publishing several tables at once.

Every release is loaded into typed tables of its own.  Readers use views that
show the release named last in one small table, so adding a row there switches
all of them together.  Until then, and if a load fails, they see the release
before.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from routeweather import schemas
from routeweather.sinks import warehouse

# The table that names the releases, and what follows a table's name for its rows of all releases.
PUBLISHED, VERSIONS = "published", "_releases"


def create_release_views(spark: SparkSession, namespace: str) -> None:
    """Create the readers' views and what stands behind them, if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.{PUBLISHED} (release BIGINT) USING parquet")
    for table in schemas.LOAD_ORDER:
        ddl = schemas.WAREHOUSE_DDL[table]
        versions = f"`{namespace}`.`{table}{VERSIONS}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {versions} ({ddl}, release BIGINT) USING parquet PARTITIONED BY (release)")
        columns = ", ".join(f"`{name}`" for name in StructType.fromDDL(ddl).names)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{table}` AS SELECT {columns} FROM {versions} "
            f"WHERE release = (SELECT max(release) FROM `{namespace}`.{PUBLISHED})"
        )


def current_release(spark: SparkSession, namespace: str) -> int | None:
    """The release that readers see; None before the first."""
    return spark.sql(f"SELECT max(release) FROM `{namespace}`.{PUBLISHED}").first()[0]


def _location(spark: SparkSession, namespace: str, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{table}`")
    return described.where("col_name = 'Location'").first()[1]


def publish_release(
    spark: SparkSession,
    staging_root: str,
    namespace: str,
    tables: tuple[str, ...] = tuple(schemas.LOAD_ORDER),
    load: Callable[..., None] = warehouse.load_staged,
) -> int:
    """Replace the published tables by the staged ones, all at once; returns the release's number.

    All staged tables are checked before the first is loaded.  `tables` are those
    that have been staged; the others are empty in this release.  If anything fails,
    what has been loaded is dropped and readers keep the old release.  Earlier
    releases stay readable in `<table>_releases` until they are dropped.
    """
    create_release_views(spark, namespace)
    warehouse.validate_staged(spark, staging_root, tables)
    release = time.time_ns() // 1000
    own = f"{namespace}_release_{release}"
    root = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    warehouse.create_namespace(spark, own, f"{root}/release-{release}")
    try:
        warehouse.create_tables(spark, own)
        for table in schemas.LOAD_ORDER:
            if table in tables:
                load(spark, staging_root, own, table)
        for table in schemas.LOAD_ORDER:
            spark.sql(
                f"ALTER TABLE `{namespace}`.`{table}{VERSIONS}` ADD PARTITION (release = {release}) "
                f"LOCATION '{_location(spark, own, table)}'"
            )
        spark.sql(f"INSERT INTO `{namespace}`.{PUBLISHED} SELECT {release}L")
    except BaseException:
        drop_release(spark, namespace, release)
        raise
    return release


def drop_release(spark: SparkSession, namespace: str, release: int) -> None:
    """Drop the tables of a release that isn't published, or is no longer needed."""
    if release == current_release(spark, namespace):
        raise ValueError(f"release {release} is the published one")
    for table in schemas.LOAD_ORDER:
        spark.sql(f"ALTER TABLE `{namespace}`.`{table}{VERSIONS}` DROP IF EXISTS PARTITION (release = {release})")
    own = f"{namespace}_release_{release}"
    warehouse.drop_tables(spark, own)
    spark.sql(f"DROP DATABASE IF EXISTS `{own}`")

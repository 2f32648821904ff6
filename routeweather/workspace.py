"""Shared working storage for jobs that write intermediate tables.

Jobs that stage, publish or checkpoint write under the folder the cluster
names in `spark.checkpoint.dir`, which must be storage every executor can
reach.  When the session names none (a local session, as in tests), a
folder under the session's warehouse directory is used and registered as
the checkpoint directory.  Each run takes a fresh, uniquely named
sub-folder, so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK = "_routeweather_work"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK}"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder path under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

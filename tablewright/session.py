"""Spark session settings and the shared folder where jobs store their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps carry no zone),
# adaptive execution for runtime re-planning and skew splitting, and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tablewright",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job tables.

    Jobs store their tables and progress logs below it so that every executor
    can read them and a lost executor loses nothing. A cluster must name it
    (``spark.checkpoint.dir``); only a single-machine ``local`` session gets a
    fresh folder of its own when none is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tablewright-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to store tables"
        )
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/tablewright/{name}-{uuid.uuid4().hex[:12]}"

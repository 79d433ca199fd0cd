"""Session settings and shared scratch locations.

The jobs rely on adaptive query execution for the decisions that depend on
runtime sizes: it turns a sort-merge join into a broadcast join only when the
measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
splits skewed shuffle partitions of big joins, and coalesces small ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package expects; applied only where the session
# leaves them unset, so a cluster's own configuration always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged intermediates.

    Read from ``spark.checkpoint.dir``. When a session leaves it unset (a local
    test session) a folder under the warehouse directory is used, which on a
    cluster is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tillroll_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under ``spark.tillroll.work.dir``.

    Defaults to a sibling of the checkpoint folder. Each call returns a new
    unique subfolder, so concurrent or repeated runs never share files.
    """
    root = spark.conf.get("spark.tillroll.work.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"

"""Session helpers: a local session for tests and tools, and the shared
work folder that checkpoints, snapshots and stream state live in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "shelfwise-work"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shelfwise", driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the submit command supplies the master and the cluster-wide
    settings; this helper is meant for local runs and tests.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is.  Only a local run without one gets a
    folder under the warehouse directory; elsewhere that folder may be on one
    machine alone, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the warehouse that later sessions find again."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfwise/{purpose}"


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work area for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{WORK_SUBDIR}/{purpose}-{uuid.uuid4().hex[:12]}"

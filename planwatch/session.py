"""Spark session setup and the shared folder that holds stored results and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "planwatch",
                  extra: dict | None = None) -> SparkSession:
    """A session configured for the audit jobs.

    AQE re-plans joins from runtime sizes (small aggregates become broadcast
    joins only when they are measured below the threshold), coalesces small
    shuffle partitions and splits skewed ones. Time is UTC so that day
    boundaries do not depend on the machine.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop),
    the session's checkpoint folder serves, a new private one if it has none. On
    a cluster the setting must name shared storage; a machine-local folder would
    be lost with its executor, so this raises instead of guessing.
    """
    context = spark.sparkContext
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="planwatch-"))
        return context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")

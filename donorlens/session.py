"""Spark session settings and the shared work folder.

Jobs that store tables (reports, quarantines, streaming sinks and their
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which on
a cluster is shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces partitions from runtime sizes, and splits skewed join
# partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "donorlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, from ``spark.checkpoint.dir``.

    On a cluster the setting is required.  In local mode, where Spark's driver is
    the only machine, an unset value is replaced by a fresh temporary folder
    that is then recorded in the session for later calls.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; stored tables go below it"
            )
        root = tempfile.mkdtemp(prefix="donorlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return os.path.join(checkpoint_root(spark), "donorlens", job, uuid.uuid4().hex)

"""Spark session settings and the shared work folder.

Jobs that persist output (prediction tables, checkpoints, saved models) write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
on a cluster. Only when it is unset (a laptop, a test) do we create a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "logsift",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are designed for.

    Adaptive execution re-plans joins and partition counts at run time, skew-join handling
    splits hot keys, and the session time zone is UTC because all stored times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    A private local folder is created only for a local master (a laptop, a test); on a
    cluster an unset ``spark.checkpoint.dir`` is an error, since executors cannot share a
    machine-local folder.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="logsift-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "logsift", job, uuid.uuid4().hex)

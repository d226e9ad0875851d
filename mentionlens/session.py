"""Session helpers: time zone, and the shared folder that jobs write into.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; jobs read it from the session. Only when it is
unset (a laptop or a test) do we make one of our own and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "mentionlens.output.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so timestamps render and parse as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _get_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset on a
    single machine, a fresh local folder is created and registered; on a
    cluster that would scatter files over the executors, so it is an error.
    """
    path = _get_conf(spark, "spark.checkpoint.dir")
    if not path:
        path = spark.sparkContext.getCheckpointDir()
        if path:
            # The context reports its own subfolder; its parent is the root.
            path = os.path.dirname(path.rstrip("/"))
    if not path:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="mentionlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job, under the shared folder.

    ``mentionlens.output.dir`` overrides the root. Each call returns a path
    that did not exist before, so jobs never touch earlier runs' files.
    """
    return f"{_output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The output folder of a job over one input folder, the same for every
    run: a rerun replaces its output, and stores and streams go on from there."""
    return f"{_output_root(spark)}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def _output_root(spark: SparkSession) -> str:
    root = _get_conf(spark, OUTPUT_DIR_CONF) or os.path.join(shared_dir(spark), "runs")
    return root.rstrip("/")

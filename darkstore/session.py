"""Spark session settings and the shared work folder.

Every job in this package is plain DataFrame code; the session only pins the
settings the results depend on (UTC session time zone, ANSI arithmetic) and the
ones that matter at scale (adaptive execution, skew-join splitting).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. The time zone matters: timestamps are zoneless
# UTC and local business time is derived with a fixed offset, never a zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "darkstore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A reused session keeps its own values; pin the ones results depend on.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, job state and tables written by the jobs live under it, so
    they survive the loss of any executor. The setting is required: a
    machine-local temporary folder would not be visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/darkstore/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps what it has done with ``source``, the same in every run."""
    return f"{shared_dir(spark)}/darkstore/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"

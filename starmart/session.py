"""Spark session defaults and the shared storage folder.

Jobs that publish tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library reads it from the session and never invents a machine-local one
there.  Only a local-mode session with no setting gets a fresh folder under
the system temporary directory, which is what tests and single-machine runs
use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the workload: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, and splits skewed join partitions
# (a passenger account or a shuttle route can hold a large share of the
# tickets).  Dates are civil dates, so the time zone is pinned.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given.  Size ``spark.sql.shuffle.partitions`` so that one shuffle
    partition of the ticket table fits an executor's memory; adaptive
    execution coalesces the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the session runs in local mode, a new folder is
    made under the temporary directory and set as the checkpoint directory.
    On a cluster with no setting this raises, because a machine-local folder
    would not be shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that every "
            "executor can reach")
    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run."""
    base = shared_dir(spark)
    return join_path(base, f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/`` whether ``base`` is a URI or a local path."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out

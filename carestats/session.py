"""Session helpers: a configured session for command-line runs, and the shared
working folder where jobs write their outputs and cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "carestats", **conf: str) -> SparkSession:
    """A session with adaptive execution on, for command-line use and tests.

    Adaptive query execution re-plans joins at run time (broadcasting a side
    only once its measured size is below the threshold), coalesces small
    shuffle partitions and splits skewed ones.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster for job outputs and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh folder of its own; on a cluster
    an unset checkpoint folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carestats-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: nothing is ever written over."""
    root = (output_dir or f"{work_dir(spark)}/carestats").rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"

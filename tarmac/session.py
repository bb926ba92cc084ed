"""Session helpers: the shared work folder and a session for local runs.

Jobs that write tables (fact loads, batch results, model files, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes a written table with it.  Only when a session has no
checkpoint folder at all (a laptop or a test run) is a fresh one created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_local_session(app_name: str = "tarmac", cores: int | str = "*") -> SparkSession:
    """A local session with the settings the package is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tarmac-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The folder that holds the checkpoint folders of all applications, for what outlives one of them."""
    own = checkpoint_root(spark).removeprefix("file:").rstrip("/")
    return os.path.dirname(own)  # Spark gives each application a folder below the configured one


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    root = checkpoint_root(spark).removeprefix("file:")
    return os.path.join(root, "tarmac", job, uuid.uuid4().hex[:12])

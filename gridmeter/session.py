"""Session helpers: a tuned SparkSession and locations for job output.

Jobs that write tables or keep streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "gridmeter", master: str | None = None, **conf) -> SparkSession:
    """A SparkSession with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When it is unset and Spark runs in local mode, a new temporary folder
    is made and set as the checkpoint folder; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="gridmeter-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_location(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridmeter/{job}/{uuid.uuid4().hex}"

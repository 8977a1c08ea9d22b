"""Spark session helpers.

Jobs need a shared folder for checkpoints, model pairs and streaming state.
On a cluster that folder is the one named by `spark.checkpoint.dir`; jobs read
it from the session. Only a single-machine session without that setting gets a
temporary folder of its own, with a warning.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of a plan are removed once the plan is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs several
    # driver round trips per expression; the jobs build plans from hundreds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "matchcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # A single-machine session has no cluster folder; its own temporary
        # folder is shared by every task of the session.
        found = tempfile.mkdtemp(prefix="matchcast-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir is not set; using %s", found)
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every "
            "executor can reach before running this job")
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, inside the shared folder."""
    return f"{shared_dir(spark)}/matchcast/{job}/{uuid.uuid4().hex}"

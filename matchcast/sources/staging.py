"""Materialising intermediate tables in the shared folder.

A job that reuses a plan's result several times, or overwrites the table it
read from, writes the result once as Parquet and reads it back. That cuts the
lineage (a lost executor recomputes from the written files, not from the
landed feed) and survives executor loss, unlike caching on executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a fresh subfolder of `folder` and return a scan of it."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

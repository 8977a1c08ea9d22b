"""Listing of stored crest files.

Stored crests live in a folder tree; Spark's binaryFile source lists them
with path, modification time and size. Only those columns are selected, so
file contents are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_assets(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files under `folder` matching `pattern`, shaped like the asset listing table."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").load(folder))
    return listed.select("path", F.col("modificationTime").alias("modification_time"),
                         F.col("length").cast("long").alias("length"))

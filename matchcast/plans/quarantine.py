"""Validation job: set aside landed rows with unusable dates or scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.quarantine import split_quarantine
from matchcast.settings import RunSettings
from matchcast.sources.tables import read_schedule


@dataclass
class QuarantineRun:
    quarantined: DataFrame
    passed: DataFrame


def schedule_quarantine(spark: SparkSession, base_dir: str, out_dir: str,
                        settings: RunSettings) -> QuarantineRun:
    """Write quarantined rows with their reason; pass every other row on unchanged."""
    bad, good = split_quarantine(read_schedule(spark, base_dir), settings)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good.write.mode("overwrite").parquet(f"{out_dir}/passed")
    return QuarantineRun(spark.read.parquet(f"{out_dir}/quarantine"),
                         spark.read.parquet(f"{out_dir}/passed"))

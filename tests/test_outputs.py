"""Written tables, the landed feed's columns, and runs that fail, on small rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from matchcast.sources.tables import read_schedule


@pytest.mark.parametrize("xg_first", [True, False])
def test_a_file_without_xg_leaves_the_others_alone(spark, scratch, xg_first):
    folder = f"{scratch}/schedule_raw.parquet"
    full = spark.range(3).select(F.col("id").alias("match_id"), F.lit(1.5).alias("home_xg"), F.lit(0.5).alias("away_xg"))
    for frame in (full, full.drop("away_xg")) if xg_first else (full.drop("away_xg"), full):
        frame.coalesce(1).write.mode("append").parquet(folder)
    rows = read_schedule(spark, scratch)
    assert (rows.count(), rows.filter("away_xg is not null").count()) == (6, 3)

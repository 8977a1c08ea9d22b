"""Crest job: map every team of the feed to a crest and store the chosen image.

Names resolve against the crest dictionary (exact, then containment); the
primary URL and the team's fallbacks are tried in order and the first URL
with a valid fetched payload is chosen. Chosen images are stored as a table
keyed by team name, and the run reports how many teams were downloaded,
failed or unmapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.payloads import payload_is_valid
from matchcast.operators.crests import crest_choices
from matchcast.operators.matches import distinct_team_names
from matchcast.sources.tables import read_schedule, read_table


@dataclass
class CrestRun:
    choices: DataFrame
    counts: DataFrame
    store_path: str


def crest_refresh(spark: SparkSession, base_dir: str, out_dir: str) -> CrestRun:
    raw = read_schedule(spark, base_dir)
    directory = read_table(spark, base_dir, "crest_directory")
    fallbacks = read_table(spark, base_dir, "crest_fallbacks")
    payloads = read_table(spark, base_dir, "crest_payloads")
    choices = crest_choices(distinct_team_names(raw), directory, fallbacks, payloads)
    choices_path = f"{out_dir}/choices"
    choices.write.mode("overwrite").parquet(choices_path)
    choices = spark.read.parquet(choices_path)
    newest_valid = (payloads.filter(payload_is_valid(F.col("url"), F.col("content")))
                    .groupBy("url").agg(F.max_by(F.struct("fetched_at", "content"),
                                                 F.col("fetched_at")).alias("p"))
                    .select(F.col("url").alias("chosen_url"), F.col("p.content").alias("content")))
    store = (choices.filter(F.col("status") == "downloaded")
             .join(newest_valid, "chosen_url")
             .select("team", "chosen_url", "content"))
    store_path = f"{out_dir}/crests"
    store.write.mode("overwrite").parquet(store_path)
    counts = choices.groupBy("status").agg(F.count(F.lit(1)).alias("teams"))
    return CrestRun(choices, counts, store_path)

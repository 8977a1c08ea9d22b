"""Projection job: this season's projected final table per league.

Actual current-season results plus each fixture's likeliest scoreline from its
latest logged prediction, aggregated and ranked, written partitioned by league
so a run replaces the leagues it projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.matches import current_matches, fixtures_of
from matchcast.operators.predictions import fixture_scorelines
from matchcast.operators.standings import COUNTER_COLUMNS, projected_table
from matchcast.settings import RunSettings
from matchcast.sources.sinks import read_written, write_by_league
from matchcast.sources.tables import read_schedule, read_table

TABLE_COLUMNS = ("league", "Pos", "Team", *COUNTER_COLUMNS)


def projected_tables(spark: SparkSession, base_dir: str, settings: RunSettings) -> DataFrame:
    matches = current_matches(read_schedule(spark, base_dir), settings)
    lines = fixture_scorelines(fixtures_of(matches), read_table(spark, base_dir, "prediction_log"))
    return projected_table(matches, lines, settings)


def write_projected_table(spark: SparkSession, base_dir: str, out_dir: str,
                          settings: RunSettings) -> DataFrame:
    """Write the projected tables per league and return what was written."""
    tables = projected_tables(spark, base_dir, settings).select(*TABLE_COLUMNS)
    return read_written(tables, write_by_league(tables, f"{out_dir}/projected_table"))

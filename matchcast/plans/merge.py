"""Daily merge: fold each fetch day of the landed feed into a match table.

Each UTC day's latest row of every match is parsed and appended; the match table is
the row with the greatest fetched_at per match_id over all days. A day's merge
thus costs as much as the day landed, however large the table is, and a match may
change its season, league or names. A backlog of days is appended by one job. The last
merged day stays open: the next merge takes what has landed for it since.

Rows lie in one folder, the table's generation. After `compact_after` merges the current rows
are written to a new generation, one for each match. Each merge ends with a progress
record that names the last day and the generation; the newest record holds. So a merge or
compaction that stops midway leaves the table as it was or with equal rows twice, which
change nothing. Earlier generations stay until they are deleted from outside.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.parsing import utc_day
from matchcast.operators.matches import latest_versions, parse_matches
from matchcast.settings import RunSettings
from matchcast.sources.tables import read_output

MERGED_COLUMNS = ("match_id", "league", "season_start", "datetime", "home_team", "away_team",
                  "home_goals", "away_goals", "home_xg", "away_xg", "notes", "fetched_at")
SOURCE_COLUMNS = ("league", "season", "date", "score", "home_team", "away_team", "home_xg",
                  "away_xg", "notes", "fetched_at")
PROGRESS = "_merged_through"
PROGRESS_SCHEMA = "step bigint, day date, generation string, merges int"
TABLE_SCHEMA = """match_id bigint, league string, season_start int, datetime timestamp, home_team string,
    away_team string, home_goals int, away_goals int, home_xg double, away_xg double, notes string,
    fetched_at timestamp"""


def progress(spark: SparkSession, table: str) -> Row:
    """The newest progress record; before the first merge, one without a day."""
    found = read_output(spark, f"{table}/{PROGRESS}", PROGRESS_SCHEMA, required=False)
    return found.orderBy(F.desc("step")).first() or Row(step=0, day=None, generation="first", merges=0)


def record(spark: SparkSession, table: str, *values) -> None:
    spark.createDataFrame([values], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{PROGRESS}")


def pending_days(raw: DataFrame, after: dt.date | None) -> list[dt.date]:
    """Fetch days not merged yet, oldest first (one entry per calendar day)."""
    days = raw.select(utc_day(F.col("fetched_at")).alias("d")).distinct()
    if after is not None:
        days = days.filter(F.col("d") > F.lit(after))
    return [r["d"] for r in days.orderBy("d").collect()]


def _day_start(day: dt.date):
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def fetched_between(first: dt.date, last: dt.date):
    """Rows fetched on UTC days first..last, as a range on fetched_at that
    reaches the Parquet scan."""
    return ((F.col("fetched_at") >= _day_start(first))
            & (F.col("fetched_at") < _day_start(last + dt.timedelta(days=1))))


def write_days(rows: DataFrame, table: str, settings: RunSettings) -> None:
    """Append each day's latest row per match."""
    daily = rows.filter(F.col("match_id").isNotNull()).groupBy(
        "match_id", utc_day(F.col("fetched_at"))).agg(
        F.max_by(F.struct(*SOURCE_COLUMNS), F.col("fetched_at")).alias("v"))
    parsed = parse_matches(daily.select("match_id", "v.*"), settings)
    generation = progress(rows.sparkSession, table).generation
    parsed.select(*MERGED_COLUMNS).write.mode("append").parquet(f"{table}/{generation}")


def landed_since(spark: SparkSession, raw: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Rows of a merged day that are newer than what the table holds of their match."""
    held = read_match_table(spark, table).select("match_id", F.col("fetched_at").alias("_held"))
    return raw.filter(fetched_between(day, day)).join(held, "match_id", "left").filter(
        F.col("_held").isNull() | (F.col("fetched_at") > F.col("_held"))).drop("_held")


def merge_days(spark: SparkSession, raw: DataFrame, table: str, settings: RunSettings,
               compact_after: int = 30) -> int:
    """Merge every pending fetch day into `table`; returns the number of days with new rows."""
    last = progress(spark, table)
    days = pending_days(raw, last.day)
    if days:
        write_days(raw.filter(fetched_between(days[0], days[-1])), table, settings)
    elif last.day is None:
        write_days(raw.limit(0), table, settings)
    late = landed_since(spark, raw, table, last.day) if last.day else raw.limit(0)
    n_late = int(not late.isEmpty())
    if n_late:
        write_days(late, table, settings)
    if not days and not n_late:
        return 0
    day, merges, generation = days[-1] if days else last.day, last.merges + 1, last.generation
    if merges >= compact_after:
        generation, merges = compacted(spark, table), 0
    record(spark, table, last.step + 1, day, generation, merges)
    return len(days) + n_late


def compacted(spark: SparkSession, table: str) -> str:
    """Write the current rows, one per match, as a new generation; returns its name."""
    generation = uuid.uuid4().hex
    read_match_table(spark, table).write.parquet(f"{table}/{generation}")
    return generation


def read_match_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per match_id: the latest over all merged days."""
    stored = read_output(spark, f"{table}/{progress(spark, table).generation}", TABLE_SCHEMA)
    return latest_versions(stored, MERGED_COLUMNS).select(*MERGED_COLUMNS)

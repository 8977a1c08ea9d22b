"""History of the schedule feed: every version of a match with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.sources.schemas import SCHEDULE_RAW

FACTS = [c for c in SCHEDULE_RAW.fieldNames() if c not in ("match_id", "fetched_at")]


def schedule_history(raw: DataFrame) -> DataFrame:
    """One row per match and version, numbered from 1, with valid_from and valid_to.

    A version starts at the first fetch of a match and wherever a fetch differs from the one
    before it; going back to earlier values starts a new one. The last version has no
    valid_to. Repeated landings are merged before the shuffle, so a match has one row per
    fetch however often it landed.
    """
    fetches = raw.groupBy("match_id", "fetched_at").agg(F.first(F.struct(*FACTS)).alias("facts"))
    in_order = Window.partitionBy("match_id").orderBy("fetched_at")
    # A previous fetch is never a null struct, so the first fetch always differs.
    starts = fetches.withColumn("before", F.lag("facts").over(in_order)).filter(
        ~F.col("facts").eqNullSafe(F.col("before")))
    return starts.select(
        "match_id", F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), "facts.*")


def schedule_as_of(history: DataFrame, moment) -> DataFrame:
    """The versions that held at `moment` (a timestamp column or value)."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


# DuckDB statement of the history.
SCHEDULE_HISTORY_SQL = f"""
WITH fetches AS (SELECT DISTINCT * FROM schedule_raw),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in FACTS)} AS starts
  FROM fetches WINDOW w AS (PARTITION BY match_id ORDER BY fetched_at))
SELECT match_id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, {", ".join(FACTS)}
FROM marked WHERE starts WINDOW w AS (PARTITION BY match_id ORDER BY fetched_at)"""

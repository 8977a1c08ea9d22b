"""Current matches: the latest landed version of each match, parsed and split.

The feed lands a match many times (earlier fetches without a score, wrong
scores later corrected, the same fetch twice). Every job starts from one row
per match_id, the version with the greatest fetched_at. That reduction is a
hash aggregation on match_id with a map-side partial step, so repeated
landings collapse before the shuffle and no key can grow hot: a match id only
ever has a handful of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.parsing import goals_from_score, kickoff_from_date
from matchcast.functions.season import (season_code, season_code_ranges, season_label,
                                        season_start_from_code, season_start_from_time)
from matchcast.settings import RunSettings

# Columns of the feed that the match tables carry.
MATCH_SOURCE_COLUMNS = ("league", "season", "date", "score", "home_team", "away_team",
                        "home_xg", "away_xg", "fetched_at")

# Columns of the parsed current-match table, in order.
MATCH_COLUMNS = ("match_id", "league", "season_start", "datetime", "home_team", "away_team",
                 "home_goals", "away_goals", "home_xg", "away_xg", "is_result")


def latest_versions(raw: DataFrame, columns: tuple[str, ...] | None = None,
                    count_landed: bool = False) -> DataFrame:
    """One row per match_id: its version with the greatest fetched_at.

    Versions equal in match_id and fetched_at are identical, so ties do not
    matter. Only `columns` (default: all) travel through the shuffle. With
    count_landed, the same aggregation also counts every landed row of the
    match as `landed_rows`.
    """
    keep = list(dict.fromkeys(c for c in (columns or raw.columns) if c != "match_id"))
    if "fetched_at" not in keep:
        keep.append("fetched_at")
    # match_id is never null in the feed; stating it here keeps every use of
    # this plan identical (joins on match_id would otherwise push the check
    # into some branches only), so Spark reuses one shuffle for all of them.
    aggs = [F.max_by(F.struct(*keep), F.col("fetched_at")).alias("v")]
    if count_landed:
        aggs.append(F.count(F.lit(1)).alias("landed_rows"))
    latest = raw.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(*aggs)
    return latest.select("match_id", *[F.col("v")[c].alias(c) for c in keep],
                         *(["landed_rows"] if count_landed else []))


def result_cutoff(settings: RunSettings) -> Column:
    """Kickoffs strictly before this instant can be results."""
    return as_of_instant(settings) - F.make_dt_interval(F.lit(0), F.lit(settings.result_buffer_hours))


def as_of_instant(settings: RunSettings) -> Column:
    """as_of as a timestamp literal, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(settings.as_of_epoch_seconds))


def parse_matches(versions: DataFrame, settings: RunSettings) -> DataFrame:
    """Add kickoff, goals, season start and the result flag to feed rows.

    A row is a result when both goals parse and its kickoff lies strictly
    before as_of minus the buffer; everything else, including a null kickoff,
    a postponed or abandoned match and a future match carrying a score by
    mistake, is a fixture. The flag is never null, so every row lands in
    exactly one class.
    """
    home, away = goals_from_score(F.col("score"))
    parsed = versions.withColumns({
        "datetime": kickoff_from_date(F.col("date")),
        "home_goals": home,
        "away_goals": away,
        "season_start": season_start_from_code(F.col("season")),
    })
    played = (F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
              & (F.col("datetime") < result_cutoff(settings)))
    return parsed.withColumn("is_result", F.coalesce(played, F.lit(False)))


def current_matches(raw: DataFrame, settings: RunSettings,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """The parsed latest version of every match (MATCH_COLUMNS plus `extra`)."""
    versions = latest_versions(raw, MATCH_SOURCE_COLUMNS + tuple(extra))
    return parse_matches(versions, settings).select(
        *MATCH_COLUMNS, *[c for c in extra if c not in MATCH_COLUMNS])


def results_of(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("is_result"))


def fixtures_of(matches: DataFrame) -> DataFrame:
    return matches.filter(~F.col("is_result"))


def current_season(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Matches of the season that holds as_of, by the feed's season code."""
    return matches.filter(F.col("season_start") == F.lit(settings.current_season))


def ingest_schedule(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Feed rows of the chosen leagues and seasons, with season_start added.

    Nothing is parsed or deduplicated. The filters touch stored columns only,
    so they reach the Parquet scan; the season range is also stated on the
    stored code so row groups outside it can be skipped.
    """
    start = season_start_from_code(F.col("season"))
    selected = raw
    if settings.league_filter is not None:
        selected = selected.filter(F.col("league").isin(list(settings.league_filter)))
    stored = F.lit(False)
    for lo, hi in season_code_ranges(settings.first_season, settings.current_season):
        stored = stored | F.col("season").between(lo, hi)
    selected = selected.filter(stored).withColumn("season_start", start).filter(
        F.col("season_start").between(settings.first_season, settings.current_season))
    return selected


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when `df` is empty; reads at most one row to decide."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows selected")
    return df


def split_flags(matches: DataFrame) -> DataFrame:
    return matches.select("match_id", "league", "is_result")


def season_calendar(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Season start, code and label from each current match's kickoff.

    feed_agrees tells whether the feed's stored season code names the same
    season as the kickoff date does.
    """
    versions = latest_versions(raw, ("season", "date"))
    dated = versions.withColumn("datetime", kickoff_from_date(F.col("date"))).filter(
        F.col("datetime").isNotNull())
    start = season_start_from_time(F.col("datetime"))
    return dated.select(
        "match_id",
        start.alias("season_start"),
        season_code(start).alias("season_code"),
        season_label(start).alias("season_label"),
        (season_code(start) == F.col("season")).alias("feed_agrees"),
    )


def match_features(results: DataFrame) -> DataFrame:
    """Model inputs per result: both xG, their difference and a home term."""
    return results.select(
        "match_id", "home_xg", "away_xg",
        (F.col("home_xg") - F.col("away_xg")).alias("xg_diff"),
        F.lit(1.0).alias("home_adv"),
        "home_goals", "away_goals",
    )


def team_sides(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one from each team's side, from a single scan.

    goals and xG become for and against; `extra` columns are carried as is.
    """
    def side(venue: str, us: str, them: str) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{us}_team").alias("team"),
            F.col(f"{them}_team").alias("opponent"),
            F.col(f"{us}_goals").alias("goals_for"),
            F.col(f"{them}_goals").alias("goals_against"),
            F.col(f"{us}_xg").alias("xg_for"),
            F.col(f"{them}_xg").alias("xg_against"),
        )
    return matches.select(
        "match_id", "league", "season_start", "datetime", *extra,
        F.inline(F.array(side("home", "home", "away"), side("away", "away", "home"))),
    )


def team_appearances(results: DataFrame) -> DataFrame:
    return team_sides(results)


def distinct_team_names(*frames: DataFrame) -> DataFrame:
    """Distinct team names over home and away columns of the given tables.

    Names compare exactly: case, trailing spaces and Unicode composition all
    make different names.
    """
    names = None
    for frame in frames:
        sides = frame.select(F.explode(F.array("home_team", "away_team")).alias("team"))
        names = sides if names is None else names.unionByName(sides)
    return names.distinct()


def _as_of_sql(settings: RunSettings) -> str:
    return settings.as_of_datetime.strftime("%Y-%m-%d %H:%M:%S")


# DuckDB statement of the current-match table, as common table expressions
# ending in `matches`; the reference SQL of every match report builds on it.
CURRENT_MATCHES_CTE = f"""
latest AS (
  SELECT * FROM schedule_raw
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
split_text AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) END AS kickoff,
    CASE WHEN strpos(score, '–') > 0 THEN trim(left(score, strpos(score, '–') - 1), ' ')
         ELSE trim(score, ' ') END AS home_side,
    CASE WHEN strpos(score, '–') > 0 THEN trim(substr(score, strpos(score, '–') + 1), ' ')
         END AS away_side
  FROM latest
),
typed AS (
  SELECT match_id, league,
    CASE WHEN season // 100 >= 90 THEN 1900 + season // 100 ELSE 2000 + season // 100 END
      AS season_start,
    kickoff AS datetime, home_team, away_team,
    CASE WHEN regexp_full_match(home_side, '[0-9]+') THEN TRY_CAST(home_side AS INTEGER) END
      AS home_goals,
    CASE WHEN regexp_full_match(away_side, '[0-9]+') THEN TRY_CAST(away_side AS INTEGER) END
      AS away_goals,
    home_xg, away_xg, season, date, score, fetched_at
  FROM split_text
),
matches AS (
  SELECT *, coalesce(home_goals IS NOT NULL AND away_goals IS NOT NULL
      AND datetime < TIMESTAMP '{_as_of_sql(RunSettings())}' - INTERVAL 6 HOUR, false) AS is_result
  FROM typed
)"""

PARSED_SCHEDULE_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, datetime, home_goals, away_goals FROM matches"""

SPLIT_SCHEDULE_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, league, is_result FROM matches"""

CURRENT_SEASON_MATCHES_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, league, datetime, home_team, away_team, home_goals, away_goals, is_result
FROM matches WHERE season_start = {RunSettings().current_season}"""

MATCH_FEATURES_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, home_xg, away_xg, home_xg - away_xg AS xg_diff, 1.0 AS home_adv,
       home_goals, away_goals
FROM matches WHERE is_result"""

TEAM_APPEARANCES_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, league, season_start, datetime, 'home' AS venue, home_team AS team,
       away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against,
       home_xg AS xg_for, away_xg AS xg_against
FROM matches WHERE is_result
UNION ALL
SELECT match_id, league, season_start, datetime, 'away', away_team, home_team, away_goals,
       home_goals, away_xg, home_xg
FROM matches WHERE is_result"""

DISTINCT_TEAMS_SQL = """
SELECT DISTINCT team FROM (
  SELECT home_team AS team FROM schedule_raw UNION ALL SELECT away_team FROM schedule_raw
  UNION ALL SELECT home_team FROM prediction_log UNION ALL SELECT away_team FROM prediction_log)"""

SEASON_CALENDAR_SQL = f"""WITH {CURRENT_MATCHES_CTE},
dated AS (
  SELECT match_id, season,
    CASE WHEN month(datetime) >= 8 THEN year(datetime) ELSE year(datetime) - 1 END AS y
  FROM matches WHERE datetime IS NOT NULL)
SELECT match_id, y AS season_start, (y % 100) * 100 + (y + 1) % 100 AS season_code,
       CAST(y AS VARCHAR) || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season_label,
       (y % 100) * 100 + (y + 1) % 100 = season AS feed_agrees
FROM dated"""

LATEST_VERSIONS_SQL = """
SELECT match_id, league, season, week, day, date, time, home_team, home_xg, score, away_xg,
       away_team, attendance, venue, referee, notes, fetched_at
FROM schedule_raw
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1"""

INGESTED_SCHEDULE_SQL = f"""
SELECT *, CASE WHEN season // 100 >= 90 THEN 1900 + season // 100 ELSE 2000 + season // 100 END
  AS season_start
FROM schedule_raw
WHERE (CASE WHEN season // 100 >= 90 THEN 1900 + season // 100 ELSE 2000 + season // 100 END)
  BETWEEN {RunSettings().first_season} AND {RunSettings().current_season}"""

STORED_RESULTS_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, league, season_start, datetime, home_team, away_team, home_goals, away_goals, home_xg, away_xg
FROM matches WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL"""

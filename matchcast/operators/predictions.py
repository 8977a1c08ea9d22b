"""Logged predictions: the latest per match, pre-match picks, derived outcomes.

The prediction log holds every run's prediction for every covered match. The
latest prediction of a match is one hash aggregation keyed by match_id (a
match has a handful of predictions, so no key grows hot); it is then joined
to matches on match_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.outcomes import (favourite, likely_outcome, likely_scoreline,
                                          outcome_probabilities)

PREDICTION_FIELDS = ("prediction_id", "run_at", "model_tag", "pred_home_goals", "pred_away_goals")


def distinct_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction_id; rows landed twice are identical."""
    return log.dropDuplicates(["prediction_id"])


def latest_predictions(log: DataFrame) -> DataFrame:
    """Per match_id, the prediction with the greatest run_at, then prediction_id.

    Columns: match_id, prediction_id, model_tag, run_at, ph, pa, usable.
    `usable` is false when either predicted value is null; such a latest
    prediction is not replaced by an older one.
    """
    latest = log.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.max_by(
        F.struct(*PREDICTION_FIELDS), F.struct("run_at", "prediction_id")).alias("p"))
    return latest.select(
        "match_id", F.col("p.prediction_id").alias("prediction_id"),
        F.col("p.model_tag").alias("model_tag"), F.col("p.run_at").alias("run_at"),
        F.col("p.pred_home_goals").alias("ph"), F.col("p.pred_away_goals").alias("pa"),
        (F.col("p.pred_home_goals").isNotNull() & F.col("p.pred_away_goals").isNotNull())
        .alias("usable"))


def usable_latest_predictions(log: DataFrame) -> DataFrame:
    return latest_predictions(log).filter("usable")


def pre_match_predictions(results: DataFrame, log: DataFrame) -> DataFrame:
    """Per result, the latest prediction made strictly before its kickoff.

    An equi-join on match_id followed by a per-match max_by: the as-of
    condition is a filter on the joined rows, so no range join is needed.
    Repeated log rows are collapsed first (a partial aggregation before the
    shuffle), so copies of one match's predictions never pile up in one task.
    """
    preds = distinct_predictions(log.select("match_id", *PREDICTION_FIELDS))
    joined = (results.select("match_id", "datetime")
              .join(preds, "match_id")
              .filter(F.col("run_at") < F.col("datetime")))
    picked = joined.groupBy("match_id").agg(F.max_by(
        F.struct(*PREDICTION_FIELDS), F.struct("run_at", "prediction_id")).alias("p"))
    return picked.select(
        "match_id", F.col("p.prediction_id").alias("prediction_id"),
        F.col("p.model_tag").alias("model_tag"),
        F.col("p.pred_home_goals").alias("ph"), F.col("p.pred_away_goals").alias("pa"))


def with_probabilities(df: DataFrame, ph: str = "ph", pa: str = "pa") -> DataFrame:
    prob_home, prob_draw, prob_away = outcome_probabilities(F.col(ph), F.col(pa))
    return df.withColumns({"prob_home": prob_home, "prob_draw": prob_draw,
                           "prob_away": prob_away})


def prediction_probabilities(log: DataFrame) -> DataFrame:
    """Outcome probabilities of every distinct logged prediction."""
    preds = with_probabilities(distinct_predictions(log), "pred_home_goals", "pred_away_goals")
    return preds.select("prediction_id", "match_id", "prob_home", "prob_draw", "prob_away")


def with_scoreline(df: DataFrame, ph: str = "ph", pa: str = "pa") -> DataFrame:
    """Add outcome and the likeliest whole-number score (home_goals, away_goals)."""
    probs = with_probabilities(df, ph, pa)
    outcome = likely_outcome(F.col("prob_home"), F.col("prob_draw"), F.col("prob_away"))
    probs = probs.withColumn("outcome", outcome)
    home, away = likely_scoreline(F.col(ph), F.col(pa), F.col("outcome"))
    return probs.withColumns({"home_goals": home, "away_goals": away})


def prediction_scorelines(log: DataFrame) -> DataFrame:
    """Likeliest outcome and scoreline of every distinct complete prediction."""
    preds = distinct_predictions(log).filter(
        F.col("pred_home_goals").isNotNull() & F.col("pred_away_goals").isNotNull())
    return (with_scoreline(preds, "pred_home_goals", "pred_away_goals")
            .select("prediction_id", "match_id", "outcome", "home_goals", "away_goals"))


def fixture_scorelines(fixtures: DataFrame, log: DataFrame) -> DataFrame:
    """Likeliest scoreline of each fixture from its latest usable prediction."""
    preds = usable_latest_predictions(log).select("match_id", "ph", "pa")
    keyed = fixtures.select("match_id").join(preds, "match_id")
    return with_scoreline(keyed).select("match_id", "home_goals", "away_goals")


def prediction_favourites(log: DataFrame) -> DataFrame:
    """Favourite side (or 'Draw') and its percentage for every distinct prediction."""
    preds = with_probabilities(distinct_predictions(log), "pred_home_goals", "pred_away_goals")
    name, pct = favourite(F.col("home_team"), F.col("away_team"), F.col("prob_home"),
                          F.col("prob_draw"), F.col("prob_away"))
    return preds.select("prediction_id", "match_id", name.alias("favourite"), pct.alias("pct"))


# DuckDB statements of the latest usable prediction per match (`latest_pred`,
# columns match_id, ph, pa) and of the outcome probabilities of columns ph, pa.
LATEST_PREDICTION_CTE = """
latest_pred AS (
  SELECT match_id, pred_home_goals AS ph, pred_away_goals AS pa FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY run_at DESC, prediction_id DESC) = 1
)"""

PROBABILITY_COLUMNS_SQL = """
  CASE WHEN ph IS NULL OR pa IS NULL THEN NULL WHEN abs(ph - pa) <= 0.5 THEN 0.33::DOUBLE
       WHEN ph - pa > 0 THEN 0.6::DOUBLE + least(0.3::DOUBLE, (abs(ph - pa) - 0.5::DOUBLE) * 0.2::DOUBLE)
       ELSE 1.0::DOUBLE - (0.6::DOUBLE + least(0.3::DOUBLE, (abs(ph - pa) - 0.5::DOUBLE) * 0.2::DOUBLE))
            - greatest(0.1::DOUBLE, 0.3::DOUBLE - (abs(ph - pa) - 0.5::DOUBLE) * 0.15::DOUBLE) END AS prob_home,
  CASE WHEN ph IS NULL OR pa IS NULL THEN NULL WHEN abs(ph - pa) <= 0.5 THEN 0.35::DOUBLE
       ELSE greatest(0.1::DOUBLE, 0.3::DOUBLE - (abs(ph - pa) - 0.5::DOUBLE) * 0.15::DOUBLE) END AS prob_draw,
  CASE WHEN ph IS NULL OR pa IS NULL THEN NULL WHEN abs(ph - pa) <= 0.5 THEN 0.32::DOUBLE
       WHEN ph - pa < 0 THEN 0.6::DOUBLE + least(0.3::DOUBLE, (abs(ph - pa) - 0.5::DOUBLE) * 0.2::DOUBLE)
       ELSE 1.0::DOUBLE - (0.6::DOUBLE + least(0.3::DOUBLE, (abs(ph - pa) - 0.5::DOUBLE) * 0.2::DOUBLE))
            - greatest(0.1::DOUBLE, 0.3::DOUBLE - (abs(ph - pa) - 0.5::DOUBLE) * 0.15::DOUBLE) END AS prob_away"""

OUTCOME_PROBABILITIES_SQL = f"""
WITH preds AS (
  SELECT DISTINCT prediction_id, match_id, pred_home_goals AS ph, pred_away_goals AS pa
  FROM prediction_log)
SELECT prediction_id, match_id, {PROBABILITY_COLUMNS_SQL} FROM preds"""

LIKELY_SCORELINE_SQL = f"""
WITH preds AS (
  SELECT DISTINCT prediction_id, match_id, pred_home_goals AS ph, pred_away_goals AS pa
  FROM prediction_log WHERE pred_home_goals IS NOT NULL AND pred_away_goals IS NOT NULL),
probs AS (SELECT *, {PROBABILITY_COLUMNS_SQL} FROM preds),
picked AS (
  SELECT *, CASE WHEN prob_home >= prob_draw AND prob_home >= prob_away THEN 'home'
                 WHEN prob_away >= prob_draw THEN 'away' ELSE 'draw' END AS outcome,
         CAST(round_even(ph, 0) AS INTEGER) AS rh, CAST(round_even(pa, 0) AS INTEGER) AS ra,
         CAST(round_even((ph + pa) / 2, 0) AS INTEGER) AS level
  FROM probs)
SELECT prediction_id, match_id, outcome,
  CASE outcome WHEN 'home' THEN rh WHEN 'away' THEN least(rh, ra - 1) ELSE level END AS home_goals,
  CASE outcome WHEN 'home' THEN least(ra, rh - 1) WHEN 'away' THEN ra ELSE level END AS away_goals
FROM picked"""

MATCH_FAVOURITE_SQL = f"""
WITH preds AS (
  SELECT DISTINCT prediction_id, match_id, home_team, away_team,
         pred_home_goals AS ph, pred_away_goals AS pa FROM prediction_log),
probs AS (SELECT *, {PROBABILITY_COLUMNS_SQL} FROM preds)
SELECT prediction_id, match_id,
  CASE WHEN prob_home IS NULL THEN NULL
       WHEN prob_home > prob_draw AND prob_home > prob_away THEN home_team
       WHEN prob_away > prob_draw AND prob_away > prob_home THEN away_team ELSE 'Draw' END AS favourite,
  100.0::DOUBLE * CASE WHEN prob_home > prob_draw AND prob_home > prob_away THEN prob_home
       WHEN prob_away > prob_draw AND prob_away > prob_home THEN prob_away ELSE prob_draw END AS pct
FROM probs"""

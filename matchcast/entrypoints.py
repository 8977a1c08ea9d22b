"""One function per report or job, each taking (spark, base_dir).

`base_dir` is the folder holding the landed tables as `<name>.parquet`. Each
function reads what it needs, builds one lazy plan and returns it; jobs that
must write tables do so under the session's shared folder and return what
they wrote. The run's as_of comes from the session option "matchcast.as_of"
when set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import crests as cr
from matchcast.operators import evaluation as ev
from matchcast.operators import form, learned_outcomes
from matchcast.operators import gameweeks as gw
from matchcast.operators import matches as m
from matchcast.operators import predictions as pr
from matchcast.operators import previews as pv
from matchcast.operators import profiling as pf
from matchcast.operators import odds, ratings
from matchcast.operators import standings as st
from matchcast.operators import teams as tm
from matchcast.operators import tuning, versions
from matchcast.plans import crests as crest_job
from matchcast.plans import dashboard, nightly, projection, training
from matchcast.plans import merge as merge_job
from matchcast.plans import quarantine as quarantine_job
from matchcast.plans import refresh as refresh_job
from matchcast.session import run_folder
from matchcast.settings import RunSettings
from matchcast.sources.schemas import STORED
from matchcast.sources.staging import materialize
from matchcast.sources.tables import read_output, read_schedule, read_table, store_table, table_path
from matchcast.streaming import feed
from matchcast.streaming import jobs as stream_jobs


log = logging.getLogger("matchcast")
# What a job reports is part of its result, so it shows without any logging set up.
log.setLevel(logging.INFO)
if not log.handlers:
    log.addHandler(logging.StreamHandler())


def _settings(spark: SparkSession) -> RunSettings:
    return RunSettings.from_session(spark)


def _matches(spark: SparkSession, base_dir: str, settings: RunSettings,
             extra: tuple[str, ...] = ()) -> DataFrame:
    return m.current_matches(read_schedule(spark, base_dir), settings, extra)


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_log")


# Matches ----------------------------------------------------------------

def schedule_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows of the chosen leagues and seasons; fails when none is selected."""
    s = _settings(spark)
    return m.require_rows(m.ingest_schedule(read_schedule(spark, base_dir), s), "schedule_ingest")


def schedule_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_schedule(spark, base_dir)
    return m.latest_versions(raw).select(*raw.columns)


def parse_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches(spark, base_dir, _settings(spark)).select(
        "match_id", "datetime", "home_goals", "away_goals")


def split_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.split_flags(_matches(spark, base_dir, _settings(spark)))


def season_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.season_calendar(read_schedule(spark, base_dir), _settings(spark))


def season_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return m.current_season(_matches(spark, base_dir, s), s).select(
        "match_id", "league", "datetime", "home_team", "away_team", "home_goals",
        "away_goals", "is_result")


def match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.match_features(m.results_of(_matches(spark, base_dir, _settings(spark))))


def team_appearances(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.team_appearances(m.results_of(_matches(spark, base_dir, _settings(spark))))


def distinct_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.distinct_team_names(read_schedule(spark, base_dir), _log(spark, base_dir))


# Form -------------------------------------------------------------------

def last_n_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return form.last_n_matches(_matches(spark, base_dir, s), s)


def recent_form(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return form.recent_form(_matches(spark, base_dir, s), s)


def estimate_xg(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return form.estimate_xg(_matches(spark, base_dir, s), s).select(
        "match_id", "league", "home_team", "away_team", "home_xg", "away_xg")


def form_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's last five results as a W/D/L string, newest first, with points."""
    s = _settings(spark)
    return form.form_guide(_matches(spark, base_dir, s), s)


def form_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's form after every one of its results, numbered by matchday of the season."""
    s = _settings(spark)
    return form.form_history(_matches(spark, base_dir, s), s)


# Tables -----------------------------------------------------------------

def home_advantage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home, draw and away shares and mean goals and xG per league and season."""
    return st.home_advantage(_matches(spark, base_dir, _settings(spark)))


def standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.standings(_matches(spark, base_dir, _settings(spark)))


def table_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.table_position(_matches(spark, base_dir, _settings(spark)))


def table_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.table_zones(table_position(spark, base_dir))


def table_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.table_extremes(table_position(spark, base_dir))


def projected_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected final tables, written per league to a run folder and read back."""
    return projection.write_projected_table(spark, base_dir, run_folder(spark, "projected_table"),
                                            _settings(spark))


# Predictions ------------------------------------------------------------

def outcome_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.prediction_probabilities(_log(spark, base_dir))


def likely_scoreline(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.prediction_scorelines(_log(spark, base_dir))


def match_favourite(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.prediction_favourites(_log(spark, base_dir))


# Accuracy and previews --------------------------------------------------

def error_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.error_grades(_matches(spark, base_dir, _settings(spark)), _log(spark, base_dir))


def goal_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.goal_mae(_matches(spark, base_dir, _settings(spark)), _log(spark, base_dir))


def within_one_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.within_one_accuracy(_matches(spark, base_dir, _settings(spark)), _log(spark, base_dir))


def exact_score_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.exact_score_accuracy(_matches(spark, base_dir, _settings(spark)),
                                   _log(spark, base_dir))


def outcome_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    matches = _matches(spark, base_dir, _settings(spark))
    picks = pr.pre_match_predictions(m.results_of(matches), _log(spark, base_dir))
    return ev.outcome_calibration(matches, picks)


def pre_match_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    matches = _matches(spark, base_dir, _settings(spark))
    picks = pr.pre_match_predictions(m.results_of(matches), _log(spark, base_dir))
    return ev.pre_match_accuracy(matches, picks)


def prediction_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far successive pre-kickoff predictions of a match move, per league and model tag."""
    return ev.prediction_drift(_matches(spark, base_dir, _settings(spark)), _log(spark, base_dir))


def target_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.target_profile(m.results_of(_matches(spark, base_dir, _settings(spark))))


def season_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return ev.season_scorecard(_matches(spark, base_dir, s), _log(spark, base_dir), s)


def league_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return ev.league_report(_matches(spark, base_dir, s), _log(spark, base_dir), s)


def upcoming_favourites(spark: SparkSession, base_dir: str) -> DataFrame:
    return pv.upcoming_favourites(_matches(spark, base_dir, _settings(spark)), _log(spark, base_dir))


def fixture_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return pv.fixture_preview(_matches(spark, base_dir, _settings(spark)))


def boundary_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return pv.boundary_matches(_matches(spark, base_dir, _settings(spark)))


def report_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return pv.report_columns(_matches(spark, base_dir, s), _log(spark, base_dir), s)


# Gameweeks --------------------------------------------------------------

def _numbered(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return gw.gameweek_numbers(_matches(spark, base_dir, s),
                               read_table(spark, base_dir, "gameweek_overrides"), s)


def override_gameweeks(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return gw.override_gameweeks(_matches(spark, base_dir, s),
                                 read_table(spark, base_dir, "gameweek_overrides"), s)


def gameweek_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numbered(spark, base_dir).select("match_id", "league", "kind", "gameweek",
                                             "is_override")


def gameweek_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return gw.gameweek_matches(_numbered(spark, base_dir))


def gameweek_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gw.gameweek_summary(_numbered(spark, base_dir))


def next_gameweek(spark: SparkSession, base_dir: str) -> DataFrame:
    return gw.next_gameweek(_numbered(spark, base_dir))


def gameweek_grade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    matches = _matches(spark, base_dir, s)
    overrides = read_table(spark, base_dir, "gameweek_overrides")
    grades = ev.error_grades(matches, _log(spark, base_dir))
    return gw.gameweek_grade_counts(gw.gameweek_numbers(matches, overrides, s), grades)


# Team timelines ---------------------------------------------------------

def team_results(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return tm.team_results(_matches(spark, base_dir, s), _log(spark, base_dir), s).drop("datetime")


def team_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    return tm.team_fixtures(_matches(spark, base_dir, s), _log(spark, base_dir), s).drop("datetime")


def team_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    raw = read_schedule(spark, base_dir)
    matches = m.current_matches(raw, s)
    log = _log(spark, base_dir)
    assets = cr.team_assets(m.distinct_team_names(raw), read_table(spark, base_dir, "asset_listing"))
    return tm.team_documents(tm.team_results(matches, log, s), tm.team_fixtures(matches, log, s),
                             assets)


# Crests -----------------------------------------------------------------

def _teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.distinct_team_names(read_schedule(spark, base_dir))


def asset_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored SVG crests; logs their count and total size."""
    inventory = cr.asset_inventory(read_table(spark, base_dir, "asset_listing"))
    totals = cr.inventory_totals(inventory).first()
    log.info("stored crests: %d files, %.1f KB", totals["files"], totals["total_kb"])
    return inventory


def asset_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.payload_checks(read_table(spark, base_dir, "crest_payloads"))


def resolve_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.resolve_names(_teams(spark, base_dir), read_table(spark, base_dir, "crest_directory"))


def unmapped_names(spark: SparkSession, base_dir: str) -> DataFrame:
    teams = _teams(spark, base_dir)
    return cr.unmapped_names(teams, cr.resolve_names(
        teams, read_table(spark, base_dir, "crest_directory")))


def team_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.team_assets(_teams(spark, base_dir), read_table(spark, base_dir, "asset_listing"))


def first_valid_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.first_valid_source(read_table(spark, base_dir, "crest_directory"),
                                 read_table(spark, base_dir, "crest_fallbacks"),
                                 read_table(spark, base_dir, "crest_payloads"))


def crest_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crest job; stores chosen crests in a run folder and returns the per-team choices."""
    run = crest_job.crest_refresh(spark, base_dir, run_folder(spark, "crest_refresh"))
    log.info("crests: %s", {r["status"]: r["teams"] for r in run.counts.collect()})
    return run.choices


def schedule_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every match with the period in which it was current."""
    return versions.schedule_history(read_schedule(spark, base_dir))


def pre_match_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result with the xG estimate from before its day."""
    s = _settings(spark)
    return form.pre_match_estimates(_matches(spark, base_dir, s), s)


def tune_xg_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the xG estimate under other form lengths and attack weights; reports the best."""
    s = _settings(spark)
    errors = materialize(tuning.estimate_errors(_matches(spark, base_dir, s), s), run_folder(spark, "tuning"))
    best = tuning.best_setting(errors)
    if best:
        log.info("least xG error: form of %d results, %d%% attack", *best)
    return errors


def table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every league table after each match day of its season."""
    return st.table_history(_matches(spark, base_dir, _settings(spark)))


def team_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attack and defence of every team, adjusted for its opponents."""
    return ratings.team_ratings(_matches(spark, base_dir, _settings(spark)))


def team_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of every team, with the club's most used one."""
    return tm.team_aliases(read_schedule(spark, base_dir))


def season_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances of each team's final places in its league."""
    s = _settings(spark)
    return odds.season_odds(_matches(spark, base_dir, s), _log(spark, base_dir),
                            projection.projected_tables(spark, base_dir, s), s)


# Profiles ---------------------------------------------------------------

def dataset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.dataset_coverage(_matches(spark, base_dir, _settings(spark)))


def league_season_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.league_season_counts(read_schedule(spark, base_dir), _settings(spark))


def late_result_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_schedule(spark, base_dir)
    return pf.late_result_audit(m.current_matches(raw, _settings(spark)), raw)


def score_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.score_corrections(read_schedule(spark, base_dir))


def approx_goal_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.approx_goal_quantiles(_matches(spark, base_dir, _settings(spark)))


def approx_team_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    # Parsing first leaves fewer columns to keep while the latest versions are found.
    parsed = m.parse_matches(read_schedule(spark, base_dir), _settings(spark))
    return pf.approx_team_counts(m.latest_versions(
        parsed, ("league", "season_start", "home_team", "away_team", "is_result")))


# Jobs -------------------------------------------------------------------

def refresh_match_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh job; writes results and fixtures to a run folder and returns both."""
    out = refresh_job.refresh_match_data(spark, base_dir, run_folder(spark, "refresh"),
                                         _settings(spark))
    return out.read_results(spark).unionByName(out.read_fixtures(spark)).select(*m.MATCH_COLUMNS)


def schedule_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    run = quarantine_job.schedule_quarantine(spark, base_dir, run_folder(spark, "quarantine"),
                                             _settings(spark))
    return run.quarantined


def results_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily merge of the landed feed into a match table."""
    table = f"{run_folder(spark, 'results_merge')}/matches"
    merge_job.merge_days(spark, read_schedule(spark, base_dir), table, _settings(spark))
    return merge_job.read_match_table(spark, table)


def results_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored match table, as training reads it: matches with both goal counts."""
    return store_table(_matches(spark, base_dir, _settings(spark)), run_folder(spark, "stored"), "results")


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored fixtures table with its xG estimates."""
    s = _settings(spark)
    fixtures = form.estimate_xg(_matches(spark, base_dir, s), s)
    return store_table(fixtures, run_folder(spark, "stored"), "fixtures")


def publish_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that a run of the goal models adds to the prediction log."""
    return training.publish_predictions(spark, base_dir, run_folder(spark, "published"), _settings(spark))


def dashboard_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's league tables."""
    tables = projection.projected_tables(spark, base_dir, _settings(spark))
    return dashboard.publish_table(tables, read_table(spark, base_dir, "asset_listing"),
                                   run_folder(spark, "dashboard_table"))


def train_goal_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.train_goal_models(spark, base_dir, _settings(spark))


def score_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores this season's results and writes the scored results table."""
    return training.score_results(spark, base_dir, _settings(spark),
                                  run_folder(spark, "score_results"))


def score_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every fixture and writes the scored fixtures table."""
    return training.score_fixtures(spark, base_dir, _settings(spark),
                                   run_folder(spark, "score_fixtures"))


def train_and_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.train_and_predict(spark, base_dir, run_folder(spark, "train"), _settings(spark))


def fitted_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome probabilities learned from past seasons, for current results and every fixture.

    Saves the model in a run folder and reports its Brier score beside the hand-set rule's.
    """
    s, folder = _settings(spark), run_folder(spark, "outcome_model")
    matches, predictions = _matches(spark, base_dir, s), _log(spark, base_dir)
    results = m.results_of(matches)
    usable = pr.pre_match_predictions(results, predictions).filter("ph is not null and pa is not null")
    predicted = materialize(results.join(usable.select("match_id", "ph", "pa"), "match_id"), folder)
    model = learned_outcomes.fit_outcomes(predicted.filter(F.col("season_start") < s.current_season))
    model.save(f"{folder}/model")
    current = m.current_season(predicted, s)
    log.info("Brier score: %s learned, %s hand-set", *learned_outcomes.compare_rules(current, model))
    fixtures = m.fixtures_of(matches).join(pr.usable_latest_predictions(predictions).select("match_id", "ph", "pa"), "match_id")
    rows = [df.select("match_id", "league", F.lit(kind).alias("kind"), "ph", "pa")
            for kind, df in (("result", current), ("fixture", fixtures))]
    return learned_outcomes.with_learned_probabilities(rows[0].unionByName(rows[1]), model).withColumnsRenamed(
        {"ph": "pred_home_goals", "pa": "pred_away_goals"})


def season_holdout_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on seasons before last season, test on last season's results."""
    s = _settings(spark)
    last = s.current_season - 1
    return training.season_holdout_backtest(spark, base_dir, s, train_through=last - 1,
                                            test_season=last)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(spark, base_dir, run_folder(spark, "dashboard"),
                                       _settings(spark))


def nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return nightly.nightly_run(spark, base_dir, run_folder(spark, "nightly"), _settings(spark))


# Streams ----------------------------------------------------------------

def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed schedule table of `base_dir`, read as a stream."""
    return feed.landed_table(spark, table_path(base_dir, "schedule_raw"))


def results_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    path = stream_jobs.results_stream(spark, run_folder(spark, "results_stream"),
                                      _settings(spark), _feed(spark, base_dir))
    return spark.read.parquet(path).select(*stream_jobs.RESULT_COLUMNS)


def standings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    path = stream_jobs.standings_stream(spark, run_folder(spark, "standings_stream"),
                                        _settings(spark), _feed(spark, base_dir))
    return read_output(spark, path, STORED["standings"], required=False)


def recent_form_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    path = stream_jobs.recent_form_stream(spark, run_folder(spark, "recent_form_stream"),
                                          _settings(spark), _feed(spark, base_dir))
    return spark.read.parquet(path).select("league", "team", "used", "form_for", "form_against")


def score_fixtures_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settings(spark)
    _, model = training.trained_matches(spark, base_dir, s, reuse=True)
    path = stream_jobs.score_fixtures_stream(spark, run_folder(spark, "score_fixtures_stream"),
                                             s, _feed(spark, base_dir), model)
    return spark.read.parquet(path).select(*stream_jobs.FIXTURE_COLUMNS)

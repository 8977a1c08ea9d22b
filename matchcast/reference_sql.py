"""Index of the DuckDB reference statements kept beside each report's code.

Each statement runs over views named after the landed tables and states what
the report of the same name returns; the tests compare the two.
"""

from matchcast.operators import crests, evaluation, form, gameweeks, matches, predictions
from matchcast.operators import previews, profiling, standings, teams, tuning, versions
from matchcast.plans import dashboard

REFERENCE_SQL = {
    "parse_schedule": matches.PARSED_SCHEDULE_SQL,
    "split_schedule": matches.SPLIT_SCHEDULE_SQL,
    "season_filter": matches.CURRENT_SEASON_MATCHES_SQL,
    "season_calendar": matches.SEASON_CALENDAR_SQL,
    "match_features": matches.MATCH_FEATURES_SQL,
    "team_appearances": matches.TEAM_APPEARANCES_SQL,
    "distinct_teams": matches.DISTINCT_TEAMS_SQL,
    "last_n_matches": form.LAST_N_MATCHES_SQL,
    "recent_form": form.RECENT_FORM_SQL,
    "estimate_xg": form.ESTIMATED_XG_SQL,
    "form_guide": form.FORM_GUIDE_SQL,
    "form_history": form.FORM_HISTORY_SQL,
    "pre_match_estimates": form.PRE_MATCH_ESTIMATES_SQL,
    "tune_xg_estimates": tuning.ESTIMATE_ERRORS_SQL,
    "table_history": standings.TABLE_HISTORY_SQL,
    "schedule_history": versions.SCHEDULE_HISTORY_SQL,
    "team_aliases": teams.TEAM_ALIASES_SQL,
    "dashboard_table": dashboard.DASHBOARD_TABLE_SQL,
    "results_scan": matches.STORED_RESULTS_SQL,
    "table_scan": form.STORED_FIXTURES_SQL,
    "prediction_drift": evaluation.PREDICTION_DRIFT_SQL,
    "home_advantage": standings.HOME_ADVANTAGE_SQL,
    "standings": standings.STANDINGS_SQL,
    "table_position": standings.TABLE_POSITION_SQL,
    "projected_table": standings.PROJECTED_TABLE_SQL,
    "outcome_probabilities": predictions.OUTCOME_PROBABILITIES_SQL,
    "likely_scoreline": predictions.LIKELY_SCORELINE_SQL,
    "match_favourite": predictions.MATCH_FAVOURITE_SQL,
    "error_grade": evaluation.ERROR_GRADE_SQL,
    "goal_mae": evaluation.GOAL_MAE_SQL,
    "within_one_accuracy": evaluation.WITHIN_ONE_ACCURACY_SQL,
    "exact_score_accuracy": evaluation.EXACT_SCORE_ACCURACY_SQL,
    "pre_match_accuracy": evaluation.PRE_MATCH_ACCURACY_SQL,
    "target_profile": evaluation.TARGET_PROFILE_SQL,
    "season_scorecard": evaluation.SEASON_SCORECARD_SQL,
    "league_report": evaluation.LEAGUE_REPORT_SQL,
    "fixture_preview": previews.FIXTURE_PREVIEW_SQL,
    "boundary_matches": previews.BOUNDARY_MATCHES_SQL,
    "upcoming_favourites": previews.UPCOMING_FAVOURITES_SQL,
    "dataset_coverage": profiling.DATASET_COVERAGE_SQL,
    "league_season_counts": profiling.LEAGUE_SEASON_COUNTS_SQL,
    "score_corrections": profiling.SCORE_CORRECTIONS_SQL,
    "late_result_audit": profiling.LATE_RESULT_AUDIT_SQL,
    "asset_inventory": crests.ASSET_INVENTORY_SQL,
    "team_assets": crests.TEAM_ASSETS_SQL,
    "resolve_names": crests.RESOLVED_NAMES_SQL,
    "unmapped_names": crests.UNMAPPED_NAMES_SQL,
    "override_gameweeks": gameweeks.OVERRIDE_GAMEWEEKS_SQL,
    "gameweek_number": gameweeks.GAMEWEEK_NUMBER_SQL,
    "gameweek_summary": gameweeks.GAMEWEEK_SUMMARY_SQL,
    "next_gameweek": gameweeks.NEXT_GAMEWEEK_SQL,
    "gameweek_matches": gameweeks.GAMEWEEK_MATCHES_SQL,
    "schedule_latest": matches.LATEST_VERSIONS_SQL,
    "schedule_ingest": matches.INGESTED_SCHEDULE_SQL,
    "table_zones": standings.TABLE_ZONES_SQL,
    "table_extremes": standings.TABLE_EXTREMES_SQL,
    "report_columns": previews.REPORT_COLUMNS_SQL,
    "team_results": teams.TEAM_RESULTS_SQL,
    "team_fixtures": teams.TEAM_FIXTURES_SQL,
    "gameweek_grade_counts": gameweeks.GAMEWEEK_GRADE_COUNTS_SQL,
}

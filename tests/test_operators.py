"""Operators checked on small schedules built here and on the odd tables."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

from matchcast import entrypoints
from matchcast.operators import matches, quarantine
from matchcast.settings import RunSettings
from matchcast.sources.schemas import SCHEDULE_RAW
from tests.conftest import data_dir

FETCHED = dt.datetime(2026, 12, 1, 6, 0)


def schedule(spark, rows):
    """Feed rows from (match_id, league, season, date, home, away, score, home_xg, away_xg, fetched_at)."""
    full = [(m, lg, s, None, None, d, None, h, hx, sc, ax, a, None, None, None, None, f)
            for m, lg, s, d, h, a, sc, hx, ax, f in rows]
    return spark.createDataFrame(full, SCHEDULE_RAW)


def test_latest_version_wins_and_repeats_collapse(spark):
    early, late = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 20)
    # Versions of made-up matches: a wrong score later corrected, a landing twice, a score dropped.
    raw = schedule(spark, [
        (1, "L", 2627, "2026-08-30", "H", "A", "0–3", 1.0, 2.0, early),
        (1, "L", 2627, "2026-08-30", "H", "A", "2–0", 1.0, 2.0, late),
        (2, "L", 2627, "2026-08-31", "B", "C", "1–1", None, 0.5, early),
        (2, "L", 2627, "2026-08-31", "B", "C", "1–1", None, 0.5, early),
        (3, "L", 2627, "2026-09-01", "D", "E", "1–0", 1.1, 0.2, early),
        (3, "L", 2627, "2026-09-05", "D", "E", None, None, None, late),
    ])
    got = {r["match_id"]: r for r in matches.current_matches(raw, RunSettings()).collect()}
    assert (got[1]["home_goals"], got[1]["away_goals"], got[1]["is_result"]) == (2, 0, True)
    assert got[2]["is_result"] and got[2]["home_xg"] is None
    assert not got[3]["is_result"] and got[3]["datetime"] == dt.datetime(2026, 9, 5)


def test_split_boundary_is_strict(spark):
    raw = schedule(spark, [(1, "L", 2627, "2027-01-08", "H", "A", "1–0", None, None, FETCHED)])
    at = RunSettings(as_of="2027-01-08 06:00:00")
    after = RunSettings(as_of="2027-01-08 06:00:01")
    assert not matches.current_matches(raw, at).first()["is_result"]
    assert matches.current_matches(raw, after).first()["is_result"]


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_standings_laws(spark, folder):
    rows = entrypoints.table_position(spark, data_dir(folder)).toPandas()
    assert (rows.P == rows.W + rows.D + rows.L).all()
    assert (rows.Pts == 3 * rows.W + rows.D).all()
    assert (rows.groupby(["league", "season_start"]).GD.sum() == 0).all()
    for _, g in rows.groupby(["league", "season_start"]):
        assert sorted(g.Pos) == list(range(1, len(g) + 1))


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_quarantine_matches_rules(spark, folder):
    raw = pq.read_table(f"{data_dir(folder)}/schedule_raw.parquet").to_pandas()
    got = entrypoints.schedule_quarantine(spark, data_dir(folder)).toPandas()
    as_of = pd.Timestamp("2027-01-08 18:00:00")

    def goals(score):
        if score is None:
            return None, None
        left, sep, right = score.partition("–")
        side = lambda s: int(s.strip(" ")) if s.strip(" ").isascii() and s.strip(" ").isdigit() else None
        return side(left), side(right) if sep else None

    def reason(r):
        kickoff = None
        if r.date is not None:
            try:
                if len(r.date) == 10:
                    kickoff = pd.Timestamp(dt.datetime.strptime(r.date, "%Y-%m-%d"))
            except ValueError:
                kickoff = None
            if kickoff is None:
                return "bad_date"
        h, a = goals(r.score)
        if r.score is not None and (h is None or a is None):
            return "bad_score"
        if h is not None and a is not None and (kickoff is None or kickoff >= as_of):
            return "future_score"
        return None

    expected = sorted((r.match_id, r_) for r in raw.itertuples() if (r_ := reason(r)))
    assert sorted(zip(got.match_id, got.reason)) == expected
    bad, good = quarantine.split_quarantine(
        entrypoints.read_schedule(spark, data_dir(folder)), RunSettings())
    assert good.count() + bad.count() == len(raw)
    assert good.columns == list(raw.columns)


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_approximate_profiles_within_bounds(spark, folder):
    quantiles = entrypoints.approx_goal_quantiles(spark, data_dir(folder)).toPandas()
    sides = entrypoints.team_appearances(spark, data_dir(folder)).toPandas()
    home = sides[sides.venue == "home"]
    values = {"home_goals": home.goals_for, "away_goals": home.goals_against,
              "home_xg": home.xg_for, "away_xg": home.xg_against}
    for r in quantiles.itertuples():
        v = values[r.variable].dropna().sort_values().to_numpy()
        assert r.n == len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and min(abs(k / len(v) - r.p) for k in ranks) <= 0.01 + 1.0 / len(v)
    counts = entrypoints.approx_team_counts(spark, data_dir(folder)).toPandas()
    exact = pd.concat([home[["league", "season_start", "team"]],
                       sides[sides.venue == "away"][["league", "season_start", "team"]]])
    exact = exact.groupby(["league", "season_start"]).team.nunique()
    for r in counts.itertuples():
        assert abs(r.teams - exact[(r.league, r.season_start)]) <= 0.05 * exact[(r.league, r.season_start)]


def test_team_documents_cover_timelines(spark):
    import json
    base = data_dir("sf0.001")
    docs = entrypoints.team_documents(spark, base).toPandas()
    results = entrypoints.team_results(spark, base).toPandas().groupby("team").size()
    fixtures = entrypoints.team_fixtures(spark, base).toPandas().groupby("team").size()
    assert docs.team.is_unique
    for r in docs.itertuples():
        doc = json.loads(r.document)
        assert doc["team"] == r.team and doc["logo"] == r.asset_path
        kinds = ["result" if "result" in m else "fixture" for m in doc["matches"]]
        assert kinds == sorted(kinds, key=lambda k: k != "result")
        assert kinds.count("result") == results.get(r.team, 0)
        assert kinds.count("fixture") == fixtures.get(r.team, 0)


def test_ingest_nulls_both_xg_when_one_column_is_absent(spark, scratch):
    import os
    from matchcast.sources.tables import read_schedule
    # A made-up landed feed whose files lack the away_xg column.
    rows = [(1, "L", 2627, "2026-09-01", "H", "A", "1–0", 1.2, FETCHED)]
    df = spark.createDataFrame(rows, "match_id long, league string, season int, date string, "
                                     "home_team string, away_team string, score string, "
                                     "home_xg double, fetched_at timestamp")
    df.write.parquet(os.path.join(scratch, "schedule_raw.parquet"))
    got = read_schedule(spark, scratch).first()
    assert got["home_xg"] is None and got["away_xg"] is None
    assert got["score"] == "1–0"


def test_ingest_selects_seasons_and_fails_when_empty(spark):
    raw = schedule(spark, [(1, "L", 1718, "2017-09-01", "H", "A", None, None, None, FETCHED),
                           (2, "L", 1819, "2018-09-01", "H", "A", None, None, None, FETCHED),
                           (3, "M", 9900, "1999-09-01", "H", "A", None, None, None, FETCHED),
                           (4, "M", 1, "2000-09-01", "H", "A", None, None, None, FETCHED)])
    got = matches.ingest_schedule(raw, RunSettings())
    assert sorted(r["match_id"] for r in got.collect()) == [2]
    old = matches.ingest_schedule(raw, RunSettings(first_season=1999, as_of="2000-12-01 00:00:00"))
    assert sorted((r["match_id"], r["season_start"]) for r in old.collect()) == [(3, 1999), (4, 2000)]
    with pytest.raises(ValueError):
        matches.require_rows(matches.ingest_schedule(
            raw, RunSettings(league_filter=("nowhere",))), "schedule_ingest")


def test_ingest_filters_reach_the_scan(spark):
    plan = entrypoints.schedule_ingest(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [" in plan and "season" in plan.split("PushedFilters: [")[1].split("]")[0]

"""Team ratings against the equations that define them, and tuning without results."""

import numpy as np
import pytest

from matchcast import entrypoints
from matchcast.operators import matches, ratings, tuning
from tests.conftest import data_dir
from tests.test_history import SETTINGS, schedule


def solve(games):
    """Attack and concede of every team of one league and season, by plain substitution."""
    teams = sorted({t for g in games for t in g[:2]})
    at = {t: i for i, t in enumerate(teams)}
    home, away = np.mean([g[2] for g in games]), np.mean([g[3] for g in games])
    goals, against = np.zeros(len(teams)), np.zeros(len(teams))
    due = np.zeros((len(teams), len(teams)))  # goals that an average row team scores against the column team
    for h, a, hg, ag in games:
        goals[at[h]] += hg
        against[at[h]] += ag
        goals[at[a]] += ag
        against[at[a]] += hg
        due[at[h], at[a]] += home
        due[at[a], at[h]] += away
    attack = concede = np.ones(len(teams))
    for _ in range(3000):
        attack = (goals + 5) / (5 + due @ concede)
        concede = (against + 5) / (5 + due.T @ attack)
    return {t: (attack[i], concede[i]) for t, i in at.items()}


def check(found, results):
    leagues = {}
    for r in results:
        leagues.setdefault((r.league, r.season_start), []).append((r.home_team, r.away_team, r.home_goals, r.away_goals))
    expected = {(*key, team): pair for key, games in leagues.items() for team, pair in solve(games).items()}
    assert {(r.league, r.season_start, r.team) for r in found} == set(expected)
    assert len(found) == len(expected)
    for r in found:
        assert (r.attack, r.concede) == pytest.approx(expected[r.league, r.season_start, r.team], rel=1e-3)


def test_ratings_of_landed_leagues(spark):
    current = matches.current_matches(entrypoints.read_schedule(spark, data_dir("sf0.001")), SETTINGS)
    check(ratings.team_ratings(current).collect(), matches.results_of(current).collect())


def test_ratings_of_odd_leagues(spark):
    # Made-up leagues: one without goals, one whose two halves meet only each other, many times.
    games = [("none", "A", "B", "0–0"), ("none", "B", "C", "0–0")]
    games += [("halves", h, a, f"{i % 4}–{(i * 7 + len(h + a)) % 3}")
              for i in range(12) for h, a in (("N1", "S1"), ("S2x", "N1"), ("N2", "S2x"), ("S1", "N2"))]
    feed = schedule(spark, [(i, league, 2526, "2025-10-04", h, a, score, None, None)
                            for i, (league, h, a, score) in enumerate(games)])
    current = matches.current_matches(feed, SETTINGS)
    found = ratings.team_ratings(current).collect()
    check(found, matches.results_of(current).collect())
    assert {(r.attack, r.concede) for r in found if r.league == "none"} == {(1.0, 1.0)}
    assert ratings.team_ratings(current.limit(0)).count() == 0


def test_tuning_without_results(spark):
    none = matches.current_matches(schedule(spark, []), SETTINGS)
    errors = tuning.estimate_errors(none, SETTINGS)
    assert errors.count() == 110
    assert errors.filter("results <> 0 or mae_home is not null or mae_away is not null").isEmpty()
    assert tuning.best_setting(errors) is None


def test_tuning_on_odd_results(spark):
    # Made-up results: a start without xG, gaps in it, two on one day, a missing league and a missing team.
    rows = [(i, "L", 2526, f"2025-09-{1 + i // 2:02}", "ABC"[i % 3], "BCA"[i % 3], "1–0",
             None if i < 6 or i % 5 == 0 else i / 10, None if i < 6 or i % 7 == 0 else 2 - i / 20) for i in range(30)]
    rows += [(i, None, 2526, f"2025-10-{i - 20}", "A", None if i % 2 else "B", "0–0", 1.1, i / 30) for i in range(30, 36)]
    known = [r for r in rows if None not in r[7:]]

    def form(match, team, n):
        earlier = sorted((r for r in rows if r[1] == match[1] and team in r[4:6] and r[3] < match[3]),
                         key=lambda r: (r[3], r[0]))[-n:]
        used = [r[7:] if r[4] == team else r[:6:-1] for r in earlier if None not in r[7:]]
        return np.mean(used, axis=0) if used else (1.5, 1.5)

    errors = tuning.estimate_errors(matches.current_matches(schedule(spark, rows), SETTINGS), SETTINGS).collect()
    assert len(errors) == 110
    for e in errors:
        own, other = e.attack_pct / 100, 1 - e.attack_pct / 100
        sides = [(r, form(r, r[4], e.n), form(r, r[5], e.n)) for r in known]
        expected = (len(known), np.mean([abs(h[0] * own + a[1] * other + 0.3 - r[7]) for r, h, a in sides]),
                    np.mean([abs(a[0] * own + h[1] * other - r[8]) for r, h, a in sides]))
        assert (e.results, e.mae_home, e.mae_away) == pytest.approx(expected)


def test_current_setting_has_the_errors_of_the_pre_match_estimates(spark):
    base = data_dir("sf0.001")
    estimates = entrypoints.pre_match_estimates(spark, base).filter("home_xg is not null and away_xg is not null")
    expected = estimates.selectExpr("count(*)", "avg(abs(est_home_xg - home_xg))", "avg(abs(est_away_xg - away_xg))").first()
    found = entrypoints.tune_xg_estimates(spark, base).filter("n = 5 and attack_pct = 60").first()
    assert tuple(found)[2:] == pytest.approx(tuple(expected))

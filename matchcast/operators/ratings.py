"""Attack and defence ratings, adjusted for the opponents met.

A team's attack is its goals over those that an average attack would have scored against
the same opponents; `concede` is the same for goals against. Each depends on the other teams'
ratings, so both are found together by repeated substitution:

    attack  = (GF + 5) / (5 + sum of expected goals x opponent's concede)
    concede = (GA + 5) / (5 + sum of expected goals x opponent's attack)

The 5 goals on both sides pull teams with few matches towards 1.

Meetings of two teams are summed first. Teams only meet within a league and season, so these
are brought together once and each league's season is solved where it lies. At the solution
both ratings have the same sum in each league and season. Restoring that after every step removes
the slowest part of the error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.matches import results_of, team_sides

PRIOR_GOALS = 5
# Largest relative error that is left, as estimated from how fast the changes shrink.
TOLERANCE = 1e-6

SEASON = ["league", "season_start"]


def _meetings(matches: DataFrame) -> DataFrame:
    """Per team and opponent: goals, and the goals that average teams would score for and against."""
    results = results_of(matches)
    means = results.groupBy(*SEASON).agg(F.avg("home_goals").alias("at_home"), F.avg("away_goals").alias("away"))
    pairs = team_sides(results).groupBy(*SEASON, "team", "opponent").agg(
        F.sum("goals_for").alias("GF"), F.sum("goals_against").alias("GA"),
        F.count_if(F.col("venue") == "home").alias("home_n"), F.count_if(F.col("venue") == "away").alias("away_n"))
    return pairs.join(means, SEASON).select(
        *SEASON, "team", "opponent", "GF", "GA",
        (F.col("home_n") * F.col("at_home") + F.col("away_n") * F.col("away")).alias("due_for"),
        (F.col("home_n") * F.col("away") + F.col("away_n") * F.col("at_home")).alias("due_against"))


def _solve(meetings: pd.DataFrame) -> pd.DataFrame:
    """Ratings of the teams of one league and season."""
    team, names = pd.factorize(meetings["team"])
    opponent = pd.Index(names).get_indexer(meetings["opponent"])

    def per_team(values) -> np.ndarray:
        return np.bincount(team, values, len(names))

    scored, conceded = per_team(meetings["GF"]), per_team(meetings["GA"])
    due_for, due_against = meetings["due_for"].to_numpy(), meetings["due_against"].to_numpy()
    concede, change, before = np.ones(len(names)), np.inf, None
    # Changes shrink by a steady factor; the rest of their sum is the error left.
    while change >= 1e-9 and not (before and change < before and change * change / (before - change) < TOLERANCE):
        old, before = concede, change if np.isfinite(change) else None
        attack = (scored + PRIOR_GOALS) / (per_team(due_for * concede[opponent]) + PRIOR_GOALS)
        concede = (conceded + PRIOR_GOALS) / (per_team(due_against * attack[opponent]) + PRIOR_GOALS)
        scale = np.sqrt(concede.sum() / attack.sum())
        attack, concede = attack * scale, concede / scale
        change = np.abs(np.log(concede / old)).max()
    return pd.DataFrame({"league": meetings["league"].iloc[0], "season_start": meetings["season_start"].iloc[0], "team": names,
                         "GF": scored.astype("int64"), "GA": conceded.astype("int64"), "attack": attack, "concede": concede})


def team_ratings(matches: DataFrame) -> DataFrame:
    """GF, GA, attack and concede of every team per league and season."""
    return _meetings(matches).groupBy(*SEASON).applyInPandas(
        _solve, "league string, season_start int, team string, GF bigint, GA bigint, attack double, concede double")

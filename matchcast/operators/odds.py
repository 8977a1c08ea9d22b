"""Season odds: chances of final places, from simulated ends of the season.

Every fixture with a usable prediction ends independently, with the outcome probabilities
of its prediction. The outcome of a fixture in draw d follows from a hash of its id and d, so both
of its teams see the same one wherever they are computed, and a rerun gives the same
odds. With 8192 draws a chance is off by 0.0055 at most in the standard deviation.

A place depends on the whole league, yet only the first 17 teams of each draw matter: places
from 18 on are relegated. Leagues are cut into chunks of about a thousand teams. Each chunk
reports its best 17 per draw, these are merged per league and block of draws, and the marks
for places 1, 4, 5 and 17 go back to the chunks. No task holds a large league's teams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.matches import current_season, fixtures_of, results_of
from matchcast.operators.predictions import usable_latest_predictions, with_probabilities
from matchcast.operators.ranking import positions_in_groups
from matchcast.operators.standings import (DRAW_POINTS, RELEGATION_FROM, SECOND_PLACE, TOP_PLACES, WIN_POINTS,
                                           standings_from_scores)
from matchcast.session import run_folder
from matchcast.settings import RunSettings
from matchcast.sources.staging import materialize

DRAWS, BLOCK, CHUNK_TEAMS = 8192, 2048, 1000
MARKED_PLACES = (1, TOP_PLACES, SECOND_PLACE, RELEGATION_FROM - 1)


def _uniform(ids: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) for each id (rows) and draw (columns)."""
    x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + draws.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def _strengths(teams: pd.DataFrame, block: int) -> np.ndarray:
    """One number for each team and draw of a block; the greater one has the better place."""
    draws = np.arange(block * BLOCK, (block + 1) * BLOCK)
    found = np.empty((len(teams), BLOCK), np.int64)
    for i, (points, ids, at_home, home, drawn) in enumerate(zip(
            teams["points"], teams["ids"], teams["at_home"], teams["home"], teams["drawn"])):
        total = np.full(BLOCK, points, np.int64)
        if len(ids):
            u, home = _uniform(np.asarray(ids), draws), np.asarray(home)[:, None]
            level = (u >= home) & (u < home + np.asarray(drawn)[:, None])
            won = (u < home) == np.asarray(at_home)[:, None]
            total += np.where(level, DRAW_POINTS, np.where(won, WIN_POINTS, 0)).sum(axis=0)
        found[i] = total
    return found << 32 | (1 << 32) - 1 - teams["tie"].to_numpy()[:, None]


def _best(strengths: np.ndarray) -> np.ndarray:
    """The best strengths of each draw in order, -1 where there are no more teams."""
    short = max(0, MARKED_PLACES[-1] - len(strengths))
    return -np.sort(-np.pad(strengths, ((0, short), (0, 0)), constant_values=-1), axis=0)[:MARKED_PLACES[-1]]


def _chunk_best(key: tuple, teams: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(key[0], block, _best(_strengths(teams, block)).tobytes()) for block in range(DRAWS // BLOCK)],
                        columns=["league", "block", "best"])


def _marks(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    best = _best(np.concatenate([np.frombuffer(b, np.int64).reshape(-1, BLOCK) for b in parts["best"]]))
    return pd.DataFrame([(*key, best[[place - 1 for place in MARKED_PLACES]].tobytes())], columns=["league", "block", "marks"])


def _chances(key: tuple, teams: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros((4, len(teams)))
    for block, data in zip(marks["block"], marks["marks"]):
        strengths = _strengths(teams, block)
        first, top, second, safe = (strengths >= mark for mark in np.frombuffer(data, np.int64).reshape(-1, BLOCK))
        counts += [x.sum(axis=1) for x in (first, top, second & ~top, ~safe)]
    return pd.DataFrame({"league": key[0], "Team": teams["Team"], "expected_points": teams["expected_points"],
                         **dict(zip(("p_title", "p_cl", "p_el", "p_rl"), counts / DRAWS))})


def season_odds(matches: DataFrame, log: DataFrame, tables: DataFrame, settings: RunSettings) -> DataFrame:
    """Chances of places 1, 1-4, 5 and 18 on, and exact mean points, of every row of `tables`.

    `tables` holds the projected tables of the same matches and log. Teams level on points
    take the order of their projected goal difference, goals and name.
    """
    played = standings_from_scores(current_season(results_of(matches), settings), ("league",)).select(
        "league", F.col("team").alias("Team"), F.col("Pts").alias("points"))
    predicted = with_probabilities(fixtures_of(matches).select("match_id", "league", "home_team", "away_team").join(
        usable_latest_predictions(log).select("match_id", "ph", "pa"), "match_id"))
    side = [F.struct(F.col(team).alias("Team"), F.lit(home).alias("at_home"), F.col(wins).alias("wins"))
            for team, home, wins in (("home_team", True, "prob_home"), ("away_team", False, "prob_away"))]
    sides = predicted.select("league", "match_id", "prob_home", "prob_draw", F.inline(F.array(*side)))
    left = sides.groupBy("league", "Team").agg(
        F.sort_array(F.collect_list(F.struct("match_id", "at_home", "prob_home", "prob_draw"))).alias("left"),
        F.sum(WIN_POINTS * F.col("wins") + DRAW_POINTS * F.col("prob_draw")).alias("to_come"))
    ranked = positions_in_groups(tables.select("league", "Team", "GD", "GF"), ["league"],
                                 [F.desc("GD"), F.desc("GF"), F.asc("Team")])
    chunks = tables.groupBy("league").agg(F.ceil(F.count("*") / CHUNK_TEAMS).alias("chunks"))
    points, none = F.coalesce("points", F.lit(0)), F.expr("array()")
    teams = ranked.join(chunks, "league").join(played, ["league", "Team"], "left").join(
        left, ["league", "Team"], "left").select(
        "league", F.pmod(F.xxhash64("Team"), "chunks").alias("chunk"), "chunks", "Team", F.col("position").alias("tie"),
        points.alias("points"), (points + F.coalesce("to_come", F.lit(0.0))).alias("expected_points"),
        *[F.coalesce(F.col(f"left.{field}"), none.cast(f"array<{kind}>")).alias(name) for field, name, kind in (
            ("match_id", "ids", "bigint"), ("at_home", "at_home", "boolean"), ("prob_home", "home", "double"),
            ("prob_draw", "drawn", "double"))])
    teams = materialize(teams, run_folder(matches.sparkSession, "season_odds"))
    best = teams.groupBy("league", "chunk").applyInPandas(_chunk_best, "league string, block int, best binary")
    marks = best.groupBy("league", "block").applyInPandas(_marks, "league string, block int, marks binary")
    marks = marks.join(teams.select("league", F.col("chunk").alias("part")).distinct(), "league")
    return teams.groupBy("league", "chunk").cogroup(marks.groupBy("league", "part")).applyInPandas(
        _chances, "league string, Team string, expected_points double, p_title double, p_cl double, p_el double, p_rl double")

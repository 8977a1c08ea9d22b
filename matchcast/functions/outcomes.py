"""Outcome probabilities and scorelines derived from predicted goals.

All rules are plain column expressions, so they run inside whole-stage
codegen on any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Goal margin within which a match counts as close.
CLOSE_MARGIN = 0.5
# Probabilities of a close match: home, draw, away.
CLOSE_HOME, CLOSE_DRAW, CLOSE_AWAY = 0.33, 0.35, 0.32
# Favourite's base probability, its growth per goal beyond the margin and its cap on growth.
FAVOURITE_BASE, FAVOURITE_SLOPE, FAVOURITE_CAP = 0.6, 0.2, 0.3
# Draw's base probability, its decline per goal beyond the margin and its floor.
DRAW_BASE, DRAW_SLOPE, DRAW_FLOOR = 0.3, 0.15, 0.1


def outcome_probabilities(ph: Column, pa: Column) -> tuple[Column, Column, Column]:
    """Home, draw and away probabilities from predicted goals.

    With d = ph - pa: a close match (|d| <= 0.5) gets fixed probabilities.
    Otherwise, with e = |d| - 0.5, the favoured side gets
    0.6 + min(0.3, 0.2e), the draw max(0.1, 0.3 - 0.15e) and the other side
    the remainder, evaluated in that order in double precision. A null
    prediction gives null probabilities.
    """
    d = ph - pa
    e = F.abs(d) - F.lit(CLOSE_MARGIN)
    favoured = F.lit(FAVOURITE_BASE) + F.least(F.lit(FAVOURITE_CAP), e * F.lit(FAVOURITE_SLOPE))
    draw = F.greatest(F.lit(DRAW_FLOOR), F.lit(DRAW_BASE) - e * F.lit(DRAW_SLOPE))
    other = F.lit(1.0) - favoured - draw
    close = F.abs(d) <= F.lit(CLOSE_MARGIN)
    home_fav = d > 0
    known = ph.isNotNull() & pa.isNotNull()
    prob_home = F.when(known, F.when(close, F.lit(CLOSE_HOME))
                       .when(home_fav, favoured).otherwise(other))
    prob_draw = F.when(known, F.when(close, F.lit(CLOSE_DRAW)).otherwise(draw))
    prob_away = F.when(known, F.when(close, F.lit(CLOSE_AWAY))
                       .when(home_fav, other).otherwise(favoured))
    return prob_home, prob_draw, prob_away


def likely_outcome(prob_home: Column, prob_draw: Column, prob_away: Column) -> Column:
    """'home', 'away' or 'draw': the largest probability, ties preferring home, then away."""
    return (F.when(prob_home.isNull(), F.lit(None).cast("string"))
            .when((prob_home >= prob_draw) & (prob_home >= prob_away), "home")
            .when(prob_away >= prob_draw, "away")
            .otherwise("draw"))


def likely_scoreline(ph: Column, pa: Column, outcome: Column) -> tuple[Column, Column]:
    """Whole-number score consistent with the likeliest outcome.

    Predictions are rounded half to even. A home win keeps the home side and
    caps the away side one below it; an away win mirrors that; a draw gives
    both sides the rounded mean. Nothing clamps at zero, so a loser can get -1.
    """
    rh = F.bround(ph, 0).cast("int")
    ra = F.bround(pa, 0).cast("int")
    level = F.bround((ph + pa) / 2, 0).cast("int")
    home = (F.when(outcome == "home", rh).when(outcome == "away", F.least(rh, ra - 1))
            .when(outcome == "draw", level))
    away = (F.when(outcome == "home", F.least(ra, rh - 1)).when(outcome == "away", ra)
            .when(outcome == "draw", level))
    return home, away


def favourite(home_team: Column, away_team: Column, prob_home: Column,
              prob_draw: Column, prob_away: Column) -> tuple[Column, Column]:
    """Side with the strictly highest probability, else 'Draw', and its percentage."""
    home_wins = (prob_home > prob_draw) & (prob_home > prob_away)
    away_wins = (prob_away > prob_draw) & (prob_away > prob_home)
    known = prob_home.isNotNull()
    name = F.when(known, F.when(home_wins, home_team).when(away_wins, away_team)
                  .otherwise(F.lit("Draw")))
    pct = F.when(known, F.lit(100.0) * F.when(home_wins, prob_home)
                 .when(away_wins, prob_away).otherwise(prob_draw))
    return name, pct

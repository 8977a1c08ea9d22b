"""Column expressions checked on small rows built here, odd values included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchcast.functions.outcomes import (favourite, likely_outcome, likely_scoreline,
                                          outcome_probabilities)
from matchcast.functions.parsing import goals_from_score, kickoff_from_date
from matchcast.functions.season import (season_code, season_label, season_start_from_code,
                                        season_start_from_time)


def test_score_parsing(spark):
    cases = [("2–1", 2, 1), ("10 – 0", 10, 0), ("2-1", None, None), ("3–", 3, None),
             ("(4) 1–1 (3)", None, None), (None, None, None), ("", None, None),
             ("1–1–1", 1, None), ("–2", None, 2), ("99999999999–1", None, 1)]
    df = spark.createDataFrame([(c[0],) for c in cases], "score string")
    home, away = goals_from_score(F.col("score"))
    got = [(r[0], r[1]) for r in df.select(home, away).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_kickoff_parsing(spark):
    cases = ["2024-01-05", "", "TBD", "tbc", None, "2024-02-30", "2024-1-5", "2024-01-05 12:00"]
    df = spark.createDataFrame([(c,) for c in cases], "date string")
    got = [r[0] for r in df.select(kickoff_from_date(F.col("date"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 5)
    assert got[1:] == [None] * (len(cases) - 1)


def test_seasons(spark):
    df = spark.createDataFrame([(9900,), (1,), (2627,), (9798,), (102,)], "code int")
    got = [tuple(r) for r in df.select(
        season_start_from_code(F.col("code")),
        season_label(season_start_from_code(F.col("code"))),
        season_code(season_start_from_code(F.col("code")))).collect()]
    assert got == [(1999, "1999/00", 9900), (2000, "2000/01", 1), (2026, "2026/27", 2627),
                   (1997, "1997/98", 9798), (2001, "2001/02", 102)]
    days = spark.createDataFrame([(dt.datetime(2026, 7, 31),), (dt.datetime(2026, 8, 1),)], "t timestamp")
    assert [r[0] for r in days.select(season_start_from_time(F.col("t"))).collect()] == [2025, 2026]


def _probabilities(spark, pairs):
    df = spark.createDataFrame(pairs, "ph double, pa double")
    return [tuple(r) for r in df.select(*outcome_probabilities(F.col("ph"), F.col("pa"))).collect()]


def test_outcome_probability_examples(spark):
    got = _probabilities(spark, [(2.0, 1.0), (1.5, 1.0), (1.0, 2.5), (None, 1.0), (5.0, 0.0)])
    expected = [(0.7, 0.225, 0.075), (0.33, 0.35, 0.32), (0.05, 0.15, 0.8), (None, None, None)]
    for g, e in zip(got, expected):
        if e[0] is None:
            assert g == e
        else:
            assert all(abs(a - b) < 1e-12 for a, b in zip(g, e))
    assert got[4][0] == 0.6 + 0.3 and got[4][1] == 0.1
    assert abs(got[4][2] - 8.3e-17) < 1e-18


def test_probabilities_sum_to_one(spark):
    rng = random.Random(7)
    pairs = [(rng.uniform(-1, 5), rng.uniform(-1, 5)) for _ in range(500)]
    for p in _probabilities(spark, pairs):
        assert abs(sum(p) - 1.0) < 1e-12


def test_likely_scoreline_examples(spark):
    df = spark.createDataFrame([(2.4, 1.6), (2.5, 2.5), (0.5, -0.25), (0.6, 2.9)],
                               "ph double, pa double")
    probs = outcome_probabilities(F.col("ph"), F.col("pa"))
    outcome = likely_outcome(*probs)
    home, away = likely_scoreline(F.col("ph"), F.col("pa"), outcome)
    got = [tuple(r) for r in df.select(outcome, home, away).collect()]
    assert got == [("home", 2, 1), ("draw", 2, 2), ("home", 0, -1), ("away", 1, 3)]


def test_favourite_ties_go_to_draw(spark):
    df = spark.createDataFrame([("A", "B", 0.4, 0.2, 0.4), ("A", "B", 0.5, 0.2, 0.3),
                                ("A", "B", None, None, None)],
                               "h string, a string, ph double, pd double, pa double")
    name, pct = favourite(F.col("h"), F.col("a"), F.col("ph"), F.col("pd"), F.col("pa"))
    got = [tuple(r) for r in df.select(name, pct).collect()]
    assert got == [("Draw", 20.0), ("A", 50.0), (None, None)]

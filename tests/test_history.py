"""Form after every result and drift of pre-kickoff predictions, against brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchcast import entrypoints
from matchcast.operators import form, matches
from matchcast.settings import RunSettings
from matchcast.sources.schemas import PREDICTION_LOG, SCHEDULE_RAW
from tests.conftest import data_dir

FETCHED = dt.datetime(2026, 11, 30, 6, 0)
SETTINGS = RunSettings(as_of="2026-12-01 00:00:00")


def schedule(spark, rows):
    """Feed rows from (match_id, league, season, date, home, away, score, home_xg, away_xg)."""
    full = [(m, lg, s, None, None, d, None, h, hx, sc, ax, a, None, None, None, None, FETCHED)
            for m, lg, s, d, h, a, sc, hx, ax in rows]
    return spark.createDataFrame(full, SCHEDULE_RAW)


def brute_form(results, team, n=5, default=1.5):
    """Form after each of `team`'s results: plain Python over (date, id, venue, for, against)."""
    mine = sorted(results)
    out = []
    for i in range(len(mine)):
        window = [r for r in mine[max(0, i - n + 1):i + 1] if r[3] is not None and r[4] is not None]
        used = len(window)
        out.append((mine[i][1], used,
                    sum(r[3] for r in window) / used if used else default,
                    sum(r[4] for r in window) / used if used else default))
    return out


def test_form_history_follows_each_result(spark):
    # A made-up league over two seasons: team T plays eight results, two on one day,
    # two with missing xG; one fixture is still to come.
    rows = [
        (1, "L", 2425, "2025-04-01", "T", "A", "1–0", 1.2, 0.4),
        (2, "L", 2425, "2025-04-08", "B", "T", "2–2", 1.5, 1.1),
        (3, "L", 2425, "2025-05-01", "T", "C", "0–1", None, 0.9),
        (4, "L", 2526, "2025-08-16", "D", "T", "0–0", 0.3, 0.8),
        (6, "L", 2526, "2025-08-23", "T", "A", "3–1", 2.4, 0.7),
        (5, "L", 2526, "2025-08-23", "B", "T", "1–1", 1.0, 1.0),
        (7, "L", 2526, "2025-09-01", "T", "B", "1–2", 0.6, None),
        (8, "L", 2526, "2025-09-14", "C", "T", "0–4", 0.2, 3.1),
        (9, "L", 2526, "2026-12-20", "T", "D", None, None, None),
    ]
    current = matches.current_matches(schedule(spark, rows), SETTINGS)
    got = form.form_history(current, SETTINGS).filter(F.col("team") == "T").orderBy(
        "datetime", "match_id").collect()
    sides = []
    for m, _, _, d, h, a, sc, hx, ax in rows:
        if sc is None:
            continue
        venue, xf, xa = ("home", hx, ax) if h == "T" else ("away", ax, hx)
        sides.append((d, m, venue, xf, xa))
    expected = brute_form(sides, "T")
    assert [(r["match_id"], r["used"]) for r in got] == [(e[0], e[1]) for e in expected]
    for row, (_, _, f_for, f_against) in zip(got, expected):
        assert row["form_for"] == pytest.approx(f_for)
        assert row["form_against"] == pytest.approx(f_against)
    assert [(r["season_start"], r["matchday"]) for r in got] == [
        (2024, 1), (2024, 2), (2024, 3), (2025, 1), (2025, 2), (2025, 3), (2025, 4), (2025, 5)]


def test_form_history_ends_at_current_form(spark):
    base = data_dir("sf0.001")
    history = entrypoints.form_history(spark, base)
    last = (history.groupBy("league", "team")
            .agg(F.max_by(F.struct("used", "form_for", "form_against"),
                          F.struct("datetime", "match_id")).alias("h"))
            .select("league", "team", "h.*")
            .toDF("league", "team", "h_used", "h_for", "h_against"))
    snapshot = entrypoints.recent_form(spark, base)
    joined = last.join(snapshot, ["league", "team"], "left")
    assert joined.count() == last.count() > 0
    assert joined.filter(F.col("used").isNull()).count() == 0
    mismatched = joined.filter((F.col("h_used") != F.col("used"))
                               | (F.abs(F.col("h_for") - F.col("form_for")) > 1e-9)
                               | (F.abs(F.col("h_against") - F.col("form_against")) > 1e-9))
    assert mismatched.count() == 0


@pytest.fixture()
def uncoalesced(spark):
    """Keep every shuffle partition, so small test groups span several sorted partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def log_rows(spark, rows):
    """Prediction rows from (prediction_id, run_at, tag, match_id, home, away)."""
    full = [(p, r, t, "L", m, None, None, None, h, a) for p, r, t, m, h, a in rows]
    return spark.createDataFrame(full, PREDICTION_LOG)

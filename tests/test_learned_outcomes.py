"""Learned outcome probabilities: laws, skill on the current season, and tiny training sets."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from matchcast import entrypoints
from matchcast.operators import learned_outcomes as lo
from tests.conftest import data_dir

ROW = "ph double, pa double, home_goals int, away_goals int"


def test_landed_predictions(spark):
    base = data_dir("sf0.01")
    found = entrypoints.fitted_probabilities(spark, base).toPandas()
    assert found["match_id"].is_unique and set(found["kind"]) == {"result", "fixture"}
    chances = found[["prob_home", "prob_draw", "prob_away"]]
    assert chances.min(axis=None) >= 0 and (chances.sum(axis=1) - 1).abs().max() < 1e-9
    results = entrypoints.match_features(spark, base).select("match_id", "home_goals", "away_goals")
    seen = spark.createDataFrame(found[found["kind"] == "result"]).join(results, "match_id").withColumnsRenamed(
        {"pred_home_goals": "ph", "pred_away_goals": "pa"})
    by_hand = lo.with_probabilities(seen.drop("prob_home", "prob_draw", "prob_away"))
    shares = results.agg(*[F.avg((lo.happened() == i).cast("int")) for i in range(3)]).first()
    constant = seen.withColumns({f"prob_{side}": F.lit(share) for side, share in zip(lo.OUTCOMES, shares)})
    assert lo.brier(seen) < min(lo.brier(by_hand), lo.brier(constant))


def test_few_results(spark, scratch):
    # Made-up predictions: no results at all, then home wins alone.
    later = spark.createDataFrame([(2.0, 1.0, 0, 0), (0.0, 3.0, 0, 0)], ROW)
    none = lo.fit_outcomes(spark.createDataFrame([], ROW))
    for r in lo.with_learned_probabilities(later, none).collect():
        assert (r.prob_home, r.prob_draw, r.prob_away) == pytest.approx((1 / 3,) * 3)
    home_wins = lo.fit_outcomes(spark.createDataFrame([(2.0, 1.0, 3, 0)] * 20, ROW))
    home_wins.save(f"{scratch}/model")
    first = lo.with_learned_probabilities(later, PipelineModel.load(f"{scratch}/model")).first()
    assert first.prob_home > 0.8 and first.prob_draw > 0 and first.prob_away > 0

"""Outcome probabilities learned from how earlier predictions turned out.

A multinomial logistic regression on the predicted goals takes the place of the hand-set
rule. It learns from past seasons' results and their last prediction before kickoff, so
the current season never affects its own probabilities. Training is distributed, and a
saved model scores any later table without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.predictions import with_probabilities

# Order of the classes in the model.
OUTCOMES = ("home", "draw", "away")


def happened() -> Column:
    """Class of a result: place of its outcome in OUTCOMES."""
    goals = F.col("home_goals") - F.col("away_goals")
    return F.when(goals > 0, 0.0).when(goals == 0, 1.0).otherwise(2.0)


def fit_outcomes(predicted: DataFrame) -> PipelineModel:
    """A model fitted to results with their predicted goals `ph` and `pa`.

    One level match of each outcome is added to the results. It keeps every outcome possible,
    and without any results all three are equally likely.
    """
    level = predicted.sparkSession.range(len(OUTCOMES)).select(
        F.lit(0.0).alias("ph"), F.lit(0.0).alias("pa"), F.col("id").cast("double").alias("happened"))
    rows = predicted.select("ph", "pa", happened().alias("happened")).unionByName(level)
    features = SQLTransformer(statement="SELECT *, ph - pa AS _lead, abs(ph - pa) AS _margin, ph + pa AS _total FROM __THIS__")
    return Pipeline(stages=[
        features, VectorAssembler(inputCols=["_lead", "_margin", "_total"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="happened", probabilityCol="_probability",
                           family="multinomial", regParam=1e-4)]).fit(rows)


def with_learned_probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add prob_home, prob_draw and prob_away to rows with `ph` and `pa`."""
    scored = model.transform(df).withColumn("_p", vector_to_array("_probability"))
    return scored.select(*df.columns, *[F.col("_p")[i].alias(f"prob_{side}") for i, side in enumerate(OUTCOMES)])


def brier(scored: DataFrame) -> float | None:
    """Mean squared difference between the three probabilities and what happened."""
    squares = sum(((F.col(f"prob_{side}") - (happened() == i).cast("int")) ** 2
                   for i, side in enumerate(OUTCOMES)), F.lit(0.0))
    return scored.agg(F.avg(squares)).first()[0]


def compare_rules(predicted: DataFrame, model: PipelineModel) -> tuple[float | None, float | None]:
    """Brier scores of the learned and of the hand-set probabilities on the same results."""
    return brier(with_learned_probabilities(predicted, model)), brier(with_probabilities(predicted))

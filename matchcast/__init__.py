"""matchcast: match forecasting and league analytics on Spark.

The package turns a landed football schedule feed and a log of goal
predictions into results, fixtures, team form, expected-goal estimates,
trained goal models, outcome probabilities, standings, projected tables,
gameweeks, accuracy metrics, per-team timelines and crest mappings, for any
number of leagues and seasons at once.

Layout:
    sources/    typed readers and writers of the landed tables
    functions/  column expressions (parsing, seasons, probabilities, text)
    operators/  DataFrame-to-DataFrame building blocks
    plans/      batch jobs that compose operators and write tables
    streaming/  Structured Streaming jobs that keep tables current
"""

from matchcast.settings import RunSettings

__all__ = ["RunSettings"]

"""Declared schemas of the landed tables.

Every reader passes one of these to Spark, so a file with a drifting or
missing column reads the same way on every run instead of being inferred.
"""

from pyspark.sql.types import (ArrayType, BinaryType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEDULE_RAW = _schema(
    ("match_id", LongType()), ("league", StringType()), ("season", IntegerType()),
    ("week", IntegerType()), ("day", StringType()), ("date", StringType()),
    ("time", StringType()), ("home_team", StringType()), ("home_xg", DoubleType()),
    ("score", StringType()), ("away_xg", DoubleType()), ("away_team", StringType()),
    ("attendance", IntegerType()), ("venue", StringType()), ("referee", StringType()),
    ("notes", StringType()), ("fetched_at", TimestampType()),
)

PREDICTION_LOG = _schema(
    ("prediction_id", LongType()), ("run_at", TimestampType()), ("model_tag", StringType()),
    ("league", StringType()), ("match_id", LongType()), ("datetime", TimestampType()),
    ("home_team", StringType()), ("away_team", StringType()),
    ("pred_home_goals", DoubleType()), ("pred_away_goals", DoubleType()),
)

GAMEWEEK_OVERRIDES = _schema(
    ("league", StringType()), ("gameweek", IntegerType()), ("start_date", DateType()),
    ("end_date", DateType()), ("priority", IntegerType()),
)

CREST_DIRECTORY = _schema(("entry_id", LongType()), ("name", StringType()), ("url", StringType()))

CREST_FALLBACKS = _schema(("name", StringType()), ("urls", ArrayType(StringType())))

CREST_PAYLOADS = _schema(
    ("url", StringType()), ("fetched_at", TimestampType()), ("status", IntegerType()),
    ("content", BinaryType()),
)

ASSET_LISTING = _schema(
    ("path", StringType()), ("modification_time", TimestampType()), ("length", LongType()),
)

TABLES = {
    "schedule_raw": SCHEDULE_RAW,
    "prediction_log": PREDICTION_LOG,
    "gameweek_overrides": GAMEWEEK_OVERRIDES,
    "crest_directory": CREST_DIRECTORY,
    "crest_fallbacks": CREST_FALLBACKS,
    "crest_payloads": CREST_PAYLOADS,
    "asset_listing": ASSET_LISTING,
}

# Tables that jobs write for later ones.
MATCHES = _schema(
    ("match_id", LongType()), ("league", StringType()), ("season_start", IntegerType()),
    ("datetime", TimestampType()), ("home_team", StringType()), ("away_team", StringType()),
    ("home_goals", IntegerType()), ("away_goals", IntegerType()),
    ("home_xg", DoubleType()), ("away_xg", DoubleType()),
)
FIXTURES = StructType([f for f in MATCHES if not f.name.endswith("_goals")])
STANDINGS = _schema(
    ("league", StringType()), ("team", StringType()), ("Pos", IntegerType()),
    *[(name, LongType()) for name in ("P", "W", "D", "L", "GF", "GA", "GD", "Pts")],
)
STORED = {"results": MATCHES, "fixtures": FIXTURES, "predictions": PREDICTION_LOG, "standings": STANDINGS}
# Later jobs cannot do without these.
REQUIRED = {"results", "fixtures"}

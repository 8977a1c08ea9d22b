"""Validation of landed schedule rows.

Rows whose date or score cannot be used are set aside with a reason; all
other rows pass on unchanged. Every landed row is judged on its own, so the
split is a pair of filters on one scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.parsing import goals_from_score, kickoff_from_date
from matchcast.operators.matches import as_of_instant
from matchcast.settings import RunSettings


def quarantine_reason(settings: RunSettings) -> Column:
    """First reason that applies to a landed row, or null for a usable row.

    bad_date: a date that does not parse; bad_score: a score with either side
    unparsable; future_score: a parsed score on a match with no kickoff or a
    kickoff at or after as_of.
    """
    kickoff = kickoff_from_date(F.col("date"))
    home, away = goals_from_score(F.col("score"))
    both = home.isNotNull() & away.isNotNull()
    return (F.when(F.col("date").isNotNull() & kickoff.isNull(), "bad_date")
            .when(F.col("score").isNotNull() & ~both, "bad_score")
            .when(both & (kickoff.isNull() | (kickoff >= as_of_instant(settings))), "future_score"))


def split_quarantine(raw: DataFrame, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reason, rows passed on unchanged)."""
    judged = raw.withColumn("reason", quarantine_reason(settings))
    bad = judged.filter(F.col("reason").isNotNull()).select(
        "match_id", "fetched_at", "date", "score", "reason")
    good = judged.filter(F.col("reason").isNull()).select(*raw.columns)
    return bad, good

"""Parsing of the feed's text columns into typed values.

Unusable text never raises: it becomes null, and the match is then treated
as not yet played.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed separates home and away goals with an en dash (U+2013).
SCORE_SEPARATOR = "–"


def kickoff_from_date(date_text: Column) -> Column:
    """Kickoff as a UTC timestamp at midnight of a strict yyyy-MM-dd date.

    Null, empty, 'TBD', 'tbc', impossible dates and any other text give null.
    The result is the same instant whatever the session time zone.
    """
    shaped = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.when(shaped, F.timestamp_seconds(F.unix_date(day).cast("long") * 86400))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _goal(side: Column) -> Column:
    trimmed = F.trim(side)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int"))


def goals_from_score(score: Column) -> tuple[Column, Column]:
    """Home and away goals from score text, each side parsed on its own.

    The text is split at its first en dash and each side trimmed of spaces; a
    side that is missing or not only ASCII digits is null. '2–1' gives 2 and 1,
    '10 – 0' gives 10 and 0, '3–' gives 3 and null, while a hyphen ('2-1') or
    a shoot-out ('(4) 1–1 (3)') gives nulls.
    """
    parts = F.split(score, SCORE_SEPARATOR, 2)
    return _goal(F.get(parts, 0)), _goal(F.get(parts, 1))

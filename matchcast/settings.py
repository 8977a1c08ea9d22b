"""Run settings shared by every job.

No job reads the wall clock: the moment a run treats as "now" is part of its
settings, so re-running a job on the same landed data gives the same answer.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Moment the landed snapshot was taken; runs use it unless told otherwise
# (session option "matchcast.as_of", or an explicit RunSettings).
SNAPSHOT_AS_OF = "2027-01-08 18:00:00"

AS_OF_OPTION = "matchcast.as_of"


def season_start_of(day: dt.date | dt.datetime) -> int:
    """Start year of the season holding `day`: August onwards opens a season."""
    return day.year if day.month >= 8 else day.year - 1


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one run.

    as_of: UTC time the run treats as now.
    result_buffer_hours: a played match counts as a result only once its
        kickoff is this many hours before as_of.
    form_matches: how many latest results make a team's form.
    form_default: form value for a team with no usable result.
    """

    as_of: str = SNAPSHOT_AS_OF
    result_buffer_hours: int = 6
    form_matches: int = 5
    form_default: float = 1.5
    first_season: int = 2018
    league_filter: tuple[str, ...] | None = field(default=None)

    @property
    def as_of_datetime(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.as_of)

    @property
    def as_of_epoch_seconds(self) -> int:
        """as_of as seconds since the epoch, reading the text as UTC."""
        return calendar.timegm(self.as_of_datetime.timetuple())

    @property
    def current_season(self) -> int:
        return season_start_of(self.as_of_datetime)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunSettings":
        """Settings for a run, taking as_of from the session when it is set."""
        as_of = spark.conf.get(AS_OF_OPTION, None)
        return cls(as_of=as_of) if as_of else cls()

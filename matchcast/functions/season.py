"""Season arithmetic.

A season is named by its start year y. The feed's compact code is
(y % 100) * 100 + (y + 1) % 100, so 1999/00 is 9900 and 2000/01 is 1: codes
do not sort in time, and every ordering uses the start year instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions.parsing import utc_day

# First two code digits at or above this value belong to the 1900s.
CENTURY_PIVOT = 90


def season_start_from_code(code: Column) -> Column:
    """Start year of a season code: 9900 -> 1999, 1 -> 2000, 2627 -> 2026."""
    yy = F.floor(code / 100).cast("int")
    return F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)


def season_start_from_time(ts: Column) -> Column:
    """Start year of the season holding a timestamp: August onwards opens one."""
    day = utc_day(ts)
    return F.when(F.month(day) >= 8, F.year(day)).otherwise(F.year(day) - 1)


def season_code(start: Column) -> Column:
    return (start % 100) * 100 + (start + 1) % 100


def season_label(start: Column) -> Column:
    """Display label such as '1999/00' or '2026/27'."""
    return F.concat(start.cast("string"), F.lit("/"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def season_code_ranges(first: int, last: int) -> list[tuple[int, int]]:
    """Contiguous ranges of stored codes whose start year lies in first..last.

    A code's start year depends only on code div 100, so the years map to
    blocks of 100 codes; blocks of consecutive years merge, and a range that
    crosses 1999/2000 splits in two (9900-9999 and 0-99).
    """
    blocks = sorted(((y % 100) * 100, (y % 100) * 100 + 99) for y in range(first, last + 1))
    merged: list[tuple[int, int]] = []
    for lo, hi in blocks:
        if merged and lo == merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], hi)
        else:
            merged.append((lo, hi))
    return merged

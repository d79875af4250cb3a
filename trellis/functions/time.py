"""Time parsing and interval arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of every time held as text in the clinical exports.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400.0
# Days per year used to turn an age in days into years.
DAYS_PER_YEAR = 365.242


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp.

    Null, blank, other layouts and impossible values (month 13, February 30,
    hour 25) give null instead of an error.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(SECONDS_PER_DAY)


def event_within(elapsed: Column | str, days: float = 30) -> Column:
    """1 when ``elapsed`` is strictly under ``days`` (negatives count), else 0.

    A missing interval (no event) gives 0.
    """
    return F.when(_col(elapsed) < F.lit(days), F.lit(1)).otherwise(F.lit(0)).cast("int")


def age_years(birth: Column | str, at: Column | str) -> Column:
    """Whole years between two timestamps, rounded half to even."""
    return F.bround(elapsed_days(birth, at) / F.lit(DAYS_PER_YEAR), 0).cast("double")

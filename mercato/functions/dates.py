"""The three meanings of "days" used across the reports.

* calendar days: midnights crossed, ``date(later) - date(earlier)``;
* elapsed days: whole 24-hour periods, truncated;
* fractional days: seconds / 86,400.

23:00 to 01:00 the next day is 1 calendar day, 0 elapsed days and 1/12
fractional day. They are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_days(later: Column, earlier: Column) -> Column:
    """Calendar days between two timestamps or dates, as int."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from earlier to later, truncated toward zero (bigint)."""
    return F.timestamp_diff("DAY", earlier, later)


def fractional_days(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds / 86,400, negative if reversed (double)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 86_400e6

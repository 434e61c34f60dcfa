"""Times written as digits only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_time(digits: Column) -> Column:
    """Timestamp of 23 digits: year (4), month, day, hour, minute, second (2
    each) and nanoseconds (9) in UTC, cut to microseconds. NULL for other text
    and for times that do not exist."""
    year, month, day, hour, minute = (
        digits.substr(start, size).try_cast("int") for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2)))
    seconds = F.concat(digits.substr(13, 2), F.lit("."), digits.substr(15, 6)).try_cast("decimal(16,6)")
    return F.when(digits.rlike(r"^[0-9]{23}\z") & (seconds < 60),
                  F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")))

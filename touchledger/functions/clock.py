"""Derive day, hour and time-of-day buckets from timestamps in seconds since the log start."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Lookback window: an order counts as a conversion for impressions up to this long before it.
CONVERSION_WINDOW = 30 * DAY

# Inclusive hour range of each time period; all other hours are night.
TIME_PERIODS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 22)}

# "nearest" rounds half to even, so the day rolls over at noon and hours range from 0 to 24.
# "floor" truncates to completed days and hours, matching calendar semantics.
Bucketing = Literal["nearest", "floor"]
_ROUNDING_FUNCTIONS = {"nearest": F.rint, "floor": F.floor}


def day_number(timestamp: Column, bucketing: Bucketing = "nearest") -> Column:
    """Return the day bucket of a timestamp, relative to the start of the log."""
    return _ROUNDING_FUNCTIONS[bucketing](timestamp / DAY).cast("int")


def hour_of_day(timestamp: Column, bucketing: Bucketing = "nearest") -> Column:
    """Return the hour-of-day bucket of a timestamp."""
    return _ROUNDING_FUNCTIONS[bucketing](timestamp % DAY / HOUR).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp - timestamp % HOUR


def time_period(hour: Column) -> Column:
    """Map an hour to morning, afternoon, evening or night."""
    period_cases = [
        F.when(hour.between(*bounds), name) for name, bounds in TIME_PERIODS.items()
    ]
    return F.coalesce(*period_cases, F.lit("night"))

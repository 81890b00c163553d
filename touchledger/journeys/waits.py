"""Conversion lag: the time from a user's first impression to their latest conversion.

A conversion may be logged before the first impression, so the lag can be negative.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.bands import band_columns
from touchledger.functions.clock import DAY, HOUR, WEEK
from touchledger.functions.touches import conversion_time
from touchledger.operators.distributions import describe
from touchledger.operators.reports import percent_of_total

# Maps each reported lag window to its inclusive upper bound in hours.
WINDOWS = {
    "0-1 hours": 1,
    "1-6 hours": 6,
    "6-24 hours": 24,
    "1-3 days": 72,
    "3-7 days": 168,
    "7+ days": inf,
}


def time_to_conversion_seconds() -> Column:
    """Return the aggregate for a user's conversion lag; null without a conversion timestamp."""
    return F.max(conversion_time()) - F.min("timestamp")


def user_conversion_lags(silver: DataFrame) -> DataFrame:
    """Return the lag in seconds, hours and days for each user with a conversion timestamp."""
    seconds = F.col("seconds")
    return (
        silver.groupBy("uid")
        .agg(time_to_conversion_seconds().alias("seconds"))
        .where(seconds.isNotNull())
        .withColumns({"hours": seconds / HOUR, "days": seconds / DAY})
    )


def conversion_lag_statistics(silver: DataFrame) -> DataFrame:
    """Return one row with the mean, spread, range and exact quartiles of the conversion lag."""
    return describe_conversion_lags(user_conversion_lags(silver))


def describe_conversion_lags(lags: DataFrame) -> DataFrame:
    """Compute `conversion_lag_statistics` from per-converter lags in the `hours` column."""
    stats = describe(lags, "hours", count_as="converters")
    return stats.withColumn("median_days", F.col("median_hours") / (DAY // HOUR))


def conversion_lag_histogram(
    silver: DataFrame, max_lag: int = WEEK, bins: int = 50
) -> DataFrame:
    """Count users per equal-width bin from 0 to `max_lag` seconds; bin -1 holds negative lags."""
    seconds = F.col("seconds")
    width = max_lag / bins
    bin_no = F.col("bin_no")
    bin_expr = F.when(seconds < 0, -1).otherwise(
        F.least(F.floor(seconds / width), F.lit(bins - 1))
    )
    start = F.when(bin_no >= 0, bin_no * width / HOUR)
    end = start + width / HOUR
    return (
        user_conversion_lags(silver)
        .where(seconds <= max_lag)
        .groupBy(bin_expr.cast("int").alias("bin_no"))
        .agg(F.count("*").alias("users"))
        .select(bin_no, start.alias("start_hours"), end.alias("end_hours"), "users")
    )


def conversion_lag_windows(silver: DataFrame) -> DataFrame:
    """Return the count and share of converting users in each lag window."""
    return (
        user_conversion_lags(silver)
        .groupBy(*band_columns(F.col("hours"), WINDOWS, "time_window"))
        .agg(F.count("*").alias("conversions"))
        .withColumn("pct_of_conversions", percent_of_total("conversions"))
        .orderBy("sort_order")
    )

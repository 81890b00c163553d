"""Aggregate traffic by hour, day and day of week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import measures, percent
from touchledger.operators.reports import over_global_window

DAYS_PER_WEEK = 7


def by_hour(silver_df: DataFrame) -> DataFrame:
    """Aggregate counts, rates and average costs by hour of day across all days."""
    count_aggs = measures(
        "impressions", "clicks", "conversions", "attributed_conversions"
    )
    return (
        silver_df.groupBy("hour_of_day", "time_period")
        .agg(*count_aggs, *measures("ctr", "cvr", "avg_cost", "avg_cpo"))
        .orderBy("hour_of_day")
    )


def by_day(silver_df: DataFrame) -> DataFrame:
    """Aggregate daily volume, conversions and spend. Conversions count on the impression's day."""
    count_aggs = measures("impressions", "conversions", "attributed_conversions")
    return (
        silver_df.groupBy("day_number")
        .agg(*count_aggs, *measures("cvr", daily_spend="spend"))
        .orderBy("day_number")
    )


def by_day_of_week(silver_df: DataFrame) -> DataFrame:
    """Compare traffic by day of week. The log has no calendar dates, so days are numbered 0-6."""
    daily_df = silver_df.groupBy("day_number").agg(
        *measures("impressions", "conversions", "spend")
    )
    day_of_week_df = daily_df.groupBy(
        (F.col("day_number") % DAYS_PER_WEEK).alias("week_slot")
    ).agg(
        F.count("*").alias("days_observed"),
        *(F.sum(name).alias(name) for name in ("impressions", "conversions", "spend")),
        F.avg("impressions").alias("impressions_per_day"),
        percent(F.sum("conversions"), F.sum("impressions")).alias("cvr"),
    )
    overall_cvr = percent(
        over_global_window(F.sum("conversions")),
        over_global_window(F.sum("impressions")),
    )
    return day_of_week_df.withColumn(
        "cvr_lift", F.try_divide("cvr", overall_cvr)
    ).orderBy("week_slot")


def days_without_traffic(silver_df: DataFrame) -> DataFrame:
    """Return the days with no impressions between day 0 and the last observed day."""
    observed_days_df = (
        silver_df.select("day_number")
        .distinct()
        .agg(F.collect_list("day_number").alias("days"))
    )
    expected_days = F.sequence(F.lit(0), F.array_max("days"))
    return observed_days_df.select(
        F.explode(F.array_except(expected_days, "days")).alias("day_num")
    )

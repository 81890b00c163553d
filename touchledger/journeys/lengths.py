"""Analyse impressions and campaigns per user, and how they relate to conversion.

Impressions with a null `uid` are grouped as a single user throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import measures, percent
from touchledger.operators.distributions import describe
from touchledger.operators.reports import percent_of_total


def user_activity(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate touches, clicks, conversion status, cost and any `extra_aggs` per user."""
    return silver.groupBy("uid").agg(
        *measures(touchpoints="impressions", total_clicks="clicks"),
        _converted(),
        F.bool_or("attribution").alias("attributed"),
        *measures(total_cost="spend"),
        *extra_aggs,
    )


def length_statistics(silver: DataFrame) -> DataFrame:
    """Summarise touches per user for converters, non-converters and all users."""
    return describe_lengths(user_activity(silver))


def describe_lengths(activity: DataFrame) -> DataFrame:
    """Compute `length_statistics` from the output of `user_activity`."""
    status = F.when(F.col("converted"), "Converted").otherwise("Not Converted")
    users = activity.withColumn("status", F.explode(F.array(status, F.lit("All"))))
    return describe(users, "touchpoints", count_as="user_count", keys=["status"])


def length_histogram(silver: DataFrame, max_length: int = 20) -> DataFrame:
    """Count users by journey length and conversion status, for 1 to `max_length` touches."""
    return (
        user_activity(silver)
        .where(F.col("touchpoints") <= max_length)
        .groupBy("touchpoints", "converted")
        .agg(
            F.count("*").alias("users"),
            F.count_if("attributed").alias("attributed_users"),
            F.sum("total_clicks").alias("total_clicks"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def compare_single_and_multi_touch(silver: DataFrame) -> DataFrame:
    """Compare single- and multi-touch users. Attribution models only matter for the latter."""
    journey_type = F.when(F.col("touchpoints") == 1, "Single-Touch").otherwise(
        "Multi-Touch"
    )
    return (
        user_activity(silver)
        .groupBy(journey_type.alias("journey_type"))
        .agg(
            F.count("*").alias("total_users"),
            F.count_if("converted").alias("conversions"),
            F.count_if("attributed").alias("attributed_conversions"),
        )
        .withColumns(
            {
                "conversion_rate": percent("conversions", "total_users"),
                "attribution_rate": percent("attributed_conversions", "conversions"),
                "pct_of_users": percent_of_total("total_users"),
                "pct_of_converters": percent_of_total("conversions"),
            }
        )
    )


def by_campaign_diversity(silver: DataFrame, campaign_cap: int = 4) -> DataFrame:
    """Compute conversion rates by distinct campaigns seen, from 0 to `campaign_cap` or more."""
    campaign_count = F.col("campaigns")
    label = F.when(
        campaign_count < campaign_cap, campaign_count.cast("string")
    ).otherwise(f"{campaign_cap}+")
    return (
        silver.groupBy("uid")
        .agg(F.count_distinct("campaign").alias("campaigns"), _converted())
        .groupBy(label.alias("campaigns_seen"))
        .agg(F.count("*").alias("users"), F.count_if("converted").alias("converters"))
        .withColumns(
            {
                "conversion_rate": percent("converters", "users"),
                "pct_of_converters": percent_of_total("converters"),
            }
        )
    )


def _converted() -> Column:
    return F.bool_or("conversion").alias("converted")

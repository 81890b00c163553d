"""Aggregate traffic volume in the silver table, overall and by context feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY
from touchledger.functions.measures import measure, measures
from touchledger.schemas import CONTEXT_FEATURES


def overview(silver_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the silver table's size, time span and outcome totals."""
    return silver_df.agg(*overview_aggregates())


def overview_aggregates() -> list[Column]:
    """Return the aggregate expressions for `overview` so they can share a scan with others."""
    min_timestamp = F.min("timestamp")
    max_timestamp = F.max("timestamp")
    return [
        measure("impressions").alias("total_impressions"),
        F.count_distinct("uid").alias("unique_users"),
        F.count_distinct("campaign").alias("unique_campaigns"),
        min_timestamp.alias("min_timestamp"),
        max_timestamp.alias("max_timestamp"),
        ((max_timestamp - min_timestamp) / DAY).alias("duration_days"),
        F.max("day_number").alias("max_day_number"),
        *measures(total_clicks="clicks", total_conversions="conversions"),
        *measures("attributed_conversions"),
        F.count_distinct("conversion_id").alias("unique_conversion_ids"),
    ]


def by_context(silver_df: DataFrame) -> DataFrame:
    """Aggregate volume, spend and rates for each value of each context feature, including null."""
    metric_cols = ["click", "conversion", "cost"]
    return (
        silver_df.unpivot(metric_cols, CONTEXT_FEATURES, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(*measures("impressions", "clicks", "conversions", "spend", "ctr", "cvr"))
    )

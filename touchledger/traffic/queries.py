"""Run the traffic reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers.silver import read_silver
from touchledger.traffic import rhythm, volume


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver table: rows, users, campaigns, time span and outcomes."""
    return volume.overview(read_silver(spark, data_dir))


def context_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance metrics for each value of the nine context features."""
    return volume.by_context(read_silver(spark, data_dir))


def hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks, conversions and costs by hour of day."""
    return rhythm.by_hour(read_silver(spark, data_dir))


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily impressions, conversions and spend."""
    return rhythm.by_day(read_silver(spark, data_dir))


def day_of_week_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic volume and conversion rate by day of week."""
    return rhythm.by_day_of_week(read_silver(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days missing from the silver table, since these gaps would bias trends."""
    return rhythm.days_without_traffic(read_silver(spark, data_dir))

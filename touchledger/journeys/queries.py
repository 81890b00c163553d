"""Run the journey and path analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.journeys import lengths, movement, paths, waits
from touchledger.layers.silver import read_silver
from touchledger.sources.sinks import publish


def user_touch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate touches, clicks, conversion status and cost per user, skipping costly sequences."""
    return lengths.user_activity(read_silver(spark, data_dir))


def journey_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise impressions per user for converters, non-converters and all users."""
    return lengths.length_statistics(read_silver(spark, data_dir))


def journey_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with 1 to 20 touches by journey length and conversion status."""
    return lengths.length_histogram(read_silver(spark, data_dir))


def single_vs_multi_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user counts and conversion rates of single-touch and multi-touch journeys."""
    return lengths.compare_single_and_multi_touch(read_silver(spark, data_dir))


def conversion_by_campaign_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user conversion rates by the number of distinct campaigns seen."""
    return lengths.by_campaign_diversity(read_silver(spark, data_dir))


def time_to_conversion_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converter's conversion lag in seconds, hours and days."""
    return waits.user_conversion_lags(read_silver(spark, data_dir))


def time_to_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and exact quartiles of time from first impression to conversion."""
    return waits.conversion_lag_statistics(read_silver(spark, data_dir))


def time_to_conversion_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of conversion lags of up to one week."""
    return waits.conversion_lag_histogram(read_silver(spark, data_dir))


def conversion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of converters in each lag window, from under an hour to over a week."""
    return waits.conversion_lag_windows(read_silver(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign sequence, clicks and cost leading up to each conversion."""
    return paths.conversion_paths(read_silver(spark, data_dir))


def conversion_paths_sample_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic sample of 10,000 full conversion paths for analysts to browse."""
    return publish(
        paths.sample_paths(read_silver(spark, data_dir)), output, "path_sample"
    )


def conversion_path_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and exact quartiles of touches per conversion path."""
    return paths.length_statistics(read_silver(spark, data_dir))


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent campaign sequences that end in a conversion."""
    return paths.common_patterns(read_silver(spark, data_dir))


def exposure_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign performance by exposure number to show ad wear-in and wear-out."""
    return movement.frequency_response(read_silver(spark, data_dir))


def campaign_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign-to-campaign transition statistics across user journeys."""
    return movement.transitions(read_silver(spark, data_dir))

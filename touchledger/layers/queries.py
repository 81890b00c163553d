"""Build individual layers from a data directory.

Jobs that persist a table write it to `output`, or to a scratch location by default, and return
the persisted table.
"""

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers import bronze, silver
from touchledger.layers.touchpoints import campaign_touchpoints
from touchledger.layers.user_journeys import journey_segments, user_journeys
from touchledger.sources.sinks import publish
from touchledger.sources.tables import read_input


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw log."""
    return bronze.preview(read_input(spark, data_dir, "impressions"))


def impression_content_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw log by impression content."""
    return silver.deduplicate_impressions(read_input(spark, data_dir, "impressions"))


def silver_clean_impressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the billed impressions with boolean flags, nulls for sentinels, and time buckets."""
    return publish(silver.read_silver(spark, data_dir), output, "clean_impressions")


def gold_user_journeys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's journey sequences and totals, built from the persisted silver table."""
    journeys = user_journeys(silver_clean_impressions(spark, data_dir))
    return publish(journeys, output, "user_journeys")


def gold_journey_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write journeys in segments of up to 1,000 touches, for logs with very long journeys."""
    segments = journey_segments(silver_clean_impressions(spark, data_dir))
    return publish(segments, output, "journey_segments")


def gold_campaign_touchpoints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each impression with its journey position, built from the persisted silver table."""
    touchpoints = campaign_touchpoints(silver_clean_impressions(spark, data_dir))
    return publish(touchpoints, output, "campaign_touchpoints")

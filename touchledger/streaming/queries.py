"""Run the streaming queries on a data directory and return their output tables.

Each stream writes its tables and checkpoints to `output`, or to a scratch directory by default.
Rerunning with the same `output` processes only new files. If `interval` is set, the stream runs
continuously instead of stopping once all available data has been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from touchledger.sources.scratch import create_scratch_folder
from touchledger.sources.tables import stream_input
from touchledger.streaming import campaigns, cleaning, monitor, orders, users
from touchledger.streaming.runtime import Destination


def stream_raw_to_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming log lines and quarantine malformed records."""
    lines_df = stream_input(spark, data_dir, "raw_lines")
    return cleaning.clean_lines(
        lines_df, _resolve_destination(spark, output, interval)
    ).finish()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count data quality violations per hour in the impression stream and flag hours with none."""
    bronze_df = stream_input(spark, data_dir, "impressions")
    return monitor.monitor_quality(
        bronze_df, _resolve_destination(spark, output, interval)
    ).finish()


def stream_campaign_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the impression stream and aggregate it by campaign and hour."""
    bronze_df = stream_input(spark, data_dir, "impressions")
    return campaigns.maintain_campaign_hours(
        bronze_df, _resolve_destination(spark, output, interval)
    ).finish()


def stream_user_journeys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each user's journey totals and first and last touch from the impression stream."""
    bronze_df = stream_input(spark, data_dir, "impressions")
    return users.maintain_journeys(
        bronze_df, _resolve_destination(spark, output, interval)
    ).finish()


def stream_order_last_click(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match each order to the last preceding click from the impression and order streams."""
    return orders.maintain_matched_orders(
        stream_input(spark, data_dir, "impressions"),
        stream_input(spark, data_dir, "conversion_orders"),
        _resolve_destination(spark, output, interval),
    ).finish()


def _resolve_destination(
    spark: SparkSession, output: str | None, interval: str | None
) -> Destination:
    return Destination(output or create_scratch_folder(spark, "stream"), interval)

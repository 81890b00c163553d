"""Monitor hourly data quality metrics for incoming impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import hour_start
from touchledger.layers.silver import is_billed
from touchledger.quality.profiles import violation_aggregates
from touchledger.streaming.runtime import (
    Destination,
    StreamingTable,
    maintain_aggregate,
)


def hourly_quality(bronze_df: DataFrame) -> DataFrame:
    """Count data quality violations per hour in a batch or streaming DataFrame.

    An hour meets expectations if it has no null user IDs and no negative costs.
    """
    null_uids, negative_costs, bad_attributions = violation_aggregates()
    hourly_df = bronze_df.groupBy(
        hour_start(F.col("timestamp")).alias("hour_start")
    ).agg(
        F.count("*").alias("total_rows"),
        null_uids,
        negative_costs,
        (F.count("*") - F.count_if(is_billed())).alias("dropped_rows"),
        bad_attributions,
    )
    return hourly_df.withColumn(
        "meets_expectations", F.greatest("null_uids", "negative_costs") == 0
    )


def monitor_quality(bronze_df: DataFrame, destination: Destination) -> StreamingTable:
    """Maintain the `hourly_quality` table for a stream. The state store holds one row per hour."""
    return maintain_aggregate(
        hourly_quality(bronze_df), ["hour_start"], destination, "hourly_quality"
    )

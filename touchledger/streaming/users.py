"""Incrementally update per-user journey totals from impressions that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import measures
from touchledger.functions.touches import conversion_time, touch_struct
from touchledger.layers.silver import clean
from touchledger.session import session_settings
from touchledger.streaming.runtime import (
    ROCKSDB_STATE_SETTINGS,
    Destination,
    StreamingTable,
    maintain_aggregate,
)


def journey_totals(silver_df: DataFrame) -> DataFrame:
    """Compute each user's first touch, last touch and journey totals from a batch or a stream.

    All aggregates can be merged in any order, so high-volume users are partially aggregated before
    the shuffle. Per-user state holds the set of campaigns seen rather than the full touch history.
    """
    first_touch = F.min(touch_struct("campaign"))
    last_touch = F.max(touch_struct("campaign"))
    return silver_df.groupBy("uid").agg(
        first_touch["timestamp"].alias("first_timestamp"),
        last_touch["timestamp"].alias("last_timestamp"),
        first_touch["campaign"].alias("first_touch_campaign"),
        last_touch["campaign"].alias("last_touch_campaign"),
        *measures(
            total_impressions="impressions", total_clicks="clicks", total_cost="spend"
        ),
        F.size(F.collect_set("campaign")).cast("long").alias("unique_campaigns"),
        F.bool_or("conversion").alias("converted"),
        F.bool_or("attribution").alias("platform_attributed"),
        F.max(conversion_time()).alias("conversion_timestamp"),
    )


def maintain_journeys(bronze_df: DataFrame, destination: Destination) -> StreamingTable:
    """Materialize `journey_totals` from a stream of bronze impressions."""
    with session_settings(bronze_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return maintain_aggregate(
            journey_totals(clean(bronze_df)), ["uid"], destination, "journeys"
        )

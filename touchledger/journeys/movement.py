"""Exposure frequency and campaign transitions. Touches without a user or campaign are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import measures
from touchledger.functions.touches import has_user_and_campaign
from touchledger.operators.running import (
    agg_preceding,
    previous_row,
    with_window_columns,
)
from touchledger.schemas import TOUCH_ORDER


def frequency_response(silver: DataFrame, max_exposure: int = 20) -> DataFrame:
    """Compute each campaign's rates by exposure number (a user's first, second, ... impression).

    The `max_exposure` bucket also includes all later exposures.
    """
    exposures = with_window_columns(
        silver.where(has_user_and_campaign()),
        ["uid", "campaign"],
        TOUCH_ORDER,
        seen_before=agg_preceding(F.sum, F.lit(1)),
    )
    exposure = F.least(F.zeroifnull("seen_before") + 1, F.lit(max_exposure)).cast("int")
    return exposures.groupBy("campaign", exposure.alias("exposure")).agg(
        *measures("impressions", "clicks", "conversions", "spend", "ctr", "cvr")
    )


def transitions(silver: DataFrame) -> DataFrame:
    """Compute counts, probability, mean time gap and conversions per campaign transition."""
    touches = silver.where(has_user_and_campaign())
    lagged = with_window_columns(
        touches, ["uid"], TOUCH_ORDER, origin=previous_row("campaign", "timestamp")
    )
    transition_count = F.count("*")
    return (
        lagged.where(F.col("origin").isNotNull())
        .withColumns(
            {
                "from_campaign": F.col("origin.campaign"),
                "to_campaign": F.col("campaign"),
            }
        )
        .groupBy("from_campaign", "to_campaign")
        .agg(
            transition_count.alias("transitions"),
            F.count_distinct("uid").alias("users"),
            (
                transition_count
                / F.sum(transition_count).over(Window.partitionBy("from_campaign"))
            ).alias("probability"),
            F.avg(F.col("timestamp") - F.col("origin.timestamp")).alias(
                "avg_gap_seconds"
            ),
            F.count_if("conversion").alias("converting_transitions"),
        )
    )

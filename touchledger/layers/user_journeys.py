"""Build the gold journey tables: each user's ordered touches, totals and conversion outcome."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import CPO
from touchledger.functions.touches import conversion_time
from touchledger.operators.sequences import (
    SEGMENT_COLUMN,
    SequenceAggregation,
    DelimitedSequence,
    Total,
    shift_array_right,
)
from touchledger.schemas import TOUCH_ORDER

SEPARATOR = "|"


def user_journeys(silver: DataFrame) -> DataFrame:
    """Return each user's totals and full campaign, click and time-gap sequences in touch order.

    Impressions with a null `uid` form a single journey. It mixes many users, so its time gaps are
    null. Users with multiple conversions get the latest conversion timestamp.
    """
    return _select_journey_columns(_journey_fold().apply(silver), ["uid"])


def journey_segments(silver: DataFrame, touches_per_segment: int = 1000) -> DataFrame:
    """Return the journeys table with long journeys split into rows numbered by `segment_no`.

    No touches are dropped. Each row aggregates its own touches, and its first time gap is measured
    from the previous segment. This keeps every value under Spark's 2 GB limit, which the sequence
    of a shared device would exceed at about 200 million touches.
    """
    segments = _journey_fold().apply_in_segments(silver, touches_per_segment)
    return _select_journey_columns(segments, ["uid", SEGMENT_COLUMN])


def _select_journey_columns(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    touch_count = F.col("total_impressions")
    duration_days = F.col("last_touch_day") - F.col("first_touch_day")
    first_timestamp = F.col("first_step.timestamp")
    campaign_count = F.size("campaigns").cast("long")
    conversion_ids = F.when(
        F.size("orders") > 0, F.array_join(F.sort_array("orders"), SEPARATOR)
    )
    return aggregated.select(
        *keys,
        "first_touch_day",
        "last_touch_day",
        duration_days.alias("journey_length_days"),
        first_timestamp.alias("first_timestamp"),
        "conversion_timestamp",
        (F.col("conversion_timestamp") - first_timestamp).alias(
            "time_to_conversion_seconds"
        ),
        "total_impressions",
        "total_clicks",
        "total_cost",
        "converted",
        "platform_attributed",
        "actual_cpo_sum",
        (F.col("predicted_cpo_sum") / touch_count).alias("avg_predicted_cpo"),
        "total_clicks_before_conversion",
        "campaign_sequence",
        "click_sequence",
        F.when(F.col("uid").isNotNull(), F.col("gaps")).alias("time_gaps_seconds"),
        conversion_ids.alias("conversion_ids"),
        campaign_count.alias("unique_campaigns"),
        F.col("first_step.campaign").alias("first_touch_campaign"),
        F.col("last_step.campaign").alias("last_touch_campaign"),
        (campaign_count > 1).alias("cross_channel_journey"),
        F.zeroifnull(F.try_divide(duration_days, touch_count - 1)).alias(
            "avg_days_between_touches"
        ),
        F.when(F.col("platform_attributed"), F.col("total_cost")).alias(
            "user_acquisition_cost"
        ),
    )


def _journey_fold() -> SequenceAggregation:
    click = F.col("click").cast("int")
    return SequenceAggregation(
        keys=["uid"],
        order=TOUCH_ORDER,
        payload=["campaign", click.alias("click"), "conversion_id"],
        totals={
            "first_touch_day": Total(F.min, F.col("day_number")),
            "last_touch_day": Total(F.max, F.col("day_number")),
            "conversion_timestamp": Total(F.max, conversion_time()),
            "total_impressions": Total(F.sum, F.lit(1)),
            "total_clicks": Total(F.sum, click),
            "total_cost": Total(F.sum, F.col("cost")),
            "converted": Total(F.max, F.col("conversion")),
            "platform_attributed": Total(F.max, F.col("attribution")),
            "actual_cpo_sum": Total(F.sum, F.col("cost_per_order_actual")),
            "predicted_cpo_sum": Total(F.sum, F.col(CPO)),
            "total_clicks_before_conversion": Total(F.max, F.col("click_nb")),
        },
        texts={
            "campaign_sequence": DelimitedSequence(
                lambda steps: steps["campaign"], SEPARATOR
            ),
            "click_sequence": DelimitedSequence(
                lambda steps: steps["click"], SEPARATOR
            ),
            "gaps": DelimitedSequence(_time_gaps, SEPARATOR),
        },
        sets={"campaigns": "campaign", "orders": "conversion_id"},
    )


def _time_gaps(steps: Column) -> Column:
    timestamps = steps["timestamp"]
    return F.zip_with(
        timestamps,
        shift_array_right(timestamps),
        lambda curr, prev: curr - F.coalesce(prev, curr),
    )

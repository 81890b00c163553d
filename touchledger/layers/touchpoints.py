"""Build the gold touchpoints table: one row per silver impression, with its journey position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY
from touchledger.functions.touches import conversion_time
from touchledger.operators.running import (
    agg_preceding,
    agg_group,
    previous_row,
    with_window_columns,
)
from touchledger.schemas import TOUCH_ORDER

# Silver columns passed through unchanged, in output order.
PASSTHROUGH_COLUMNS = (
    "impression_id",
    "uid",
    "timestamp",
    "day_number",
    "hour_of_day",
    "campaign",
    "click",
    "conversion",
    "conversion_id",
    "attribution",
    "cost",
    "cost_per_order_actual",
    "cost_per_order_predicted",
    "click_pos",
    "click_nb",
    "time_since_last_click",
    "time_period",
)


def campaign_touchpoints(silver: DataFrame) -> DataFrame:
    """Add journey position, timing and campaign history features to every impression.

    Impressions with a null `uid` form a single journey. `days_until_conversion` is relative to the
    user's latest conversion and is negative for touches after it.
    """
    timestamp = F.col("timestamp")
    windowed = with_window_columns(
        silver,
        ["uid"],
        TOUCH_ORDER,
        touches_before=agg_preceding(F.sum, F.lit(1)),
        touch_before=previous_row("campaign"),
        journey_length=agg_group(F.sum, F.lit(1)),
        journey_start=agg_group(F.min, timestamp),
        journey_conversion=agg_group(F.max, conversion_time()),
        journey_attributed=agg_group(F.max, F.col("attribution")),
        exposures_before=agg_preceding(F.sum, F.lit(1), within=["campaign"]),
    )
    position = F.zeroifnull("touches_before") + 1
    length = F.col("journey_length")
    exposure = F.zeroifnull("exposures_before") + 1
    prev_campaign = F.col("touch_before.campaign")
    features = {
        "touchpoint_position": position,
        "is_first_touch": position == 1,
        "is_last_touch": position == length,
        "total_journey_length": length,
        "days_since_first_touch": (timestamp - F.col("journey_start")) / DAY,
        "days_until_conversion": (F.col("journey_conversion") - timestamp) / DAY,
        "position_normalized": position / length,
        "is_repeat_campaign": exposure > 1,
        "campaign_exposure_count": exposure,
        "cross_channel_flag": prev_campaign.isNotNull()
        & (prev_campaign != F.col("campaign")),
        "user_has_platform_attribution": F.col("journey_attributed"),
        "is_converting_click": F.col("click") & F.col("conversion"),
        "is_first_click_in_sequence": F.col("click_pos") == 0,
    }
    return windowed.select(
        *PASSTHROUGH_COLUMNS, *(column.alias(name) for name, column in features.items())
    )

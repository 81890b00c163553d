"""Rule-based attribution models that split each conversion among the campaigns on its path.

Touches are pre-aggregated by path and campaign before any window function is applied, so a window
partition holds at most one row per campaign, regardless of path length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.clock import WEEK
from touchledger.functions.touches import is_on_conversion_path, touch_struct

MODELS = ("first_touch", "last_touch", "linear", "shapley")


def aggregate_over_path(aggregate: Column) -> Column:
    """Apply an aggregate over a per-path window, in a table with one row per path and campaign."""
    return aggregate.over(Window.partitionBy("conversion_id"))


def campaign_credit_per_path(touches: DataFrame) -> DataFrame:
    """Return one row per path and campaign with its touch count, flags and credit under each model.

    The Shapley model values a coalition of campaigns by the paths it fully covers, which gives
    every campaign on a path an equal share.
    """
    first = F.col("first")
    last = F.col("last")
    last_click = F.col("last_click")
    path_campaigns = (
        touches.where(is_on_conversion_path())
        .groupBy("conversion_id", "campaign")
        .agg(
            F.count("*").alias("touches"),
            F.min(touch_struct()).alias("first"),
            F.max(touch_struct()).alias("last"),
            F.max(F.when(F.col("click"), touch_struct())).alias("last_click"),
            F.bool_or("attribution").alias("attributed"),
        )
    )
    has_last_touch = last == aggregate_over_path(F.max(last))
    path_last_click = aggregate_over_path(F.max(last_click))
    has_last_click = F.nvl2(
        path_last_click, last_click.eqNullSafe(path_last_click), has_last_touch
    )
    return path_campaigns.select(
        "conversion_id",
        "campaign",
        "touches",
        (first == aggregate_over_path(F.min(first)))
        .cast("double")
        .alias("first_touch_credit"),
        has_last_touch.cast("double").alias("last_touch_credit"),
        (F.col("touches") / aggregate_over_path(F.sum("touches"))).alias(
            "linear_credit"
        ),
        (1 / aggregate_over_path(F.count("*"))).alias("shapley_credit"),
        aggregate_over_path(F.bool_or("attributed")).alias("platform_attributed"),
        has_last_click.alias("has_last_click"),
    )


def attributed_conversions(touches: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch, linear and Shapley credit per conversion and campaign.

    `touches` may be the silver or the touchpoints table. Each model's credit sums to 1 per path.
    """
    return campaign_credit_per_path(touches).drop("has_last_click")


def time_decay_credit(silver: DataFrame, half_life: int = WEEK) -> DataFrame:
    """Compute credit per campaign, halving a touch's weight for every `half_life` seconds of age.

    Weights are summed within periods of one half-life and then rescaled to the path's last period,
    which avoids overflow for large timestamps.
    """
    timestamp = F.col("timestamp")
    period_weights = (
        silver.where(is_on_conversion_path())
        .groupBy(
            "conversion_id",
            "campaign",
            (timestamp - timestamp % half_life).alias("start"),
        )
        .agg(F.sum(F.pow(2.0, timestamp % half_life / half_life)).alias("weight"))
    )
    age = aggregate_over_path(F.max("start")) - F.col("start")
    return allocate_proportional_credit(
        period_weights.withColumn(
            "weight", F.col("weight") * F.pow(0.5, age / half_life)
        )
        .groupBy("conversion_id", "campaign")
        .agg(F.sum("weight").alias("weight"))
    )


def allocate_proportional_credit(weights: DataFrame) -> DataFrame:
    """Normalise `weight` within each path and aggregate to `paths` and `credit` per campaign.

    `weights` must have one row per path and campaign.
    """
    return (
        weights.withColumn(
            "share", F.col("weight") / aggregate_over_path(F.sum("weight"))
        )
        .groupBy("campaign")
        .agg(F.count("*").alias("paths"), F.sum("share").alias("credit"))
    )

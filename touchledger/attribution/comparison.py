"""Compare attribution models with the platform's recorded attribution and with campaign costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.rules import (
    MODELS,
    attributed_conversions,
    campaign_credit_per_path,
)
from touchledger.functions.measures import measures, percent_above
from touchledger.functions.scores import classification_metrics
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.operators.reports import full_outer_join


def model_agreement(silver_df: DataFrame) -> DataFrame:
    """Score how well each model predicts which paths are attributed to the platform.

    A prediction is positive if the model gives at least half of a path's credit to clicked touches.
    """
    path_campaigns_df = (
        silver_df.where(is_on_conversion_path())
        .groupBy("conversion_id", "campaign")
        .agg(
            *measures("impressions", "clicks"),
            F.min(touch_struct("click")).alias("first"),
            F.max(touch_struct("click")).alias("last"),
            F.bool_or("attribution").alias("credited"),
        )
    )
    predictions_df = path_campaigns_df.groupBy("conversion_id").agg(
        F.min("first")["click"].alias("first_touch"),
        F.max("last")["click"].alias("last_touch"),
        (2 * F.sum("clicks") >= F.sum("impressions")).alias("linear"),
        (2 * F.count_if(F.col("clicks") > 0) >= F.count("*")).alias("shapley"),
        F.bool_or("credited").alias("credited"),
    )
    label = F.col("credited")
    metrics = [
        F.struct(*classification_metrics(F.col(model), label)).alias(model)
        for model in MODELS
    ]
    return (
        predictions_df.agg(*metrics)
        .unpivot([], None, "model", "scores")
        .select("model", "scores.*")
    )


def cpa_by_model(silver_df: DataFrame) -> DataFrame:
    """Compare each campaign's cost per credited conversion with its cost per order, by model."""
    costs_df = silver_df.groupBy("campaign").agg(
        *measures("spend", "avg_attributed_cpo")
    )
    credits_df = (
        attributed_conversions(silver_df)
        .groupBy("campaign")
        .agg(*(F.sum(f"{model}_credit").alias(model) for model in MODELS))
    )
    cpa = F.try_divide("spend", "credited_conversions")
    return (
        full_outer_join(["campaign"], costs_df, credits_df)
        .fillna(0, list(MODELS))
        .unpivot(costs_df.columns, MODELS, "model", "credited_conversions")
        .select(
            "campaign",
            "model",
            "spend",
            "credited_conversions",
            cpa.alias("cpa"),
            "avg_attributed_cpo",
            percent_above("avg_attributed_cpo", cpa).alias("gap_pct"),
        )
    )


def find_undervalued_campaigns(silver_df: DataFrame) -> DataFrame:
    """Return campaigns with more Shapley than last-click credit on platform-attributed paths.

    Last-click credit falls back to the last touch if a path has no clicks. `middle_share` is the
    fraction of a campaign's touches that occur mid-path, where last-click credit is rarely given.
    """
    last_click_credit = F.count_if("has_last_click")
    shapley_credit = F.sum("shapley_credit")
    touches = F.col("touches")
    endpoint_touches = F.col("first_touch_credit") + F.col("last_touch_credit")
    # Clamp at zero: in a single-touch path, the same touch counts as both first and last.
    middle_touches = F.greatest(touches - endpoint_touches, F.lit(0))
    return (
        campaign_credit_per_path(silver_df)
        .where("platform_attributed")
        .groupBy("campaign")
        .agg(
            last_click_credit.alias("baseline_conversions"),
            shapley_credit.alias("shapley_conversions"),
            (shapley_credit - last_click_credit).alias("credit_gap"),
            F.sum(touches).alias("touches"),
            (F.sum(middle_touches) / F.sum(touches)).alias("middle_share"),
        )
        .where(F.round("credit_gap", 6) > 0)
    )

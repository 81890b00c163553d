"""Query entry points that run the attribution analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.attribution import (
    baseline,
    comparison,
    cooperation,
    decay,
    markov,
    rules,
)
from touchledger.layers.silver import read_silver
from touchledger.layers.touchpoints import campaign_touchpoints
from touchledger.sources.sinks import publish, stage


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the platform is credited, and whether conversions without clicks need a look."""
    return baseline.summary(read_silver(spark, data_dir))


def attribution_by_click_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the platform's attribution rate for first, second and later clicks."""
    return baseline.attribution_rate_by_click_position(read_silver(spark, data_dir))


def attribution_by_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the platform's attribution rate by conversion path length."""
    return baseline.attribution_rate_by_path_length(read_silver(spark, data_dir))


def attribution_by_journey_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the platform's attribution rate by position in the journey."""
    return baseline.attribution_rate_by_journey_position(read_silver(spark, data_dir))


def attribution_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the half-life of the platform's post-click attribution probability per campaign."""
    return decay.fit_decay(read_silver(spark, data_dir))


def gold_attributed_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish credit per conversion and campaign under four models, from staged touchpoints."""
    touchpoints = campaign_touchpoints(read_silver(spark, data_dir))
    credits = rules.attributed_conversions(stage(touchpoints, "campaign_touchpoints"))
    return publish(credits, output, "attributed_conversions")


def time_decay_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to campaigns by time decay with a seven-day half-life."""
    return rules.time_decay_credit(read_silver(spark, data_dir))


def shapley_campaign_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to campaigns by Shapley value, based on their conversion rates."""
    return cooperation.shapley_credit(read_silver(spark, data_dir))


def markov_removal_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to campaigns by Markov chain removal effect."""
    return markov.removal_effect_credit(read_silver(spark, data_dir))


def attribution_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the four models against the platform's attribution."""
    return comparison.model_agreement(read_silver(spark, data_dir))


def campaign_cpa_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per acquisition under each attribution model."""
    return comparison.cpa_by_model(read_silver(spark, data_dir))


def undervalued_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the campaigns that last-click attribution undervalues."""
    return comparison.find_undervalued_campaigns(read_silver(spark, data_dir))

"""Spend distribution across and within campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import CPO, measures, percent, round_for_comparison
from touchledger.functions.sketches import merge_group, quantile_sketch
from touchledger.operators.distributions import describe
from touchledger.operators.reports import full_outer_join, with_scalar_columns
from touchledger.operators.running import agg_preceding, agg_group, with_window_columns
from touchledger.sources.scratch import materialize

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def spend_tiers_and_outliers(
    silver: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Assign campaigns to spend tiers by quartile and flag cost per mille (CPM) outliers.

    An outlier lies more than `iqr_multiplier` interquartile ranges above the third quartile.
    """
    aggregates = measures("impressions", "spend", "cpm")
    campaigns = materialize(silver.groupBy("campaign").agg(*aggregates))
    summary_stats = full_outer_join(
        [],
        *(
            describe(campaigns, metric, count_as="campaigns")
            for metric in ("spend", "cpm")
        ),
    )
    tier = (
        F.when(
            round_for_comparison("spend") > round_for_comparison("p75_spend"), "high"
        )
        .when(round_for_comparison("spend") < round_for_comparison("p25_spend"), "low")
        .otherwise("mid")
    )
    upper_fence = F.col("p75_cpm") + iqr_multiplier * (
        F.col("p75_cpm") - F.col("p25_cpm")
    )
    return with_scalar_columns(campaigns, summary_stats).select(
        "campaign",
        "impressions",
        "spend",
        percent("spend", F.col("avg_spend") * F.col("campaigns")).alias("spend_pct"),
        tier.alias("spend_tier"),
        "cpm",
        upper_fence.alias("cpm_fence"),
        (round_for_comparison("cpm") > round_for_comparison(upper_fence)).alias(
            "is_cpm_outlier"
        ),
    )


def cost_deciles(silver: DataFrame) -> DataFrame:
    """Split each campaign's impressions into ascending cost deciles and compute their metrics."""
    ranked = with_window_columns(
        silver,
        ["campaign"],
        ["cost", "impression_id"],
        cheaper_rows=agg_preceding(F.sum, F.lit(1)),
        campaign_rows=agg_group(F.sum, F.lit(1)),
    )
    decile = F.expr("1 + 10 * zeroifnull(cheaper_rows) div campaign_rows").cast("int")
    return ranked.groupBy("campaign", decile.alias("decile")).agg(
        *measures("impressions"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        *measures("spend", "conversions", "attributed_conversions", "cvr", "cpa"),
    )


def estimate_price_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the quartiles and p99 of cost and cpo per campaign, within 0.5% rank error."""
    keys = ["campaign", "measure"]
    partial_aggs = (
        silver.withColumnRenamed(CPO, "cpo")
        .unpivot("campaign", ["cost", "cpo"], "measure", "value")
        .groupBy(*keys, merge_group())
        .agg(
            *measures("impressions"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            quantile_sketch(F.col("value")).alias("sketch"),
        )
    )
    probabilities = F.lit(list(PRICE_QUANTILES.values()))
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    return partial_aggs.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.min("least").alias("min_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)),
        F.max("greatest").alias("max_value"),
    )

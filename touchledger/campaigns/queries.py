"""Query entry points that run the campaign analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.campaigns import (
    audience,
    budget,
    performance,
    returns,
    spend,
    uncertainty,
)
from touchledger.layers.silver import read_silver
from touchledger.sources.sinks import publish
from touchledger.sources.tables import read_input


def campaign_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 20 high-volume campaigns by attributed conversions, with rates and costs."""
    top_campaigns = performance.most_attributed(read_silver(spark, data_dir))
    return publish(top_campaigns, output, "campaign_performance")


def campaign_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 campaigns with the lowest CPA, compared with their expected cost per order."""
    return performance.cost_efficiency(read_silver(spark, data_dir))


def least_efficient_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 campaigns with the highest CPA among those with enough acquisitions."""
    return performance.cost_efficiency(read_silver(spark, data_dir), dearest=True)


def campaign_attribution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 campaigns with the highest platform attribution rate."""
    return performance.top_by_attribution_rate(read_silver(spark, data_dir))


def campaign_conversion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all campaigns by conversion rate, with reach, orders and unit costs."""
    return performance.conversion_ranking(read_silver(spark, data_dir))


def low_volume_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with fewer than 100 impressions, whose rates are unreliable."""
    return performance.find_low_volume_campaigns(read_silver(spark, data_dir))


def campaign_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each campaign a spend tier and flag CPM outliers."""
    return spend.spend_tiers_and_outliers(read_silver(spark, data_dir))


def campaign_cost_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's performance metrics by impression cost decile."""
    return spend.cost_deciles(read_silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each campaign's prices."""
    return spend.estimate_price_quantiles(read_silver(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's daily, trailing seven-day and cumulative reach."""
    return audience.rolling_reach(read_silver(spark, data_dir))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and converters shared by each pair of campaigns."""
    return audience.audience_overlap(read_silver(spark, data_dir))


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's return on ad spend (ROAS) under last-touch attribution."""
    orders = read_input(spark, data_dir, "conversion_orders")
    return returns.return_on_ad_spend(read_silver(spark, data_dir), orders)


def campaign_diminishing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each campaign's conversions grow when its daily spend doubles."""
    return returns.spend_elasticity(read_silver(spark, data_dir))


def campaign_cpa_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per acquisition with a 95% bootstrap confidence interval."""
    return uncertainty.cpa_intervals(read_silver(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the current total budget across campaigns to maximise expected conversions."""
    return budget.reallocate_budget(
        budget.response_curves(read_silver(spark, data_dir))
    )

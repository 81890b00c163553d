"""Campaign rankings by performance and cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import measures, round_for_comparison
from touchledger.operators.reports import (
    over_global_window,
    top,
    with_grand_totals,
    with_rank,
)


def most_attributed(
    silver: DataFrame, more_rows_than: int = 1000, count: int = 20
) -> DataFrame:
    """Return the top high-volume campaigns by attributed conversions, with rates and costs."""
    campaigns = silver.groupBy("campaign").agg(
        *measures("impressions", "clicks", "conversions", "attributed_conversions"),
        *measures(total_cost="spend"),
        *measures("avg_cpo", "ctr", "cvr", "attribution_rate", "cpa"),
    )
    high_volume = campaigns.where(F.col("impressions") > more_rows_than)
    return top(
        high_volume,
        count,
        "campaign",
        F.desc("attributed_conversions"),
        "campaign_rank",
    )


def cost_efficiency(
    silver: DataFrame,
    min_attributed: int = 10,
    count: int = 30,
    num_bins: int = 50,
    dearest: bool = False,
) -> DataFrame:
    """Return the campaigns with the lowest cost per acquisition (CPA), or the highest if `dearest`.

    `cpa_bin` is the campaign's bin in an equal-width histogram of the returned CPA values.
    """
    campaigns = silver.groupBy("campaign").agg(
        *measures("impressions", "attributed_conversions", total_cost="spend"),
        *measures("cpa", "avg_cpo", avg_impression_cost="avg_cost"),
    )
    eligible = campaigns.where(F.col("attributed_conversions") >= min_attributed)
    cpa = F.col("cpa")
    ranked = top(
        eligible,
        count,
        "campaign",
        round_for_comparison(-cpa if dearest else cpa),
        "campaign_rank",
    )
    min_cpa = over_global_window(F.min(cpa))
    max_cpa = over_global_window(F.max(cpa))
    bin_index = F.zeroifnull(
        F.floor(F.try_divide(num_bins * (cpa - min_cpa), max_cpa - min_cpa))
    )
    return ranked.withColumns(
        {
            "cpo_cpa_diff": F.col("avg_cpo") - cpa,
            "cpa_bin": F.least(bin_index, F.lit(num_bins - 1)).cast("int"),
        }
    )


def top_by_attribution_rate(
    silver: DataFrame, min_conversions: int = 10, count: int = 20
) -> DataFrame:
    """Return the top campaigns by attribution rate, which can exceed 100% if flags are invalid."""
    campaigns = silver.groupBy("campaign").agg(
        *measures(
            "impressions",
            "conversions",
            "attributed_conversions",
            "attribution_rate",
            "ctr",
        )
    )
    eligible = campaigns.where(F.col("conversions") >= min_conversions)
    return top(eligible, count, "campaign", F.desc("attribution_rate"), "campaign_rank")


def conversion_ranking(silver: DataFrame) -> DataFrame:
    """Rank all campaigns by conversion rate, with their reach, orders and unit costs."""
    campaigns = silver.groupBy("campaign").agg(
        *measures("impressions"),
        F.count_distinct("uid").alias("users"),
        *measures("clicks", "conversions", "attributed_conversions"),
        F.count_distinct("conversion_id").alias("distinct_conversions"),
        *measures(total_cost="spend"),
        *measures("cvr", "cpc", "cpa"),
    )
    ranked = with_rank(campaigns, -F.col("cvr"), "cvr_rank")
    return ranked.select(
        "campaign", F.col("cvr_rank").cast("int"), *campaigns.columns[1:]
    )


def find_low_volume_campaigns(
    silver: DataFrame, fewer_rows_than: int = 100
) -> DataFrame:
    """Return campaigns with too few impressions to analyse, with the number of them on each row."""
    campaigns = silver.groupBy("campaign").agg(*measures("impressions"))
    low_volume = campaigns.where(F.col("impressions") < fewer_rows_than)
    count_alias = f"campaigns_with_under_{fewer_rows_than}_impressions"
    return with_grand_totals(low_volume, **{count_alias: F.count("*")})

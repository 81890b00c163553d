"""Campaign return metrics: return on ad spend (ROAS) and spend elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import measure, measures, round_for_comparison
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.operators.reports import full_outer_join, with_grand_totals


def return_on_ad_spend(silver: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue, profit and ROAS per campaign, attributing each order to its last touch.

    Conversions with no matching order, and orders with null revenue, contribute zero revenue.
    """
    last_touches = (
        silver.where(is_on_conversion_path())
        .groupBy("conversion_id")
        .agg(F.max(touch_struct("campaign"))["campaign"].alias("campaign"))
    )
    order_revenue = orders.groupBy("conversion_id").agg(
        F.max("revenue").alias("revenue")
    )
    campaign_revenue = (
        last_touches.join(order_revenue, "conversion_id", "left")
        .groupBy("campaign")
        .agg(F.count("*").alias("conversions"), F.sum("revenue").alias("revenue"))
    )
    campaign_spend = silver.groupBy("campaign").agg(*measures("spend"))
    revenue, spend = F.col("revenue"), F.col("spend")
    profit = revenue - spend
    campaigns = (
        full_outer_join(["campaign"], campaign_spend, campaign_revenue)
        .fillna(0, ["conversions", "revenue"])
        .withColumns(
            {
                "roas": revenue / spend,
                "profit": profit,
                "profitable": round_for_comparison(profit) > 0,
            }
        )
    )
    return with_grand_totals(campaigns, overall_roas=F.sum(revenue) / F.sum(spend))


def spend_elasticity(silver: DataFrame, min_days: int = 3) -> DataFrame:
    """Regress log daily conversions on log daily spend for each non-null campaign.

    An elasticity (slope) below 1 indicates diminishing returns. Days without conversions or spend
    are excluded because the logarithm is undefined. A campaign needs at least `min_days` remaining
    days, and its spend must vary across them.
    """
    spend = F.col("spend")
    conversions = F.col("conversions")
    elasticity = F.col("elasticity")
    daily_totals = (
        silver.where(F.col("campaign").isNotNull())
        .groupBy("campaign", "day_number")
        .agg(
            round_for_comparison(measure("spend")).alias("spend"),
            *measures("conversions")
        )
        .where((conversions > 0) & (spend > 0))
    )
    slope = F.regr_slope(F.log(conversions), F.log(spend))
    fits = daily_totals.groupBy("campaign").agg(
        F.count("*").alias("days_used"),
        F.when(F.min(conversions) < F.max(conversions), slope)
        .otherwise(0.0)
        .alias("elasticity"),
        (F.min(spend) < F.max(spend)).alias("spend_varies"),
    )
    return fits.where((F.col("days_used") >= min_days) & F.col("spend_varies")).select(
        "campaign",
        "days_used",
        elasticity,
        F.pow(2.0, elasticity).alias("doubling_factor"),
        (round_for_comparison(elasticity) < 1).alias("diminishing"),
    )

"""Baseline reports on conversions that advertisers credit to the platform (the attribution flag)."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.bands import band_label, band_columns
from touchledger.functions.measures import measure, measures, percent
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.journeys.paths import path_sizes
from touchledger.operators.reports import over_global_window

# Path length bucket labels, mapped to their inclusive upper bounds in touches.
PATH_LENGTHS = {"1": 1, "2": 2, "3": 3, "4-5": 5, "6-10": 10, "10+": inf}

# Click position bucket labels, in sort order.
CLICK_POSITIONS = (
    "No Click",
    "First Click",
    "Second Click",
    "3rd-4th Click",
    "5+ Clicks",
)


def summary(silver_df: DataFrame, max_clickless_pct: float = 5) -> DataFrame:
    """Return one row of converting and attributed impression counts, split by click status."""
    return silver_df.agg(*summary_aggregates(max_clickless_pct))


def summary_aggregates(max_clickless_pct: float = 5) -> list[Column]:
    """Return the aggregate expressions of `summary`, so it can share a scan with other reports."""
    click = F.col("click")
    counts_by_click = [
        F.count_if(F.col(flag) & click_condition).alias(
            f"{outcome}_{click_label}_click"
        )
        for click_label, click_condition in (("with", click), ("without", ~click))
        for outcome, flag in (
            ("conversions", "conversion"),
            ("attributed", "attribution"),
        )
    ]
    totals = measures(
        total_conversions="conversions",
        attributed_conversions="attributed_conversions",
        overall_attribution_rate="attribution_rate",
    )
    clickless_pct = percent(
        F.count_if(F.col("conversion") & ~click), measure("conversions")
    )
    return [
        *totals,
        *counts_by_click,
        clickless_pct.alias("clickless_conversion_pct"),
        (clickless_pct > max_clickless_pct).eqNullSafe(True).alias("investigate"),
    ]


def attribution_rate_by_click_position(silver_df: DataFrame) -> DataFrame:
    """Compute the attribution rate by the logged position of the click before the conversion."""
    click_pos = F.col("click_pos")
    bucket_index = (
        F.when(click_pos.isNull(), 0)
        .when(click_pos == 0, 1)
        .when(click_pos == 1, 2)
        .when(click_pos <= 3, 3)
        .otherwise(4)
    )
    positions_df = silver_df.groupBy(bucket_index.alias("sort_order")).agg(
        *measures(impression_count="impressions"),
        *measures("conversions", "attributed_conversions", "attribution_rate"),
    )
    label = band_label(F.col("sort_order"), CLICK_POSITIONS).alias("click_position")
    return positions_df.select(label, "*").orderBy("sort_order")


def attribution_rate_by_path_length(silver_df: DataFrame) -> DataFrame:
    """Compute the percentage of conversions attributed to the platform, by path length bucket."""
    return (
        path_sizes(silver_df)
        .groupBy(*band_columns(F.col("touchpoints"), PATH_LENGTHS, "touchpoint_bucket"))
        .agg(
            F.count("*").alias("conversion_count"),
            F.count_if("attributed").alias("attributed_count"),
        )
        .withColumn("attribution_rate", percent("attributed_count", "conversion_count"))
        .orderBy("sort_order")
    )


def attribution_rate_by_journey_position(
    silver_df: DataFrame, threshold_pct: float = 70
) -> DataFrame:
    """Compute the attribution rate of users' first, middle and last conversion-path touches.

    Only users with more than one such touch are included. Middle counts are derived by subtracting
    the first and last touch from the totals, which avoids sorting or ranking the rows.
    """
    touch_count = F.count("*")
    attributed_count = F.count_if("attribution")
    first_attributed, last_attributed = (
        agg_fn(touch_struct("attribution"))["attribution"].cast("long")
        for agg_fn in (F.min, F.max)
    )
    position_structs = [
        F.struct(
            F.lit(position).alias("position_type"),
            total.alias("rows"),
            attributed.alias("hits"),
        )
        for position, total, attributed in (
            ("First", F.lit(1), first_attributed),
            (
                "Middle",
                touch_count - 2,
                attributed_count - first_attributed - last_attributed,
            ),
            ("Last", F.lit(1), last_attributed),
        )
    ]
    positions_df = (
        silver_df.where(is_on_conversion_path())
        .groupBy("uid")
        .agg(touch_count.alias("touches"), F.array(*position_structs).alias("parts"))
        .where(F.col("touches") > 1)
        .select(F.inline("parts"))
        .where(F.col("rows") > 0)
        .groupBy("position_type")
        .agg(
            F.sum("rows").alias("total_impressions"),
            F.sum("hits").alias("attributed_impressions"),
        )
        .withColumn(
            "attribution_rate", percent("attributed_impressions", "total_impressions")
        )
    )

    def exceeds_threshold(position: str) -> Column:
        condition = (F.col("position_type") == position) & (
            F.col("attribution_rate") > threshold_pct
        )
        return over_global_window(F.bool_or(condition))

    verdict = F.when(exceeds_threshold("Last"), "last_touch").when(
        exceeds_threshold("First"), "first_touch"
    )
    return positions_df.withColumn("verdict", verdict.otherwise("other"))

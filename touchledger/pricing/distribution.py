"""Distribution of cost per order (CPO): overall, by outcome and within campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.bands import band_label
from touchledger.functions.measures import CPO, measures, round_for_comparison
from touchledger.operators.distributions import describe
from touchledger.operators.reports import over_global_window, top

# Impression categories that determine how CPO is interpreted, in report order.
ROW_TYPES = ("Attributed (Actual CPO)", "Converted but Not Attributed", "No Conversion")


def statistics(silver: DataFrame) -> DataFrame:
    """Return one row with the mean, standard deviation, range and exact quartiles of CPO."""
    stats_df = describe(
        silver.withColumnRenamed(CPO, "cpo"), "cpo", count_as="total_records"
    )
    stat_names = ("avg", "median", "stddev", "min", "max", "p25", "p75")
    return stats_df.select("total_records", *(f"{stat}_cpo" for stat in stat_names))


def histogram(silver: DataFrame, limit: float = 0.6, bins: int = 100) -> DataFrame:
    """Count impressions per equal-width CPO bin in [0, `limit`); negative values go in bin -1."""
    cpo = F.col(CPO)
    bin_width = limit / bins
    bin_no = F.col("bin_no")
    # Round to nine decimals so a value on a bin edge, such as 0.018, does not fall in the bin below.
    raw_index = F.floor(F.rint(cpo / bin_width * 1e9) / 1e9)
    bin_index = (
        F.when(cpo < 0, -1).otherwise(F.least(raw_index, F.lit(bins - 1))).cast("int")
    )
    bin_start = F.when(bin_no >= 0, bin_no * bin_width)
    return (
        silver.where(cpo < limit)
        .groupBy(bin_index.alias("bin_no"))
        .agg(*measures("impressions"))
        .select(
            bin_no,
            bin_start.alias("bin_start"),
            (bin_start + bin_width).alias("bin_end"),
            "impressions",
        )
    )


def by_row_type(silver: DataFrame) -> DataFrame:
    """Compare actual and predicted CPO for attributed, converted-only and unconverted rows."""
    sort_order = (
        F.when(F.col("attribution"), 1).when(F.col("conversion"), 2).otherwise(3)
    )
    stats_df = silver.groupBy(sort_order.alias("sort_order")).agg(
        *measures(row_count="impressions"),
        *measures(avg_actual_cpo="avg_attributed_cpo", avg_predicted_cpo="avg_cpo"),
        *measures("min_cpo", "max_cpo", "stddev_cpo"),
    )
    row_type = band_label(F.col("sort_order") - 1, ROW_TYPES).alias("row_type")
    return stats_df.select(row_type, "*").orderBy("sort_order")


def by_outcome(silver: DataFrame) -> DataFrame:
    """Compute mean CPO, exact median CPO and mean cost by impression outcome."""
    outcome = (
        F.when(F.col("conversion") & F.col("attribution"), "Attributed Conversion")
        .when(F.col("conversion"), "Non-Attributed Conversion")
        .when(F.col("click"), "Click, No Conversion")
        .otherwise("No Click, No Conversion")
    )
    outcomes_df = silver.select(
        outcome.alias("outcome_type"), F.col(CPO).alias("cpo"), "cost"
    )
    stats_df = describe(
        outcomes_df, "cpo", "row_count", keys=["outcome_type"], also_average=["cost"]
    )
    return stats_df.select(
        "outcome_type", "row_count", "avg_cpo", "median_cpo", "avg_cost"
    )


def variability(
    silver: DataFrame,
    more_rows_than: int = 100,
    top_n: int = 20,
    stddev_threshold: float = 0.01,
) -> DataFrame:
    """Return the `top_n` campaigns by CPO standard deviation.

    If most of them exceed `stddev_threshold`, the verdict is that CPO is set per impression
    rather than per campaign.
    """
    campaigns_df = (
        silver.groupBy("campaign")
        .agg(*measures("impressions", "avg_cpo", "stddev_cpo", "min_cpo", "max_cpo"))
        .where(F.col("impressions") > more_rows_than)
    )
    top_df = top(
        campaigns_df,
        top_n,
        "campaign",
        round_for_comparison("stddev_cpo").desc(),
        "campaign_rank",
    )
    high_variance_count = over_global_window(
        F.count_if(F.col("stddev_cpo") > stddev_threshold)
    )
    is_mostly_high_variance = 2 * high_variance_count > over_global_window(F.count("*"))
    return top_df.withColumns(
        {
            "cpo_range": F.col("max_cpo") - F.col("min_cpo"),
            "high_variance_campaigns": high_variance_count,
            "verdict": F.when(is_mostly_high_variance, "impression_level").otherwise(
                "campaign_level"
            ),
        }
    )

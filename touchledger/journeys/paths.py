"""Conversion path analyses. A path consists of all silver impressions sharing a conversion id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import CPO, percent
from touchledger.functions.touches import is_on_conversion_path
from touchledger.operators.distributions import describe
from touchledger.operators.reports import top, with_grand_totals
from touchledger.operators.sequences import (
    SEGMENT_COLUMN,
    SequenceAggregation,
    DelimitedSequence,
    Total,
    shift_array_right,
)
from touchledger.schemas import TOUCH_ORDER

PATH_SEPARATOR = " -> "


def conversion_paths(
    silver: DataFrame, touches_per_segment: int | None = None
) -> DataFrame:
    """Return one row per conversion with its full campaign sequence, clicks and cost.

    If `touches_per_segment` is set, longer paths are split into rows numbered by `segment_no`.
    """
    aggregation = SequenceAggregation(
        keys=["conversion_id"],
        order=TOUCH_ORDER,
        payload=["campaign"],
        totals={
            "touchpoints_in_path": Total(F.sum, F.lit(1)),
            "clicks_in_path": Total(F.sum, F.col("click").cast("int")),
            "platform_attributed": Total(F.max, F.col("attribution").cast("int")),
            "total_path_cost": Total(F.sum, F.col("cost")),
            "cpo_sum": Total(F.sum, F.col(CPO)),
        },
        texts={
            "journey_path": DelimitedSequence(
                lambda steps: steps["campaign"], PATH_SEPARATOR
            )
        },
        sets={"campaigns": "campaign"},
    )
    touches = silver.where(is_on_conversion_path())
    if touches_per_segment is None:
        aggregated = aggregation.apply(touches)
        keys = aggregation.keys
    else:
        aggregated = aggregation.apply_in_segments(touches, touches_per_segment)
        keys = [*aggregation.keys, SEGMENT_COLUMN]
    return aggregated.select(
        *keys,
        "touchpoints_in_path",
        F.size("campaigns").cast("long").alias("unique_campaigns_in_path"),
        "clicks_in_path",
        "platform_attributed",
        "journey_path",
        "total_path_cost",
        (F.col("cpo_sum") / F.col("touchpoints_in_path")).alias("avg_path_cpo"),
    )


def sample_paths(silver: DataFrame, count: int = 10_000) -> DataFrame:
    """Return a deterministic sample: the full paths of the `count` lowest conversion ids.

    The cutoff id is computed first, so paths outside the sample are never built.
    """
    ids = silver.where(is_on_conversion_path()).select("conversion_id").distinct()
    cutoff_id = (
        ids.orderBy("conversion_id").limit(count).agg(F.max("conversion_id")).first()[0]
    )
    return conversion_paths(silver.where(F.col("conversion_id") <= cutoff_id))


def path_sizes(silver: DataFrame) -> DataFrame:
    """Return one row per conversion with its touch count and platform attribution flag."""
    return (
        silver.where(is_on_conversion_path())
        .groupBy("conversion_id")
        .agg(
            F.count("*").alias("touchpoints"),
            F.bool_or("attribution").alias("attributed"),
        )
    )


def length_statistics(silver: DataFrame) -> DataFrame:
    """Return one row with the mean, spread, range and exact quartiles of touches per path."""
    return describe(path_sizes(silver), "touchpoints", count_as="paths")


def common_patterns(silver: DataFrame, count: int = 100) -> DataFrame:
    """Return the most frequent campaign sequences, with consecutive duplicates collapsed."""
    aggregation = SequenceAggregation(
        keys=["conversion_id"],
        order=TOUCH_ORDER,
        payload=["campaign"],
        totals={
            "attributed": Total(F.max, F.col("attribution")),
            "path_cost": Total(F.sum, F.col("cost")),
        },
        texts={"path_pattern": DelimitedSequence(_run_starts, PATH_SEPARATOR)},
    )
    patterns = (
        aggregation.apply(
            silver.where(is_on_conversion_path() & F.col("campaign").isNotNull())
        )
        .groupBy("path_pattern")
        .agg(
            F.count("*").alias("conversions"),
            F.count_if("attributed").alias("attributed_conversions"),
            F.avg("path_cost").alias("avg_path_cost"),
        )
    )
    pattern_shares = (
        with_grand_totals(patterns, all_paths=F.sum("conversions"))
        .withColumn("pct_of_conversions", percent("conversions", "all_paths"))
        .drop("all_paths")
    )
    return top(
        pattern_shares, count, "path_pattern", F.desc("conversions"), "pattern_rank"
    )


def _run_starts(steps: Column) -> Column:
    campaigns = steps["campaign"]
    return F.zip_with(
        campaigns,
        shift_array_right(campaigns),
        lambda curr, prev: F.when(~curr.eqNullSafe(prev), curr),
    )

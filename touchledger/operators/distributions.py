"""Exact order statistics computed without collecting a group's values in a single task.

Spark's `percentile` keeps all distinct values of a group in one buffer. These operators build a
histogram first, then use a cumulative count over the sorted values to find each value's rank range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import sum_or_zero
from touchledger.operators.running import agg_preceding, agg_group, with_window_columns
from touchledger.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def describe(
    rows: DataFrame,
    value_col: str,
    count_as: str,
    keys: Sequence[str] = (),
    also_average: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics of the non-null values in `value_col`, grouped by `keys`.

    The output columns are the keys, the count, `avg_`, `stddev_`, `min_`, `p25_`, `median_`, `p75_`
    and `max_<value_col>`, then `avg_<name>` for each column in `also_average`. Uses the sample
    standard deviation and linearly interpolated quartiles. Without keys, always returns one row.
    """
    value, weight = F.col(value_col), F.col("_weight")
    histogram = (
        rows.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(
            F.count("*").alias("_weight"),
            *(F.sum(name).alias(name) for name in also_average),
        )
    )
    ranked_df = with_window_columns(
        materialize(histogram),
        keys,
        [value_col],
        _below=agg_preceding(F.sum, weight),
        _count=agg_group(F.sum, weight),
        _sum=agg_group(F.sum, value.cast("double") * weight),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(F.zeroifnull("_below") + weight > rank, value.cast("double"))
        )

    def quantile(fraction: float) -> Column:
        position = fraction * (F.col("_count") - 1)
        low = value_at_rank(F.floor(position))
        high = value_at_rank(F.ceil(position))
        return low + (high - low) * F.max(position % 1)

    mean = F.col("_sum") / F.col("_count")
    deviation = value - mean
    sum_of_squares = F.when(
        F.min(value) < F.max(value), F.sum(deviation * deviation * weight)
    )
    statistics = {
        "avg": F.max(mean),
        "stddev": F.when(
            F.sum(weight) > 1,
            F.sqrt(sum_of_squares.otherwise(0.0) / (F.sum(weight) - 1)),
        ),
        "min": F.min(value),
        **{name: quantile(fraction) for name, fraction in QUARTILES.items()},
        "max": F.max(value),
    }
    return ranked_df.groupBy(*keys).agg(
        sum_or_zero(weight).alias(count_as),
        *(column.alias(f"{name}_{value_col}") for name, column in statistics.items()),
        *((F.sum(name) / F.sum(weight)).alias(f"avg_{name}") for name in also_average),
    )


def area_under_roc(
    rows: DataFrame, score_col: str, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `positives`, `negatives` and `auc` per group; `auc` is null if either count is zero.

    `auc` is the exact probability that a positive row outscores a negative one; ties count as half.
    """
    is_positive = F.col(label_col).cast("boolean")
    histogram = rows.groupBy(*keys, score_col).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    ranked_df = with_window_columns(
        materialize(histogram),
        keys,
        [score_col],
        _beaten=agg_preceding(F.sum, F.col("negatives")),
    )
    concordant_pairs = F.col("positives") * (
        F.zeroifnull("_beaten") + F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked_df.groupBy(*keys).agg(
        sum_or_zero("positives").alias("positives"),
        sum_or_zero("negatives").alias("negatives"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )

"""Reallocate the total budget across campaigns to maximise conversions.

With diminishing returns, an allocation is optimal when the marginal return on spend is equal for
all campaigns that are not at a bound. That common marginal return is a scalar, found by iterative
grid search; each iteration evaluates many candidates in a single aggregation over the campaigns.
"""

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.rules import attributed_conversions
from touchledger.campaigns.returns import spend_elasticity
from touchledger.functions.measures import clamp, measures
from touchledger.operators.reports import full_outer_join
from touchledger.sources.scratch import materialize

# Measured elasticities are noisy, so clamp them to this range. Missing ones use the default.
EXPONENT_RANGE = (0.1, 0.9)
DEFAULT_EXPONENT = 0.5

# Four iterations of 2048 trials narrow the search interval to 6e-14 of its initial width.
SEARCH_STEPS = 4
TRIALS_PER_STEP = 2048


def response_curves(silver: DataFrame) -> DataFrame:
    """Return `spend`, linear `credit` and `response_exponent` for each non-null campaign.

    Credit is modelled as proportional to spend raised to that exponent.
    """
    credits = attributed_conversions(silver).groupBy("campaign")
    campaigns = full_outer_join(
        ["campaign"],
        silver.groupBy("campaign").agg(*measures("spend")),
        credits.agg(F.sum("linear_credit").alias("credit")),
        spend_elasticity(silver).select("campaign", "elasticity"),
    )
    exponent = clamp(F.coalesce("elasticity", F.lit(DEFAULT_EXPONENT)), *EXPONENT_RANGE)
    return campaigns.where(F.col("campaign").isNotNull()).select(
        "campaign",
        "spend",
        F.zeroifnull("credit").alias("credit"),
        exponent.alias("response_exponent"),
    )


def reallocate_budget(
    curves: DataFrame, min_factor: float = 0.5, max_factor: float = 2.0
) -> DataFrame:
    """Add the optimal `new_spend` and its `expected_conversions` to the campaign response curves.

    Each spend is scaled by a factor between `min_factor` and `max_factor`, preserving the total.
    Campaigns without credit have no usable response curve and keep their current spend.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError("The range of factors must be positive and include 1")
    spend = F.col("spend")
    credit = F.col("credit")
    exponent = F.col("response_exponent")
    log_marginal = F.log(exponent * credit / spend)

    def spend_factor(target_log_marginal: Column) -> Column:
        return F.exp(
            clamp(
                (log_marginal - target_log_marginal) / (1 - exponent),
                log(min_factor),
                log(max_factor),
            )
        )

    curves = materialize(curves)
    adjustable = curves.where(credit > 0)
    low, high = adjustable.agg(
        F.zeroifnull(F.min(log_marginal)), F.zeroifnull(F.max(log_marginal))
    ).first()
    optimal_log_marginal = _find_root_of_sum(
        adjustable, lambda trial: spend * (spend_factor(trial) - 1), low, high
    )
    scale = F.when(credit > 0, spend_factor(F.lit(optimal_log_marginal))).otherwise(1.0)
    return curves.withColumns(
        {
            "new_spend": spend * scale,
            "expected_conversions": credit * F.pow(scale, exponent),
        }
    )


def _find_root_of_sum(
    df: DataFrame, term: Callable[[Column], Column], low: float, high: float
) -> float:
    """Find the point in [`low`, `high`] where the sum of `term` over `df` stops being positive.

    `term` must be non-increasing in its argument.
    """
    trials = df.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(TRIALS_PER_STEP - 1)))
    )
    width = high - low
    for _ in range(SEARCH_STEPS):
        width /= TRIALS_PER_STEP
        sums = trials.groupBy("trial").agg(
            F.sum(term(low + width * F.col("trial"))).alias("sum")
        )
        low += width * sums.where(F.col("sum") > 0).count()
    return low + width / 2

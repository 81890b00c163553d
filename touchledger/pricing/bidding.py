"""Measure how well cost and cost per order predict outcomes and compare with actual spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import CPO, measure, measures, percent_above
from touchledger.operators.distributions import area_under_roc

# Outcome columns to correlate with each price column.
CORRELATION_TARGETS = {
    "cpo": ("conversion", "attribution", "click"),
    "cost": ("conversion", "attribution"),
}


def correlations(silver: DataFrame) -> DataFrame:
    """Return one row of price-outcome Pearson correlations, null where a column is constant."""
    return silver.withColumnRenamed(CPO, "cpo").agg(
        *(
            _pearson(F.col(price), F.col(outcome).cast("double")).alias(
                f"{price}_{outcome}_corr"
            )
            for price, outcomes in CORRELATION_TARGETS.items()
            for outcome in outcomes
        )
    )


def bidding_gap(silver: DataFrame) -> DataFrame:
    """Return one row comparing the CPO of attributed impressions with cost per acquisition (CPA).

    Bidding is conservative if the predicted CPO exceeds the actual CPA.
    """
    return silver.agg(*bidding_gap_aggregates())


def bidding_gap_aggregates() -> list[Column]:
    """Return the `bidding_gap` aggregate expressions, so other reports can share the same scan."""
    aggs = measures(
        total_spend="spend",
        attributed_conversions="attributed_conversions",
        actual_cpa="cpa",
        avg_predicted_cpo_for_attributed="avg_attributed_cpo",
        overall_avg_cpo="avg_cpo",
    )
    gap_pct = percent_above(measure("avg_attributed_cpo"), measure("cpa"))
    verdict = F.when(gap_pct > 0, "conservative").when(gap_pct <= 0, "aggressive")
    return [*aggs, gap_pct.alias("gap_pct"), verdict.alias("verdict")]


def auc_by_campaign(silver: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of CPO and cost as predictors of conversion, per campaign."""
    prices_df = silver.withColumnRenamed(CPO, "cpo").unpivot(
        ["campaign", "conversion"], ["cpo", "cost"], "measure", "price"
    )
    auc_df = area_under_roc(
        prices_df, "price", "conversion", keys=["campaign", "measure"]
    )
    return auc_df.groupBy("campaign").agg(
        F.max("positives").alias("converting_rows"),
        F.max("negatives").alias("other_rows"),
        *(
            F.max(F.when(F.col("measure") == name, F.col("auc"))).alias(f"{name}_auc")
            for name in ("cpo", "cost")
        ),
    )


def _pearson(x: Column, y: Column) -> Column:
    """Compute Pearson correlation manually; `corr` fails on a constant column in ANSI mode."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, correlation / F.greatest(F.abs(correlation), F.lit(1.0)))

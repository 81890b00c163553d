"""Predict from its campaign and context whether an impression is clicked or converts."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.models.classifier import TRAINING_END, fit_and_score
from touchledger.schemas import CONTEXT_FEATURES

# A category value needs on the order of a hundred impressions before its data outweighs the prior.
L2_PENALTY = 30.0


def score_holdout_impressions(
    silver: DataFrame,
    outcome: Literal["click", "conversion"],
    training_end: int = TRAINING_END,
) -> DataFrame:
    """Return the outcome and predicted probability for impressions at or after `training_end`.

    Features are limited to what is known at bid time: campaign, context, time of day and the time
    since the user's last click, bucketed by powers of four.
    """
    hour_bucket = F.floor(F.col("hour_of_day") % 24 / 3)
    click_recency = F.floor(F.log(4.0, F.col("time_since_last_click") + 1.0))
    probability_col = f"{outcome}_probability"
    scored_df = fit_and_score(
        silver.withColumn(outcome, F.col(outcome).cast("int")),
        F.col("timestamp") < training_end,
        outcome,
        probability_col,
        penalty=L2_PENALTY,
        categories=["campaign", *CONTEXT_FEATURES, hour_bucket, click_recency],
    )
    return scored_df.select("impression_id", outcome, probability_col)

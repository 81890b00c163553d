"""Predict from conversion path features whether the conversion is attributed to the platform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY, HOUR
from touchledger.functions.measures import measures
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.models.classifier import TRAINING_END, fit_and_score
from touchledger.sources.scratch import materialize

LABEL = "platform_attributed"
PROBABILITY = "attribution_probability"
L2_PENALTY = 5.0

COUNT_BIN_EDGES = (0, 1, 2, 4, 8)
DELAY_BIN_EDGES = (
    HOUR,
    4 * HOUR,
    12 * HOUR,
    DAY,
    2 * DAY,
    4 * DAY,
    7 * DAY,
    11 * DAY,
    18 * DAY,
)


def score_later_paths(silver: DataFrame, training_end: int = TRAINING_END) -> DataFrame:
    """Return the label and predicted probability for paths starting at or after `training_end`.

    The features exclude the attribution flag and the cost per order, which would leak the label.
    """
    paths = materialize(
        silver.where(is_on_conversion_path())
        .groupBy("conversion_id")
        .agg(
            F.bool_or("attribution").cast("int").alias(LABEL),
            F.min("timestamp").alias("start"),
            F.max("conversion_timestamp").alias("converted_at"),
            F.max(touch_struct("click")).alias("last_touch"),
            F.max(F.when(F.col("click"), touch_struct("campaign"))).alias("last_click"),
            *measures("impressions", "clicks"),
        )
    )

    converted_at = F.col("converted_at")
    scored_df = fit_and_score(
        paths,
        F.col("start") < training_end,
        LABEL,
        PROBABILITY,
        penalty=L2_PENALTY,
        categories=[
            "last_touch.click",
            "last_click.campaign",
            *_steps(F.col("clicks"), COUNT_BIN_EDGES),
            *_steps(F.col("impressions"), COUNT_BIN_EDGES),
            *_steps(converted_at - F.col("last_click.timestamp"), DELAY_BIN_EDGES),
        ],
    )
    return scored_df.select("conversion_id", LABEL, PROBABILITY)


def _steps(value: Column, bin_edges: Sequence[int]) -> list[Column]:
    """Return one binary feature per bin edge, so that similar values share most of their weights."""
    return [value > edge for edge in bin_edges]

"""Train and apply the models on a data directory.

The predictive models write their holdout `scores` and `evaluation.json` to `output`, or to scratch
space if it is not given.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers.silver import read_silver
from touchledger.models import classifier, effects, platform_credit, response, sequence
from touchledger.sources import filesystem
from touchledger.sources.scratch import create_scratch_folder
from touchledger.sources.sinks import write_json_report, write_table

logger = logging.getLogger(__name__)


def click_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a click model on the first 24 days and score later impressions."""
    scores = response.score_holdout_impressions(read_silver(spark, data_dir), "click")
    return _save_and_evaluate(scores, output)


def conversion_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a conversion model on the first 24 days and score later impressions."""
    scores = response.score_holdout_impressions(
        read_silver(spark, data_dir), "conversion"
    )
    return _save_and_evaluate(scores, output)


def attribution_label_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a platform attribution model on the first 24 days and score later paths."""
    scores = platform_credit.score_later_paths(read_silver(spark, data_dir))
    return _save_and_evaluate(scores, output)


def regression_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's odds ratio for user conversion."""
    return effects.campaign_effects(read_silver(spark, data_dir))


def learned_sequence_credit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on whole journeys and return each touch's Shapley share of its conversion."""
    silver = read_silver(spark, data_dir)
    journeys = sequence.encode(silver)
    is_held_out = sequence.is_held_out()
    model = sequence.fit(journeys.where(~is_held_out))
    scores = model.score_journeys(journeys.where(is_held_out))
    _save_and_evaluate(scores.drop("expected_conversions"), output)
    return model.credit(silver)


def _save_and_evaluate(scores: DataFrame, output: str | None) -> DataFrame:
    spark, (*_, label, probability_col) = scores.sparkSession, scores.columns
    output_dir = output or create_scratch_folder(spark, "model")
    saved_scores = write_table(scores, filesystem.join(output_dir, "scores"))
    metrics = classifier.evaluate(saved_scores, label, probability_col)
    write_json_report(spark, filesystem.join(output_dir, "evaluation.json"), metrics)
    logger.info("Model of %s on held-out rows: %s", label, metrics)
    return saved_scores

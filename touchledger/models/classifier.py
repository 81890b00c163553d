"""Train a logistic regression on the early part of the log and evaluate it on the remainder."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY
from touchledger.functions.measures import clamp, sum_or_zero
from touchledger.functions.scores import classification_metrics, log_loss
from touchledger.operators.distributions import area_under_roc
from touchledger.operators.newton import ConvergenceError
from touchledger.session import session_settings
from touchledger.sources.deliveries import single_split_settings
from touchledger.sources.sinks import stage

# Train/holdout cutoff in seconds: models train on earlier rows and score the rest.
TRAINING_END = 24 * DAY

MIN_TASK_ROWS = 40_000
MAX_TASK_ROWS = 750_000
MAX_TASK_BYTES = 128 * 2**20

# Training fails unless the loss or its gradient converges to this tolerance.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000

# Predicted probabilities are clamped to [MARGIN, 1 - MARGIN].
MARGIN = 1e-6


def fit_and_score(
    rows: DataFrame,
    is_training: Column,
    label: str,
    probability_col: str,
    *,
    penalty: float,
    categories: Sequence[Column | str],
) -> DataFrame:
    """Fit the binary `label` on the training rows and return the rest with `probability_col` added.

    The `categories` are one-hot encoded: each value seen in training, including null, gets its own
    weight, and unseen values are ignored. Model size therefore depends on feature cardinality, not
    row count. `penalty` is the L2 regularization strength and does not grow with the data. If the
    training set has only one class, every row gets the Laplace-smoothed positive rate.
    """
    train_df = rows.where(is_training)
    holdout_df = rows.where(~is_training)
    count, positives = train_df.agg(F.count("*"), sum_or_zero(label)).first()
    if positives in (0, count):
        return holdout_df.withColumn(
            probability_col, F.lit((positives + 1) / (count + 2))
        )

    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    estimator = LogisticRegression(
        labelCol=label,
        regParam=penalty / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    category_cols = [f"_category_{index}" for index in range(len(categories))]
    with _repartition_evenly(
        train_df.select(label, *categories).toDF(label, *category_cols), count
    ) as balanced_df:
        examples = balanced_df.select(
            label, _encode_categories(category_cols).alias("terms")
        )
        vectorizer_model = vectorizer.fit(examples)
        model = estimator.fit(_with_features(examples, vectorizer_model))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The model of {label} was still moving after {MAX_ITERATIONS} steps"
        )
    probability = clamp(vector_to_array(F.col("probability"))[1], MARGIN, 1 - MARGIN)
    features_df = _with_features(
        holdout_df.withColumn("terms", _encode_categories(categories)), vectorizer_model
    )
    return model.transform(features_df).select(
        *rows.columns, probability.alias(probability_col)
    )


def evaluate(scored_df: DataFrame, label: str, probability_col: str) -> dict[str, Any]:
    """Compute log loss, exact ROC AUC and classification metrics at a threshold of 0.5."""
    actual = F.col(label) == 1
    probability = F.col(probability_col)
    metrics = scored_df.agg(
        F.count("*").alias("scored_rows"),
        log_loss(probability, actual).alias("log_loss"),
        *classification_metrics(probability >= 0.5, actual),
    ).first()
    return {
        **metrics.asDict(),
        "auc": area_under_roc(scored_df, probability_col, label).first()["auc"],
    }


def _with_features(
    rows: DataFrame, vectorizer_model: CountVectorizerModel
) -> DataFrame:
    # Clear the per-feature metadata, which would otherwise be serialized with every plan and task.
    return vectorizer_model.transform(rows).withMetadata("features", {})


def _encode_categories(categories: Sequence[Column | str]) -> Column:
    return F.array(
        *(_encode_category(index, value) for index, value in enumerate(categories))
    )


def _encode_category(place: int, value: Column | str) -> Column:
    """Encode a value as `<place>=<value>`. Null omits the '=', so it differs from an empty string."""
    column = F.col(value) if isinstance(value, str) else value
    return F.concat_ws("=", F.lit(str(place)), column.cast("string"))


@contextmanager
def _repartition_evenly(examples: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield the examples in equal partitions of bounded size that keep all cores busy.

    Input splits are unsuitable: a few bytes of Parquet expand to a vector of about 150 bytes, and
    every training iteration reads all vectors in a partition.
    """
    spark = examples.sparkSession
    num_cores = max(
        min(spark.sparkContext.defaultParallelism, count // MIN_TASK_ROWS), 1
    )
    num_partitions = num_cores * -(-count // (num_cores * MAX_TASK_ROWS))
    if num_partitions == 1:
        yield examples
        return
    # Stage the result: fitting plans its input several times and would repeat the shuffle each time.
    staged_df = stage(examples.repartition(num_partitions), "examples")
    with session_settings(spark, single_split_settings(MAX_TASK_BYTES)):
        yield staged_df

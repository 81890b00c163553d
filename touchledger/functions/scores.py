"""Aggregate expressions that evaluate predictions against actual labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def classification_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return the binary confusion matrix and derived metrics. Undefined metrics are null."""
    tp = F.count_if(predicted & actual)
    fp = F.count_if(predicted & ~actual)
    fn = F.count_if(~predicted & actual)
    tn = F.count_if(~predicted & ~actual)
    return [
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tn.alias("true_negatives"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
        F.try_divide(tp, tp + fn).alias("recall_score"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        F.try_divide(tp + tn, F.count("*")).alias("agreement"),
    ]


def log_loss(probability: Column, actual: Column) -> Column:
    """Return the mean negative log-likelihood of the actual labels (binary cross-entropy)."""
    return -F.avg(F.when(actual, F.log(probability)).otherwise(F.log1p(-probability)))

"""Model training caps the number of examples per Spark task."""

import pytest
from pyspark.sql import functions as F

from tests.support import column
from touchledger.models import classifier, response


class TaskSizesCaptured(Exception):
    """Raised to abort training once the row count of each partition has been captured."""


@pytest.mark.parametrize("outcome", ["click", "conversion"])
def test_training_partitions_respect_max_task_rows(awkward, monkeypatch, outcome):
    def capture_partition_sizes(_, training_df):
        raise TaskSizesCaptured(
            *column(training_df.groupBy(F.spark_partition_id()).count(), "count")
        )

    monkeypatch.setattr(classifier, "MAX_TASK_ROWS", 50)
    monkeypatch.setattr(classifier.LogisticRegression, "fit", capture_partition_sizes)
    with pytest.raises(TaskSizesCaptured) as exc_info:
        response.score_holdout_impressions(awkward.silver, outcome)
    training_rows = [
        row for row in awkward.billed if row["timestamp"] < classifier.TRAINING_END
    ]
    assert (
        max(exc_info.value.args) <= 50 < sum(exc_info.value.args) == len(training_rows)
    )

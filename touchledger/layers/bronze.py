"""Ingest delivered log files into the bronze table, assigning sequential ids in file order.

A global window would move the entire log into a single partition. Instead, a first pass counts
the valid lines in each input split, and a second adds each split's offset to its local row
counter. Rows go from text to Parquet without a shuffle, and ids are stable across task retries.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.constants import array_literal
from touchledger.functions.log_lines import TAB_SEPARATED, LogFormat, cast_fields
from touchledger.session import session_settings
from touchledger.sources import deliveries, sinks

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ingested:
    """Ingestion result: the bronze table, its source files, and skipped lines and deliveries."""

    table: DataFrame
    logs: tuple[str, ...]
    rows: int
    malformed_lines: int
    deliveries_without_log: tuple[str, ...]


def ingest(
    spark: SparkSession,
    location: str,
    bronze_path: str,
    *,
    single_delivery: bool = False,
    allow_no_log: bool = False,
    log_format: LogFormat = TAB_SEPARATED,
    split_bytes: int | None = None,
) -> Ingested:
    """Write the well-formed lines of each delivery's main log, overwriting any existing table.

    `impression_id` is contiguous from 1, ordered by delivery name and then position in the file.
    Deliveries without a log are skipped. Finding no logs at all suggests a wrong location and
    raises FileNotFoundError unless `allow_no_log` is set.
    """
    logs, deliveries_without_log = deliveries.collect_main_logs(
        spark, location, single_delivery
    )
    if not logs and not allow_no_log:
        raise FileNotFoundError(
            f"{location} holds no {' or '.join(deliveries.LOG_SUFFIXES)} file"
        )
    for log in logs:
        logger.info("Reading %s", log.path)
    if deliveries_without_log:
        logger.warning("No log file in: %s", ", ".join(deliveries_without_log))

    version = sinks.new_version(spark, bronze_path)
    split_bytes = split_bytes or deliveries.compute_split_size(spark, logs)
    with session_settings(spark, deliveries.single_split_settings(split_bytes)):
        lines = _classify_lines(
            deliveries.read_lines(spark, logs, split_bytes), log_format
        )
        splits = _count_lines_per_split(lines, [log.uri for log in logs])
        uncommitted = sinks.write_draft(
            _assign_impression_ids(lines, splits), bronze_path, version
        )

    row_count = sum(split.records for split in splits)
    malformed_count = sum(split.candidates for split in splits) - row_count
    _validate_impression_ids(uncommitted, row_count)
    sinks.commit(spark, bronze_path, version)
    logger.info(
        "Ingested %d rows; left out %d malformed lines", row_count, malformed_count
    )
    paths = tuple(log.path for log in logs)
    return Ingested(
        sinks.read_table(spark, bronze_path),
        paths,
        row_count,
        malformed_count,
        deliveries_without_log,
    )


def preview(bronze: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows of the raw log, in file order."""
    return bronze.orderBy("impression_id").limit(num_rows)


def _classify_lines(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    line = F.col("line")
    return lines.withColumns(
        {
            "is_header": log_format.is_header(line),
            "is_record": log_format.is_record(line),
            "fields": log_format.fields(line),
        }
    )


def _with_task_row_counter(lines: DataFrame) -> DataFrame:
    """Add the partition id as `task` and a `counter` that is consecutive within each partition."""
    return lines.withColumns(
        {"task": F.spark_partition_id(), "counter": F.monotonically_increasing_id()}
    )


def _count_lines_per_split(lines: DataFrame, uris: Sequence[str]) -> list[Row]:
    """Collect the line counts per input split in file order, one small row per scan task."""
    index_by_uri = {uri: index for index, uri in enumerate(uris)}
    splits = (
        _with_task_row_counter(lines)
        .groupBy("task", "uri", "split_start")
        .agg(
            F.min("counter").alias("first_counter"),
            F.count_if("is_record").alias("records"),
            F.count_if(~F.col("is_header")).alias("candidates"),
        )
    )
    return sorted(
        splits.collect(), key=lambda split: (index_by_uri[split.uri], split.split_start)
    )


def _assign_impression_ids(lines: DataFrame, splits: Sequence[Row]) -> DataFrame:
    first_ids = accumulate((split.records for split in splits), initial=1)
    offset_by_task = {
        split.task: first_id - split.first_counter
        for split, first_id in zip(splits, first_ids)
    }
    offsets = [
        offset_by_task.get(task) for task in range(max(offset_by_task, default=0) + 1)
    ]
    impression_id = (
        F.col("counter") + array_literal(offsets, "array<long>")[F.col("task")]
    )
    records = _with_task_row_counter(lines.where("is_record"))
    return records.select(
        impression_id.alias("impression_id"), *cast_fields(F.col("fields"))
    )


def _validate_impression_ids(table: DataFrame, expected_count: int) -> None:
    count_and_max_id = table.agg(
        F.count("*"), F.zeroifnull(F.max("impression_id"))
    ).first()
    if tuple(count_and_max_id) != (expected_count, expected_count):
        raise RuntimeError(
            "The log files changed while they were being read; ingest them again"
        )

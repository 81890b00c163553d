"""Batch and streaming readers for the input tables in a data folder.

A table `name` is stored as the Parquet file or folder `<data_dir>/<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from touchledger.schemas import INPUT_SCHEMAS
from touchledger.sources import filesystem, sinks

# Approximate input size of each micro-batch when a stream is processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = _recover_table_path(spark, data_dir, name)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(filesystem.escape_glob(path))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    _recover_table_path(spark, data_dir, name)
    # The file source requires a literal path to be a folder, but a glob can match a single file.
    pattern = filesystem.join(filesystem.escape_glob(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def _recover_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path after completing any interrupted `write_table` commit."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    if filesystem.is_folder(spark, path):
        sinks.current_version(spark, path)
    return path

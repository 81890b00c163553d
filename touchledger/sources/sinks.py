"""Publish results: tables as zstd-compressed Parquet, reports as single JSON files.

A table is a plain Parquet folder that any reader can open. New data is staged in the table's hidden
`_versions` folder, which readers ignore, and swapped in only once fully written, so a failed job
leaves the previous version intact. This module never deletes data or modifies unrelated files in
the table folder. Cleaning up superseded versions is the table owner's responsibility.
"""

import json
import logging
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.sources import filesystem
from touchledger.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

COMPRESSION = "zstd"

_VERSIONS_FOLDER = "_versions"
_VERSION_PATTERN = "v" + "[0-9]" * 6 + "-" + "[0-9a-f]" * 8
_SUCCESS_MARKER = "_SUCCESS"
_PART_FILE_PATTERN = "part-*"
_PUBLISHED_PART_PATTERN = f"{_VERSION_PATTERN}.{_PART_FILE_PATTERN}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return a table's latest committed version, or None. Completes any interrupted commit."""
    for version in _list_versions(spark, path):
        if filesystem.exists(
            spark, filesystem.join(version_folder(path, version), _SUCCESS_MARKER)
        ):
            _activate_version(spark, path, version)
            return version
    return None


def new_version(spark: SparkSession, path: str) -> str:
    """Generate a unique version name that supersedes all existing versions once committed.

    Raises FileExistsError if the folder contains Parquet files from another writer, since they
    would be read as part of the table.
    """
    if count_files(spark, path) > filesystem.count_matches(
        spark, path, _PUBLISHED_PART_PATTERN
    ):
        raise FileExistsError(
            f"{path} holds Parquet files that are not of a table written here"
        )
    versions = _list_versions(spark, path)
    version_number = int(versions[0][1:7]) + 1 if versions else 1
    return f"v{version_number:06}-{uuid4().hex[:8]}"


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the non-hidden Parquet files directly in a folder."""
    return filesystem.count_matches(spark, folder, "[^._]*.parquet")


def version_folder(path: str, version: str) -> str:
    """Return the folder that holds a version's files while it is staged or superseded."""
    return filesystem.join(path, _VERSIONS_FOLDER, version)


def write_draft(rows: DataFrame, path: str, version: str) -> DataFrame:
    """Stage `rows` under a version from `new_version` and read them back, without committing."""
    folder = version_folder(path, version)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, compression=COMPRESSION)
    return _read_back(rows, folder)


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Commit a fully written staged version as the table's current version."""
    filesystem.write_text(
        spark, filesystem.join(version_folder(path, version), _SUCCESS_MARKER), ""
    )
    _activate_version(spark, path, version)
    logger.info("Stored %s", path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to the table at `path`, replacing any previous version, and read them back."""
    version = new_version(rows.sparkSession, path)
    write_draft(rows, path, version)
    commit(rows.sparkSession, path, version)
    return _read_back(rows, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `write_table` committed at `path`."""
    if current_version(spark, path) is None:
        raise FileNotFoundError(f"{path} holds no finished table")
    return _read(spark, path)


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to scratch storage. Unlike a checkpoint, it supports pruning."""
    folder = filesystem.join(create_scratch_folder(rows.sparkSession, name), "rows")
    rows.write.parquet(folder, compression=COMPRESSION)
    return _read_back(rows, folder)


def publish(rows: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a result to the table at `path`, or to scratch storage if no path is given."""
    return write_table(rows, path) if path else stage(rows, name)


def append_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a plain Parquet folder, creating it if necessary."""
    rows.write.parquet(folder, mode="append", compression=COMPRESSION)


def read_if_present(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a plain Parquet folder. Missing columns are null; a missing folder yields no rows."""
    if filesystem.exists(spark, folder):
        return _read(spark, folder, schema)
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_json_report(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    """Write a small report as a single JSON file, overwriting any existing one."""
    filesystem.write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )


def read_json_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a report written by `write_json_report`."""
    return json.loads(filesystem.read_text(spark, path))


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return _read(rows.sparkSession, folder, rows.schema)


def _read(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(filesystem.escape_glob(folder), pathGlobFilter="*.parquet")


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    versions = filesystem.glob_names(
        spark, filesystem.join(path, _VERSIONS_FOLDER), _VERSION_PATTERN
    )
    return sorted(versions, reverse=True)


def _activate_version(spark: SparkSession, path: str, version: str) -> None:
    """Archive the files of other versions, then publish this version's files.

    Idempotent, so it can be retried after a failure at any point. Published files are prefixed with
    their version name to distinguish them from the caller's own files.
    """
    staging_folder = version_folder(path, version)
    staged_files = filesystem.glob_names(spark, staging_folder, _PART_FILE_PATTERN)
    if not staged_files:
        return
    moves = {}
    for name in filesystem.glob_names(spark, path, _PUBLISHED_PART_PATTERN):
        file_version, _, part_file = name.partition(".")
        if file_version != version:
            moves[filesystem.join(path, name)] = filesystem.join(
                version_folder(path, file_version), part_file
            )
    for part_file in staged_files:
        moves[filesystem.join(staging_folder, part_file)] = filesystem.join(
            path, f"{version}.{part_file}"
        )
    filesystem.move(spark, moves)

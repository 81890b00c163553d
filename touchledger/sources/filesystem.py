"""File listing and small-file I/O on any Hadoop file system configured for the cluster.

These helpers handle only metadata and small text files. Table data is read and written by Spark.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


class FileStatus(NamedTuple):
    """File or folder metadata. `uri` uses the same encoding as Spark's `_metadata.file_path`."""

    name: str
    path: str
    uri: str
    size: int
    is_folder: bool


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the status of a file or folder, raising FileNotFoundError if it does not exist."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    return _to_file_status(spark, fs.getFileStatus(hadoop_path))


def list_dir(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List a folder's direct children, including hidden ones. A missing folder has no entries."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        _to_file_status(spark, status)
        for status in _get_raw_filesystem(spark, fs).listStatus(hadoop_path)
    ]


def walk(spark: SparkSession, folder: str) -> Iterator[FileStatus]:
    """Recursively yield all files under a folder."""
    for entry in list_dir(spark, folder):
        if entry.is_folder:
            yield from walk(spark, entry.path)
        else:
            yield entry


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in a folder that match a glob pattern."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern, without fetching their names."""
    return len(_glob_status(spark, folder, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, raising FileNotFoundError if it does not exist."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with the given bytes."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    stream = _get_raw_filesystem(spark, fs).open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files to their target paths sequentially, skipping any that were already moved."""
    for path, target in targets.items():
        fs, hadoop_path = _resolve_path(spark, target)
        if fs.exists(hadoop_path):
            if exists(spark, path):
                raise FileExistsError(f"{target} exists already")
            continue
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(_to_hadoop_path(spark, path), hadoop_path):
            raise OSError(f"{path} could not be moved to {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder that does not exist yet and have it removed when the application ends.

    Returns a function that removes it sooner.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_existing_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return fs, hadoop_path


def _get_raw_filesystem(spark: SparkSession, system: JavaObject) -> JavaObject:
    """Unwrap a ChecksumFileSystem, which hides files named like checksums and fails on colons."""
    has_checksums = is_instance_of(
        spark.sparkContext._gateway, system, _CHECKSUM_FS_CLASS
    )
    return system.getRawFileSystem() if has_checksums else system


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_path(spark, join(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or []


def _to_file_status(spark: SparkSession, status: JavaObject) -> FileStatus:
    path = status.getPath().toString()
    uri = _to_hadoop_path(spark, path).toUri().toString()
    return FileStatus(
        path.rpartition("/")[2], path, uri, status.getLen(), status.isDirectory()
    )

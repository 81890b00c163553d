"""Fallback reader for text files whose names Spark's readers do not support.

Spark silently skips names that start with '_' or '.', and fails on names that contain a colon.
"""

import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LINES_PER_BATCH = 10_000


def has_unsupported_name(path: str) -> bool:
    """Return whether Spark's readers would skip or fail on the file because of its name."""
    name = path.rpartition("/")[2]
    return name.startswith(("_", ".")) or ":" in name


def read_by_range(
    spark: SparkSession, file_sizes: Mapping[str, int], split_bytes: int
) -> DataFrame:
    """Read text files into `uri`, `split_start` and `line` columns, one task per byte range."""
    splits = [
        (uri, start)
        for uri, size in file_sizes.items()
        for start in range(0, size, split_bytes)
    ]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in (
                splits[split_id] for split_id in batch["id"].to_pylist()
            ):
                lines = _read_lines_in_range(uri, start, start + split_bytes)
                while chunk := list(islice(lines, _LINES_PER_BATCH)):
                    source_columns = {
                        "uri": [uri] * len(chunk),
                        "split_start": [start] * len(chunk),
                    }
                    yield pa.record_batch({**source_columns, "line": chunk})

    split_ids_df = spark.range(len(splits), numPartitions=max(len(splits), 1))
    return split_ids_df.mapInArrow(
        read_splits, "uri string, split_start long, line string"
    )


def _read_lines_in_range(uri: str, start: int, end: int) -> Iterator[str]:
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a scheme instead of s3.
    fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%/:@")))
    with io.BufferedReader(fs.open_input_file(path), buffer_size=2**20) as file:
        position = 0
        if start > 0:
            file.seek(start - 1)
            position = start - 1 + len(file.readline())
        while position < end and (line := file.readline()):
            position += len(line)
            yield line.removesuffix(b"\n").decode("utf-8", errors="replace")

"""Count tokens per document in flat, unindexed token files.

Each file is a raw sequence of little-endian token IDs, with a separator ID after each document.
Files are split into blocks that are scanned for separators independently. A prefix scan over the
per-block summaries then gives the start offset and ordinal of each block's first document.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.llm.tasks import arrow_schema
from touchledger.sources import filesystem
from touchledger.sources.sinks import stage

_BLOCKS_PER_TASK = 8
_BLOCK_SCHEMA = (
    "path string, first_token long, file_tokens long, separators array<long>"
)


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the token files in `directory`, with their `path` and `length` in bytes."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(filesystem.escape_glob(directory), "binaryFile").select(
        "path", "length"
    )


def count_tokens(
    files: DataFrame, separator: int, id_bytes: int = 2, block_tokens: int = 2**23
) -> DataFrame:
    """Return each document's `path`, `ordinal` in its file, `start`, `n_tokens` and `terminated`.

    `files` must have `path` and `length` columns. `start` is the document's token offset in its
    file, and `n_tokens` excludes the separator. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document with `terminated` set to false. A document
    may span any number of blocks, but never multiple files.

    Duplicate file entries are counted once. Empty files and rows with a null are skipped, and
    other columns are ignored. A file whose length is not a multiple of `id_bytes` raises an error.
    """
    blocks = stage(
        _find_separators(files, separator, id_bytes, block_tokens), "separators"
    )
    blocks_with_offsets = blocks.join(_prefix_scan(blocks), ["path", "first_token"])

    separators = F.col("separators")
    file_tokens = F.col("file_tokens")
    is_unterminated = (
        F.col("first_token") + block_tokens >= file_tokens
    ) & ~F.array_contains(separators, file_tokens - 1)
    ends = F.when(is_unterminated, F.array_append(separators, file_tokens)).otherwise(
        separators
    )
    blocks_with_ends = blocks_with_offsets.withColumn("ends", ends)
    documents = blocks_with_ends.select("*", F.posexplode("ends").alias("at", "end"))
    start = (
        F.coalesce(F.get("ends", F.col("at") - 1), "previous_separator", F.lit(-1)) + 1
    )
    return documents.select(
        "path",
        (F.col("documents_before") + F.col("at")).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < file_tokens).alias("terminated"),
    )


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to an Arrow filesystem and path for use inside a task."""
    uri = re.sub("^s3a:", "s3:", re.sub("^/", "file:/", path))
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _find_separators(
    files: DataFrame, separator: int, id_bytes: int, block_tokens: int
) -> DataFrame:
    block_bytes = block_tokens * id_bytes
    output_schema = arrow_schema(_BLOCK_SCHEMA)
    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes))
    valid_files = files.select("path", "length").dropna().where("length > 0").distinct()
    blocks = valid_files.withColumn("offset", F.explode(offsets))

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, offset in zip(*batch.to_pydict().values()):
                if length % id_bytes:
                    raise ValueError(f"{path} ends inside an id of {id_bytes} bytes")
                fs, fs_path = resolve_arrow_path(path)
                with fs.open_input_file(fs_path) as file:
                    content = file.read_at(min(block_bytes, length - offset), offset)
                first_token = offset // id_bytes
                positions = np.flatnonzero(
                    np.frombuffer(content, f"<u{id_bytes}") == separator
                )
                summary = path, first_token, length // id_bytes, first_token + positions
                yield pa.record_batch([[value] for value in summary], output_schema)

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(blocks.count() // _BLOCKS_PER_TASK, parallelism)
    return blocks.repartition(num_partitions, "path", "offset").mapInArrow(
        scan_blocks, _BLOCK_SCHEMA
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    summaries = blocks.select(
        "path",
        "first_token",
        F.size("separators").alias("count"),
        F.array_max("separators").alias("last"),
    )
    file_window = Window.partitionBy("path").orderBy("first_token")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        "path",
        "first_token",
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("documents_before"),
        F.max("last").over(preceding_window).alias("previous_separator"),
    )

"""Discover and read the log files in data deliveries.

A delivery is either a single log file or a folder that contains the log at any depth, often
alongside summaries, backups and notes. The driver lists only file names and sizes.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchledger.sources import filesystem
from touchledger.sources.filesystem import FileStatus
from touchledger.sources.odd_names import has_unsupported_name, read_by_range

# Log file extensions in order of preference. Both use the same format.
LOG_SUFFIXES = (".tsv", ".csv")

BYTE_ORDER_MARK = "\ufeff"

MIN_SPLIT_BYTES = 4 * 2**20
TARGET_SPLIT_BYTES = 256 * 2**20

# Above this count (256 TB at the target split size), the split size increases instead.
MAX_SPLITS = 2**20

_LISTING_SCHEMA = pa.schema(
    {
        "delivery": pa.string(),
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "preference": pa.int32(),
        "path": pa.string(),
        "uri": pa.string(),
    }
)


def list_files(
    spark: SparkSession, location: str, single_delivery: bool = False
) -> DataFrame:
    """Return one row per delivered file, or one row with null file columns for an empty delivery.

    `location` is a folder of deliveries. It is treated as one delivery if `single_delivery` is set
    or if it is a file, in which case the file is accepted as a log regardless of its name.
    """
    root = filesystem.get_status(spark, location)
    deliveries = [root]
    if root.is_folder and not single_delivery:
        entries = filesystem.list_dir(spark, root.path)
        deliveries = [
            entry
            for entry in entries
            if entry.is_folder or entry.name.endswith(LOG_SUFFIXES)
        ]
    files = [
        file
        for delivery in deliveries
        for file in _list_delivery_files(spark, delivery)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA))


def choose_main_files(files_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its main log file, or null if it has none.

    Files are ranked by extension (.tsv before .csv), shallowest depth, largest size, then name.
    """
    sort_key = F.struct(
        "preference",
        F.regexp_count("file_path", F.lit("/")).alias("depth"),
        (-F.col("size_bytes")).alias("smallness"),
        F.col("file_path").alias("main_file"),
        "size_bytes",
        "path",
        "uri",
    )
    return (
        files_df.groupBy("delivery")
        .agg(
            F.min(F.when(F.col("preference").isNotNull(), sort_key)).alias("best"),
            F.count("preference").alias("candidate_files"),
            F.count("file_path").alias("total_files"),
        )
        .select(
            "delivery",
            "best.main_file",
            "best.size_bytes",
            "candidate_files",
            "total_files",
            "best.path",
            "best.uri",
        )
    )


def discover_deliveries(
    spark: SparkSession, location: str, single_delivery: bool = False
) -> DataFrame:
    """Return each delivery's main log file, its size, and the candidate and total file counts."""
    return choose_main_files(list_files(spark, location, single_delivery)).drop(
        "path", "uri"
    )


def collect_main_logs(
    spark: SparkSession, location: str, single_delivery: bool = False
) -> tuple[list[Row], tuple[str, ...]]:
    """Return the main log files sorted by delivery, and the names of deliveries without a log."""
    files_df = list_files(spark, location, single_delivery)
    main_files = sorted(
        choose_main_files(files_df).collect(), key=lambda row: row.delivery
    )
    logs = [row for row in main_files if row.main_file is not None]
    return logs, tuple(row.delivery for row in main_files if row.main_file is None)


def compute_split_size(spark: SparkSession, logs: Sequence[Row]) -> int:
    """Compute a split size in bytes so that each wave of read tasks uses all cores."""
    total_bytes = sum(log.size_bytes for log in logs)
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = total_bytes // (num_cores * TARGET_SPLIT_BYTES) + 1
    return max(
        total_bytes // min(num_waves * num_cores, MAX_SPLITS) + 1, MIN_SPLIT_BYTES
    )


def single_split_settings(split_bytes: int) -> dict[str, str]:
    """Return settings that make file scan partitioning deterministic, with one split per task.

    By default Spark packs splits based on the core count, which varies as executors are added or
    removed.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }


def read_lines(spark: SparkSession, logs: Sequence[Row], split_bytes: int) -> DataFrame:
    """Read every `line` of the given logs, along with its source `uri` and `split_start`.

    The result must be evaluated with `single_split_settings` applied.
    """
    paths = [
        filesystem.escape_glob(log.path)
        for log in logs
        if not has_unsupported_name(log.path)
    ]
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
    bom = BYTE_ORDER_MARK.encode()
    if bom_uris := [
        log.uri for log in logs if filesystem.starts_with(spark, log.path, bom)
    ]:
        lines_df = _restore_byte_order_marks(lines_df, bom_uris)
    fallback_sizes = {
        log.uri: log.size_bytes for log in logs if has_unsupported_name(log.path)
    }
    return (
        lines_df.unionByName(read_by_range(spark, fallback_sizes, split_bytes))
        if fallback_sizes
        else lines_df
    )


def _restore_byte_order_marks(lines_df: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Restore the BOM that Spark's reader strips, so a malformed first line fails validation."""
    first_row_id = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    flagged_df = lines_df.withColumn(
        "opens_task", F.monotonically_increasing_id() == first_row_id
    )
    had_bom = (
        F.col("opens_task") & (F.col("split_start") == 0) & F.col("uri").isin(uris)
    )
    line = F.when(had_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    return flagged_df.withColumn("line", line).drop("opens_task")


def _list_delivery_files(spark: SparkSession, delivery: FileStatus) -> Iterator[dict]:
    def build_record(file: FileStatus, file_path: str, preference: int | None) -> dict:
        values = (delivery.name, file_path, file.size, preference, file.path, file.uri)
        return dict(zip(_LISTING_SCHEMA.names, values))

    if not delivery.is_folder:
        yield build_record(delivery, delivery.name, 0)
        return
    files = list(filesystem.walk(spark, delivery.path))
    if not files:
        yield {"delivery": delivery.name}
    for file in files:
        ranks = (
            rank
            for rank, suffix in enumerate(LOG_SUFFIXES)
            if file.name.endswith(suffix)
        )
        yield build_record(
            file, file.path.removeprefix(delivery.path + "/"), next(ranks, None)
        )

"""Handle data skew by splitting oversized groups into contiguous slices processed in parallel.

A window or an ordered aggregate sends all rows of a key to one task, and adaptive query execution
cannot split them. A hot key such as a shared device id, the null user or a large campaign would
stall the stage. Grouping by key *and slice* spreads it across the cluster while preserving order.

Slice boundaries come from a bounded sample, as in range partitioning. They cover the whole sort
key, so even a burst of rows within one second is split. They only determine where rows are
processed: every row is processed, and any choice of boundaries gives the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from touchledger.functions.constants import array_literal

SLICE_COLUMN = "_slice"

# A hash of the keys, used as the leading sort column. Spark can compare only an eight-byte prefix
# of that column without fetching the row, and string keys often share a prefix.
SORT_PREFIX_COLUMN = "_sort_lead"

# For slices smaller than this, the planning overhead outweighs the time saved.
MIN_SLICE_ROWS_SETTING = "spark.touchledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

TARGET_SLICE_ROWS = 2_000_000
SLICES_PER_TASK = 4

# This many rows of a few hundred bytes can be sorted twice in under 1 GB, so without spilling.
SORTABLE_ROWS = 1_250_000

# The sample is capped at about four million narrow numeric rows regardless of input size, with at
# least 16 per slice. Slices stay within their target size for up to half a trillion input rows.
MAX_SAMPLES = 2**22
MAX_SLICES = 2**18
SAMPLES_PER_SLICE = 128

_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class SlicePlan:
    """Expressions that flag the rows of skewed groups and assign each row to a slice.

    Within a group, `number` is non-decreasing in the sort key. It is 0 for groups that are not split.
    `largest_group` is the estimated row count of the largest group, out of `total_rows`.
    """

    is_cut: Column
    number: Column
    largest_group: int
    total_rows: int


def plan_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicePlan | None:
    """Plan how to split groups too large for one task along `order`; return None if there are none.

    `order` must name non-null numeric columns. Only those and `keys` are read, without a shuffle,
    but they are read eagerly: materialize `rows` first if it is expensive to compute.
    """
    total_rows = rows.count()
    rows_per_slice = _rows_per_slice(rows.sparkSession, total_rows)
    if total_rows < 2 * rows_per_slice:
        return None

    # Hash the keys, which may be long strings. At worst, a collision splits a small group needlessly.
    key_hash = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
    sort_columns = [F.expr(key_hash).alias(_GROUP_COLUMN), *order]
    sort_keys = rows.select(*sort_columns)
    samples_per_slice = min(
        SAMPLES_PER_SLICE, rows_per_slice, MAX_SAMPLES * rows_per_slice // total_rows
    )
    sample = (
        sort_keys.sample(samples_per_slice / rows_per_slice, seed=0)
        .toArrow()
        .to_pandas()
    )
    boundaries = _compute_slice_boundaries(sample, samples_per_slice)
    if boundaries.empty:
        return None

    # A SQL string sends thousands of hashes in one JVM call; `isin` makes several calls per value.
    is_skewed = F.expr(
        f"{key_hash} in ({', '.join(f'{group_hash}L' for group_hash in boundaries[_GROUP_COLUMN].unique())})"
    )
    slice_index = _search_slice_index(
        F.struct(*sort_columns), boundaries, sort_keys.schema
    )
    max_group_rows = (
        int(sample[_GROUP_COLUMN].value_counts().max())
        * rows_per_slice
        // samples_per_slice
    )
    return SlicePlan(
        is_skewed,
        F.when(is_skewed, slice_index).otherwise(0),
        max_group_rows,
        total_rows,
    )


def repartition_by_keys(rows: DataFrame, *keys: str, total_rows: int = 0) -> DataFrame:
    """Repartition by `keys` with a fixed partition count, for rows that are small but compute-heavy.

    Adaptive query execution coalesces partitions by compressed size. The rows of a hot key compress
    so well that it would merge their slices again. If `total_rows` is given, enough partitions are
    used for each to be sorted in memory.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = -(-total_rows // (num_cores * SORTABLE_ROWS))
    return rows.repartition(
        max(_get_parallelism(rows.sparkSession), num_waves * num_cores), *keys
    )


def _get_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    target_rows = min(
        total_rows // (SLICES_PER_TASK * _get_parallelism(spark)), TARGET_SLICE_ROWS
    )
    return max(min_rows, target_rows, total_rows // MAX_SLICES + 1)


def _compute_slice_boundaries(
    sample: pd.DataFrame, samples_per_slice: int
) -> pd.DataFrame:
    """Return sorted boundaries that split groups evenly into slices of at most `samples_per_slice`.

    A group with too few samples to fill two slices is not split.
    """
    sorted_sample = sample.sort_values(list(sample.columns))
    groups = sorted_sample.groupby(_GROUP_COLUMN)
    position = groups.cumcount()
    group_size = position + groups.cumcount(ascending=False) + 1
    num_slices = -(-group_size // samples_per_slice)
    is_slice_start = (
        position * num_slices // group_size > (position - 1) * num_slices // group_size
    )
    return sorted_sample[
        (group_size >= 2 * samples_per_slice) & (position > 0) & is_slice_start
    ]


def _search_slice_index(
    sort_key: Column, boundaries: pd.DataFrame, schema: StructType
) -> Column:
    """Count the boundaries at or before `sort_key`, using binary search over an array literal."""
    boundary_array = array_literal(boundaries.to_dict("records"), ArrayType(schema))
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.get(boundary_array, next_index - 1) <= target, next_index
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrapping the sort key in an array evaluates it once per row instead of once per stride.
    return F.transform(F.array(sort_key), binary_search)[0]

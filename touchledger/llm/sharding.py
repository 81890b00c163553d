"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no lookup table is needed. Growing from n
to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.documents import temp_column_name

# Multiplier of the linear congruential generator specified by the algorithm.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard from 0 to `num_shards - 1`."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        target = (shard[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        shard[active] = target[in_range]
    return shard


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. All null keys map to the same shard."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump(F.xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", stretch_bits: int = 10
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Rows with the same key, including null, share a shard. Slots are ordered by a row hash, which
    permutes each shard deterministically; duplicate rows get adjacent slots. The hash space is split
    into `2 ** stretch_bits` ranges that are numbered separately, so no task holds a whole shard or
    all rows of a hot key. Existing `shard` and `slot` columns are replaced; all others are kept.
    """
    df = df.drop("shard", "slot")
    hash_col = temp_column_name()
    range_col = temp_column_name()
    offset_col = temp_column_name()
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    sharded = df.withColumns(
        {"shard": shard_for_key(key, num_shards), hash_col: F.xxhash64(*hashable_cols)}
    )
    sharded = sharded.withColumn(range_col, F.shiftright(hash_col, 64 - stretch_bits))

    shard_window = Window.partitionBy("shard").orderBy(range_col)
    range_sizes = sharded.groupBy("shard", range_col).count()
    preceding_count = F.sum("count").over(shard_window) - F.col("count")
    range_offsets = range_sizes.select(
        "shard", range_col, preceding_count.alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(hash_col, key)
    )
    slot = (F.col(offset_col) + row_number - 1).alias("slot")
    return sharded.join(range_offsets, ["shard", range_col]).select(
        df["*"], "shard", slot
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).where("shard != new_shard")

"""Compare all pairs of sets in a bucket using matrix products over tiles of bounded size.

An oversized bucket is split into blocks, and each pair of blocks forms a tile. Two sets may share
several buckets; only the first shared bucket emits the pair, which avoids duplicate edges.
Members of the same `clique` are already connected, so their blocks are never compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import broadcast_if_small
from touchledger.llm.expressions import indices
from touchledger.llm.ragged import Ragged, run_length_encode
from touchledger.operators.slicing import repartition_by_keys
from touchledger.sources.sinks import stage

TILE_KEYS = ("bucket", "low_block", "high_block")

_MAX_CELLS_PER_BATCH = 2**22


def plan_bucket_blocks(members: DataFrame, max_block_weight: float) -> DataFrame:
    """Compute block counts for each `bucket` whose total `weight` exceeds `max_block_weight`.

    Its heaviest clique, `core`, is split into `core_blocks` and the rest into `loose_blocks`.
    """
    clique_weights = members.groupBy("bucket", "clique").agg(
        F.sum("weight").alias("weight")
    )
    core = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))
    ).alias("core")
    buckets = clique_weights.groupBy("bucket").agg(
        core, F.sum("weight").alias("weight")
    )
    core_weight = F.zeroifnull("core.weight")
    oversized_buckets = buckets.where(F.col("weight") > max_block_weight).select(
        "bucket",
        F.col("core.clique").alias("core"),
        F.ceil(core_weight / max_block_weight).alias("core_blocks"),
        F.ceil((F.col("weight") - core_weight) / max_block_weight).alias(
            "loose_blocks"
        ),
    )
    return broadcast_if_small(stage(oversized_buckets, "blocks"))


def deal_into_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate each (`doc`, `bucket`) row to all its tiles and repartition by `TILE_KEYS`."""
    num_loose = F.coalesce("loose_blocks", F.lit(1))
    num_core = F.zeroifnull("core_blocks")
    in_core = F.col("clique") == F.col("core")
    row_hash = F.xxhash64("bucket", "doc")
    block = F.when(in_core, num_loose + F.pmod(row_hash, num_core)).otherwise(
        F.pmod(row_hash, num_loose)
    )
    num_tiles = F.when(in_core, num_loose).otherwise(num_loose + num_core)
    other_block = F.col("other_block")
    replicated = (
        members.join(block_counts, "bucket", "left")
        .withColumn("other_block", F.explode(indices(num_tiles)))
        .withColumn("low_block", F.least(block, other_block))
        .withColumn("high_block", F.greatest(block, other_block))
        .withColumn("side", F.signum(block - other_block).cast("byte"))
        .drop("core", "core_blocks", "loose_blocks", "other_block")
    )
    return repartition_by_keys(replicated, *TILE_KEYS)


def find_similar_pairs_in_tile(
    tile: pa.Table, sets: Ragged, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and Jaccard similarities of this tile's pairs that reach `threshold`."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    intersections, sizes = _intersection_sizes(sets, left, right)
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_match = (similarity >= threshold) & ((side[0] != 0) | (left[:, None] < right))
    clique = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_match &= (clique[left, None] != clique[right]) | (clique[right] < 0)
    if is_match.any():
        buckets = Ragged.from_lists(tile["buckets"])
        earlier_buckets = buckets.where(buckets.values < tile["bucket"][0].as_py())
        is_match &= _intersection_sizes(earlier_buckets, left, right)[0] == 0
    left_idx, right_idx = np.nonzero(is_match)
    return left[left_idx], right[right_idx], similarity[is_match]


def find_component_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges `src`-`dst`."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        edge_roots = roots[src[unmerged]], roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each left/right pair, and each row's distinct value count."""
    value_ids = (
        pa.array(sets.values).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    cells, _ = run_length_encode(np.sort(value_ids << 32 | sets.owners))
    row_ids, (_, rows_per_value) = cells & (2**32 - 1), run_length_encode(cells >> 32)
    sizes = np.bincount(row_ids, minlength=len(sets))

    columns = Ragged.of_sizes(row_ids, rows_per_value).take(
        np.flatnonzero(rows_per_value > 1)
    )
    intersections = np.zeros((len(left), len(right)))
    batch_size = _MAX_CELLS_PER_BATCH // len(sets)
    for start in range(0, len(columns), batch_size):
        batch = columns.take(np.arange(start, min(start + batch_size, len(columns))))
        matrix = np.zeros((len(sets), len(batch)), np.float32)
        matrix[batch.values, batch.owners] = 1
        intersections += matrix[left] @ matrix[right].T
    return intersections, sizes

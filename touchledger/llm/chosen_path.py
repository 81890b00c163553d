"""Bring similar sets together by splitting them again and again on tokens chosen at random.

This is the recursion of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).
Each set stands as a sketch of MinHash tokens. A bucket samples `1 / threshold` places of the sketch
on average, and for each of them its members move on to the bucket of the token that they have
there. A pair at the threshold so expects to stay together on one path, while dissimilar pairs soon
part.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import broadcast_if_small
from touchledger.llm.ragged import Ragged
from touchledger.llm.words import mix64
from touchledger.sources.sinks import stage

SKETCH_SIZE = 64
MIN_DEPTH = 5


def sketches(sets: Ragged) -> Ragged:
    """Compute a MinHash sketch of `SKETCH_SIZE` values per set; empty sets get an empty sketch."""
    non_empty = sets.sizes > 0
    hashes = sets.values.view(np.uint64)
    starts = sets.offsets[:-1][non_empty]
    factors = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
    )
    return Ragged.of_sizes(min_hashes.ravel().view(np.int64), SKETCH_SIZE * non_empty)


def estimate_split_depth(total_weight: float, bucket_weight: float) -> int:
    """Estimate the required split depth, assuming all texts share a quarter of their shingles."""
    return max(math.ceil(math.log(max(total_weight / bucket_weight, 1), 4)), MIN_DEPTH)


def plan_search(threshold: float, recall: float, max_depth: int) -> tuple[int, int]:
    """Return the number of runs and the minimum matching sketch positions for a candidate pair.

    With these parameters, a pair exactly at the threshold is found with probability `recall`, even
    if all its buckets are split to `max_depth`. A tenth of the false-negative budget is allocated
    to the sketch filter.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SKETCH_SIZE, count) for count in match_counts], float
    )
    pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))
    if min_matches == 0:
        raise ValueError(
            f"Sketches cannot reach a recall of {recall} at similarity {threshold}"
        )

    num_samples, extra_sample_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(SKETCH_SIZE + 1)
    for _ in range(max_depth):
        miss_prob = 1 - survival_prob * match_counts / SKETCH_SIZE
        survival_prob = 1 - miss_prob**num_samples * (
            1 - extra_sample_prob + extra_sample_prob * miss_prob
        )
    runs = 1
    while (pmf * (1 - (1 - survival_prob) ** runs))[min_matches:].sum() < recall:
        runs += 1
    return runs, min_matches


def assign_leaf_buckets(
    sets: DataFrame, threshold: float, runs: int, bucket_weight: float, max_depth: int
) -> DataFrame:
    """Return each `doc` that shares a leaf bucket with another, along with those `buckets`.

    `sets` is a materialised table of `doc`, `weight` and `sketch`. All runs are processed together.
    A bucket becomes a leaf once its total weight is at most `bucket_weight`, or at `max_depth`,
    where the remaining members are too similar to separate. Leaf buckets are identified by their
    minimum member hash, which merges the many buckets that contain the same few sets.

    Each level is split once and materialised without the sketches. A path has at most
    `ceil(1 / threshold)` children, regardless of how many other sets share it.
    """
    active = sets.select(
        "doc", "weight", "sketch", F.lit(list(range(runs))).alias("paths")
    )
    leaves_by_depth = []
    for depth in range(1, max_depth + 1):
        members = stage(_split(active, threshold), "split")
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"),
            ((F.sum("weight") <= bucket_weight) | F.lit(depth == max_depth)).alias(
                "is_final"
            ),
            F.min(F.xxhash64("doc")).alias("bucket"),
        )
        buckets = stage(buckets.where("size > 1"), "buckets")
        leaf_buckets = buckets.where("is_final").select("path", "bucket")
        leaves_by_depth.append(members.join(broadcast_if_small(leaf_buckets), "path"))
        oversized_buckets = buckets.where("not is_final").select("path")
        if oversized_buckets.isEmpty():
            break
        remaining = members.join(broadcast_if_small(oversized_buckets), "path")
        paths = remaining.groupBy("doc").agg(F.collect_list("path").alias("paths"))
        active = stage(active.drop("paths").join(paths, "doc"), "paths")
    assignments = reduce(DataFrame.unionByName, leaves_by_depth)
    return assignments.groupBy("doc").agg(F.collect_set("bucket").alias("buckets"))


def _split(active: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with every token its bucket samples. Sampling is seeded by the path hash."""
    uniform_draw = F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    samples = F.sequence(F.lit(1), F.floor(1 / threshold + uniform_draw).cast("int"))
    exploded = active.withColumn("path", F.explode("paths")).withColumn(
        "sample", F.explode(samples)
    )
    position = F.pmod(F.xxhash64("path", "sample"), F.lit(SKETCH_SIZE)).cast("int")
    child_path = F.xxhash64("path", "sample", F.get("sketch", position))
    return exploded.select("doc", "weight", child_path.alias("path"))

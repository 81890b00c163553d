"""Mergeable sketches for approximate distinct counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in a sketch of about 8 KB.
DISTINCT_PRECISION = 14

# Gives a rank error of 0.14% at 99% confidence in a sketch of about 50 KB.
QUANTILE_RESOLUTION = 2048

MERGE_GROUPS = 256


def hash_for_sketch(value: Column) -> Column:
    """Hash a value for a sketch, which would otherwise ignore empty strings. Nulls stay null."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(hashes: Column | str) -> Column:
    """Aggregate the non-null hashes into a HyperLogLog sketch."""
    return F.hll_sketch_agg(hashes, DISTINCT_PRECISION)


def quantile_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a KLL sketch."""
    return F.kll_sketch_agg_double(value, QUANTILE_RESOLUTION)


def merge_group() -> Column:
    """Return a salt key for two-stage aggregation, so no single task merges every sketch."""
    return F.spark_partition_id() % MERGE_GROUPS

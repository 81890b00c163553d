"""Null-safe joins and size-aware lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table that has a flat schema and one row per key.

    The table is scanned first to estimate its size, so it should be cheap to read. A small table is
    broadcast. Otherwise a sort-merge join is used, and adaptive execution splits skewed partitions.
    """
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(8 * (len(lookup_df.columns) + 1)))
    can_broadcast = (
        lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return rows.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df.hint("merge"),
        list(keys),
        "left",
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `other`, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(other, keys), "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not appear in `other`, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(other, keys), "left_anti")


def filter_newer_revisions(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str], revision: str
) -> DataFrame:
    """Drop rows whose key has an equal or newer revision in `existing_df`. Null keys match."""
    other, key_conditions = _prepare_null_safe_join(existing_df, keys, revision)
    is_stale = F.col(revision) <= F.col(f"_other_{revision}")
    return rows.join(other, [*key_conditions, is_stale], "left_anti")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], revision: str
) -> DataFrame:
    """Return the row with the highest revision for each key. Ties are treated as duplicates."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), revision).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*rows.columns)


def _prepare_null_safe_join(
    other: DataFrame, keys: Sequence[str], *extra_cols: str
) -> tuple[DataFrame, list[Column]]:
    renamed_df = other.select(
        *(F.col(name).alias(f"_other_{name}") for name in [*keys, *extra_cols])
    )
    return renamed_df, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]

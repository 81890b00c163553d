"""Helpers for keying and sampling documents and joining per-document results back to them."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.sources import filesystem

# Spark SQL type of the column returned by `doc_key()`.
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Caps a broadcast at roughly 30 MB for rows of up to ten numeric fields.
MAX_BROADCAST_ROWS = 2**18


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(
        filesystem.escape_glob(filesystem.join(data_dir, f"{name}.parquet"))
    )


def doc_key(*extra_cols: Column) -> Column:
    """Build the compact, non-null key column `doc`, which sorts the earliest document first."""
    text_hash = F.xxhash64("text", *extra_cols).alias("text_hash")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "doc"
    )


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash, wide enough to avoid collisions across trillions of lines."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small. Runs a count; expects a narrow, materialised table.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in the `doc` column of the materialised table `keys_df`."""
    return _join_on_doc_key(docs, keys_df, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows whose key appears in the `doc` column of the materialised table `keys_df`."""
    return _join_on_doc_key(docs, keys_df, "left_anti")


def with_text(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the `text` of each `doc` onto the materialised table `keys_df`."""
    matched_docs = semi_join_docs(docs.select("doc_id", "text"), keys_df)
    return keys_df.join(
        matched_docs.select(doc_key(), "text").dropDuplicates(["doc"]), "doc"
    )


def update_doc_columns(
    docs: DataFrame,
    results: DataFrame,
    build_updates: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Add or replace columns of `docs` using `results`, which has at most one row per `doc`.

    `build_updates` receives the matching row as a struct, or null if there is none. `key` overrides
    the default join key, `doc_key()`.
    """
    temp_name = temp_column_name()
    result_col = F.col(temp_name)
    key = doc_key() if key is None else key
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), key == result_col["doc"], "left"
    )
    return joined.withColumns(dict(build_updates(result_col))).drop(temp_name)


def sample_per_label(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Deterministically sample up to `size` rows per `label` by `key`, with at most one per key.

    Keys are hashed into `size` buckets, and the row with the lowest hash in each bucket is kept.
    """
    key_hash = F.xxhash64(key)
    buckets = rows.groupBy("label", F.pmod(key_hash, F.lit(size)))
    sampled = buckets.agg(
        F.min(F.struct(key_hash, F.struct(*rows.columns).alias("row"))).alias("won")
    )
    return sampled.select("won.row.*")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    temp_name = temp_column_name()
    keys = broadcast_if_small(keys_df.select(F.col("doc").alias(temp_name)))
    return docs.join(keys, doc_key() == F.col(temp_name), how)

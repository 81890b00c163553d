"""Maintain hourly campaign metrics from a deduplicated impression stream."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import hour_start
from touchledger.layers.silver import is_billed
from touchledger.schemas import LOG_SCHEMA
from touchledger.session import session_settings
from touchledger.sources.revised import UpsertTable
from touchledger.streaming.runtime import (
    ROCKSDB_STATE_SETTINGS,
    Destination,
    StreamingTable,
    upsert_batch,
)

TABLE_NAME = "campaign_hours"

_KEYS = ("campaign", "hour_start")
_SUM_COLUMNS = (
    "impressions",
    "clicks",
    "conversions",
    "attributed_conversions",
    "spend",
)


def maintain_campaign_hours(
    bronze_df: DataFrame, destination: Destination
) -> StreamingTable:
    """Maintain a table of spend, event counts and cost per acquisition by campaign and hour."""
    deduplicated_df = _deduplicate_impressions(bronze_df.where(is_billed()))
    table = destination.table(
        bronze_df.sparkSession,
        TABLE_NAME,
        _hourly_totals(deduplicated_df).schema,
        _KEYS,
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        partial(_merge_batch, table)
    )
    with session_settings(bronze_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = destination.start(writer, TABLE_NAME)
    return StreamingTable([query], table.read)


def _deduplicate_impressions(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate by content hash, emitting an impression's metrics only in its first micro-batch.

    `dropDuplicates` would shuffle every copy of a heavily duplicated row to one task, whereas an
    aggregation combines them map-side. `current_timestamp` is fixed per micro-batch, even on
    replay, so a row is new if and only if its earliest and latest arrival times are equal.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*LOG_SCHEMA.names)), 256))
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    metrics_df = bronze_df.withColumn("cpo", F.col("cpo") + 0.0).select(
        content_hash.alias("content"),
        "campaign",
        hour_start(F.col("timestamp")).alias("hour_start"),
        F.lit(1).alias("impressions"),
        F.col("click").alias("clicks"),
        F.col("conversion").alias("conversions"),
        F.col("attribution").alias("attributed_conversions"),
        F.col("cost").alias("spend"),
    )
    return (
        metrics_df.withColumn("arrival", F.current_timestamp())
        .groupBy(*metrics_df.columns)
        .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
        .where("is_new")
        .select(*_KEYS, *_SUM_COLUMNS)
    )


def _hourly_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.try_divide(F.sum("spend"), F.sum("attributed_conversions")).alias("cpa"),
        *extra_aggs,
    )


def _merge_batch(table: UpsertTable, fresh: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the hourly totals, skipping rows that a previous attempt updated."""
    revision = F.col(table.revision)
    needs_update = F.bool_or(revision.isNull()) & ~F.bool_or(
        revision.eqNullSafe(batch_id)
    )
    combined_df = table.read_with_revision().unionByName(
        fresh, allowMissingColumns=True
    )
    hourly_df = _hourly_totals(combined_df, needs_update.alias("is_due"))
    upsert_batch(table, hourly_df.where("is_due").drop("is_due"), batch_id)

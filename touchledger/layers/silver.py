"""Clean the bronze log into the silver table used by downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions import clock
from touchledger.operators.screening import repeated_hashes, screen
from touchledger.schemas import MISSING_VALUE, MISSING_ID, CONTEXT_FEATURES, LOG_SCHEMA
from touchledger.sources.sinks import stage
from touchledger.sources.tables import read_input


def is_billed() -> Column:
    """Check whether an impression has a positive cost. Returns null if the cost is null."""
    return F.col("cost") > 0


def sentinel_to_null(name: str) -> Column:
    """Replace a bronze column's missing-value sentinel with null."""
    return F.nullif(
        name, F.lit(MISSING_ID if name == "conversion_id" else MISSING_VALUE)
    )


def clean(bronze: DataFrame, bucketing: clock.Bucketing = "nearest") -> DataFrame:
    """Filter to billed impressions and convert to the silver schema. Does not deduplicate."""
    return standardize(bronze.where(is_billed()), bucketing)


def standardize(
    bronze: DataFrame, bucketing: clock.Bucketing = "nearest", keep: Sequence[str] = ()
) -> DataFrame:
    """Convert all rows, billed or not, to the silver schema and append the columns in `keep`.

    Flags become booleans, sentinels become null and time buckets are added. The logged cost per
    order is a bidding estimate on every row, and an actual cost only on attributed rows.
    """
    timestamp = F.col("timestamp")
    hour = clock.hour_of_day(timestamp, bucketing)

    def to_boolean(name: str) -> Column:
        return (F.col(name) == 1).alias(name)

    def to_nullable(name: str) -> Column:
        return sentinel_to_null(name).alias(name)

    return bronze.select(
        "impression_id",
        "timestamp",
        clock.day_number(timestamp, bucketing).alias("day_number"),
        hour.alias("hour_of_day"),
        "uid",
        "campaign",
        to_boolean("click"),
        to_boolean("conversion"),
        to_nullable("conversion_timestamp"),
        to_nullable("conversion_id"),
        to_boolean("attribution"),
        to_nullable("click_pos"),
        to_nullable("click_nb"),
        "cost",
        F.when(F.col("attribution") == 1, F.col("cpo")).alias("cost_per_order_actual"),
        F.col("cpo").alias("cost_per_order_predicted"),
        to_nullable("time_since_last_click"),
        clock.time_period(hour).alias("time_period"),
        *CONTEXT_FEATURES,
        *keep,
    )


def deduplicate_impressions(bronze: DataFrame) -> DataFrame:
    """Deduplicate rows differing only in `impression_id`, keeping the first and counting `copies`.

    Rows with a unique hash skip the shuffle. The remaining candidates are compared on all log
    columns. `bronze` is scanned three times, the first time eagerly.
    """
    duplicate_hashes = stage(
        repeated_hashes(bronze, LOG_SCHEMA.names), "repeated_hashes"
    )
    candidates, unique_rows = screen(bronze, duplicate_hashes, LOG_SCHEMA.names)
    deduplicated = candidates.groupBy(*LOG_SCHEMA.names).agg(
        F.min("impression_id").alias("impression_id"), F.count("*").alias("copies")
    )
    unique_with_counts = unique_rows.select(
        "impression_id", *LOG_SCHEMA.names, F.lit(1).cast("long").alias("copies")
    )
    return unique_with_counts.unionByName(deduplicated)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read impressions as a silver view. Filters and column pruning are pushed down to the scan."""
    return clean(read_input(spark, data_dir, "impressions"))

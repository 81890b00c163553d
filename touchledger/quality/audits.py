"""Recompute labels from bronze and report mismatches with the logged values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import CONVERSION_WINDOW
from touchledger.layers.silver import sentinel_to_null
from touchledger.operators.asof import with_nearest_event
from touchledger.operators.running import agg_preceding, agg_group, with_window_columns
from touchledger.schemas import MISSING_VALUE, TOUCH_ORDER


def find_inconsistent_conversions(bronze: DataFrame) -> DataFrame:
    """Return conversions whose impressions are inconsistent or outside the conversion window."""
    converted_at = sentinel_to_null("conversion_timestamp")
    in_window = (converted_at - F.col("timestamp")).between(0, CONVERSION_WINDOW)
    conversions_df = (
        bronze.where(sentinel_to_null("conversion_id").isNotNull())
        .groupBy("conversion_id")
        .agg(
            F.count("*").alias("impressions"),
            F.count_distinct("uid").alias("users"),
            F.count_distinct(converted_at).alias("conversion_times"),
            F.count_if(F.col("conversion") == 0).alias("unflagged_rows"),
            F.count_if(converted_at.isNull()).alias("untimed_rows"),
            F.count_if(~in_window).alias("outside_window_rows"),
            (F.min("attribution") != F.max("attribution")).alias("mixed_attribution"),
        )
    )
    return conversions_df.where(
        (F.greatest("users", "conversion_times") > 1)
        | (F.greatest("unflagged_rows", "untimed_rows", "outside_window_rows") > 0)
        | F.col("mixed_attribution")
    )


def find_mislabelled_conversions(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Return impressions whose conversion id does not match the user's next order within 30 days."""
    impressions_df = bronze.where(F.col("uid").isNotNull()).select(
        "impression_id",
        "uid",
        "timestamp",
        sentinel_to_null("conversion_id").alias("logged_conversion_id"),
    )
    matched_df = with_nearest_event(
        impressions_df,
        orders.select("uid", "order_timestamp", "conversion_id").distinct(),
        key="uid",
        row_id="impression_id",
        row_time="timestamp",
        event_time="order_timestamp",
        direction="after",
        max_distance=CONVERSION_WINDOW,
    )
    logged_id = F.col("logged_conversion_id")
    expected_id = F.col("match.conversion_id")
    finding = (
        F.when(logged_id.isNull(), "missing_label")
        .when(expected_id.isNull(), "no_order")
        .otherwise("other_order")
    )
    return matched_df.where(~logged_id.eqNullSafe(expected_id)).select(
        *impressions_df.columns,
        expected_id.alias("expected_conversion_id"),
        F.col("match.order_timestamp").alias("expected_timestamp"),
        finding.alias("finding"),
    )


def find_click_context_mismatches(bronze: DataFrame) -> DataFrame:
    """Return one row per impression and click column whose logged and recomputed values differ."""
    comparisons_df = _audit_click_counts(bronze).unionByName(
        _audit_click_recency(bronze)
    )
    return comparisons_df.where(F.col("logged_value") != F.col("expected_value"))


def _audit_click_counts(bronze: DataFrame) -> DataFrame:
    """Recompute `click_pos` and `click_nb` per conversion path; expect `MISSING_VALUE` elsewhere."""
    df = bronze.select("conversion_id", *TOUCH_ORDER, "click", "click_pos", "click_nb")
    on_path = sentinel_to_null("conversion_id").isNotNull()
    click = F.col("click")
    sentinel = F.lit(MISSING_VALUE)
    click_counts_df = with_window_columns(
        df.where(on_path),
        ["conversion_id"],
        TOUCH_ORDER,
        clicks_before=agg_preceding(F.sum, click),
        clicks=agg_group(F.sum, click),
    )
    expected_pos = F.when(click == 1, F.zeroifnull("clicks_before")).otherwise(sentinel)
    on_path_df = _pair_logged_with_expected(
        click_counts_df, click_pos=expected_pos, click_nb=F.col("clicks")
    )
    off_path_df = _pair_logged_with_expected(
        df.where(~on_path), click_pos=sentinel, click_nb=sentinel
    )
    return on_path_df.unionByName(off_path_df)


def _audit_click_recency(bronze: DataFrame) -> DataFrame:
    """Recompute `time_since_last_click` with an as-of join to the user's previous click.

    There is no expected value before a user's first click, as earlier clicks may predate the log.
    """
    known_users_df = bronze.where(F.col("uid").isNotNull())
    matched_df = with_nearest_event(
        known_users_df.select("uid", *TOUCH_ORDER, "time_since_last_click"),
        known_users_df.where(F.col("click") == 1).select("uid", *TOUCH_ORDER),
        key="uid",
        row_id="impression_id",
        row_time="timestamp",
        event_time="timestamp",
        direction="before",
    )
    elapsed_seconds = F.col("timestamp") - F.col("match.timestamp")
    return _pair_logged_with_expected(matched_df, time_since_last_click=elapsed_seconds)


def _pair_logged_with_expected(df: DataFrame, **expected: Column) -> DataFrame:
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("logged_value"),
            value.cast("long").alias("expected_value"),
        )
        for name, value in expected.items()
    ]
    return df.select("impression_id", F.inline(F.array(*comparisons)))

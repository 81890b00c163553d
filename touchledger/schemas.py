"""Input table schemas and the conventions shared by all jobs.

Timestamps are whole seconds since the start of the log. Ids are opaque strings compared exactly.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Sentinel values the log uses for a missing number or conversion id.
MISSING_VALUE = -1
MISSING_ID = "-1"

# Impressions often share a timestamp, so `impression_id` (the row number) breaks ties.
TOUCH_ORDER = ("timestamp", "impression_id")

CONTEXT_FEATURES = tuple(f"cat{number}" for number in range(1, 10))

# The fields of a raw log line, in source order.
LOG_SCHEMA = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("uid", StringType()),
        StructField("campaign", StringType()),
        StructField("conversion", IntegerType()),
        StructField("conversion_timestamp", LongType()),
        StructField("conversion_id", StringType()),
        StructField("attribution", IntegerType()),
        StructField("click", IntegerType()),
        StructField("click_pos", LongType()),
        StructField("click_nb", LongType()),
        StructField("cost", DoubleType()),
        StructField("cpo", DoubleType()),
        StructField("time_since_last_click", LongType()),
        *(StructField(name, StringType()) for name in CONTEXT_FEATURES),
    ]
)

IMPRESSIONS_SCHEMA = StructType([StructField("impression_id", LongType()), *LOG_SCHEMA])

IMPRESSION_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("batch_no", IntegerType()),
        *IMPRESSIONS_SCHEMA,
    ]
)

CONVERSION_ORDERS_SCHEMA = StructType(
    [
        StructField("conversion_id", StringType()),
        StructField("uid", StringType()),
        StructField("order_timestamp", LongType()),
        StructField("revenue", DoubleType()),
    ]
)

RAW_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("delivery", StringType()),
        StructField("file_path", StringType()),
        StructField("line_text", StringType()),
    ]
)

INPUT_SCHEMAS = {
    "impressions": IMPRESSIONS_SCHEMA,
    "impression_updates": IMPRESSION_UPDATES_SCHEMA,
    "conversion_orders": CONVERSION_ORDERS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
}

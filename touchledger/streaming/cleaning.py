"""Parse streaming log lines into clean impressions and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.log_lines import TAB_SEPARATED, LogFormat, cast_fields
from touchledger.layers.silver import clean
from touchledger.quality.rejects import (
    diagnostic_columns,
    is_malformed,
    filter_log_file_lines,
)
from touchledger.sources.sinks import COMPRESSION, read_if_present
from touchledger.streaming.runtime import Destination, StreamingTable

SILVER_TABLE = "clean_impressions"
QUARANTINE_TABLE = "quarantine"


def clean_lines(
    lines_df: DataFrame, destination: Destination, log_format: LogFormat = TAB_SEPARATED
) -> StreamingTable:
    """Append billed impressions to the silver table and malformed lines to the quarantine table.

    Each `line_id` becomes the `impression_id`. The queries are stateless and need no shuffle, and
    the commit log of Spark's file sink guarantees exactly-once output.
    """
    lines_df, line_text = filter_log_file_lines(lines_df), F.col("line_text")
    # The explode blocks predicate pushdown; otherwise the cost filter would split each line again.
    fields = F.explode(F.array(log_format.fields(line_text))).alias("fields")
    records_df = lines_df.where(log_format.is_record(line_text)).select(
        "line_id", fields
    )
    silver_df = clean(
        records_df.select(
            F.col("line_id").alias("impression_id"), *cast_fields(F.col("fields"))
        )
    )
    rejected_df = lines_df.where(is_malformed(line_text, log_format)).select(
        "line_id",
        "delivery",
        "file_path",
        *diagnostic_columns(line_text, log_format),
        line_text
    )

    def start_append_query(df: DataFrame, table_name: str) -> StreamingQuery:
        options = {"path": destination.path(table_name), "compression": COMPRESSION}
        return destination.start(
            df.writeStream.format("parquet").options(**options), table_name
        )

    return StreamingTable(
        [
            start_append_query(silver_df, SILVER_TABLE),
            start_append_query(rejected_df, QUARANTINE_TABLE),
        ],
        lambda: read_if_present(
            lines_df.sparkSession, destination.path(SILVER_TABLE), silver_df.schema
        ),
    )

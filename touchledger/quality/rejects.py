"""Find raw lines that violate the log schema and report the rejection reason for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.log_lines import (
    TAB_SEPARATED,
    LogFormat,
    first_invalid_field,
)
from touchledger.operators.running import agg_preceding, with_window_columns
from touchledger.schemas import LOG_SCHEMA
from touchledger.sources.deliveries import LOG_SUFFIXES


def filter_log_file_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from any file with a log extension, whether or not it is the main log file."""
    suffix = F.concat(F.lit("."), F.substring_index("file_path", ".", -1))
    return lines.where(F.col("file_path").contains(".") & suffix.isin(*LOG_SUFFIXES))


def is_malformed(line: Column, log_format: LogFormat = TAB_SEPARATED) -> Column:
    """Return whether a line is neither a header nor a well-formed impression record."""
    return ~log_format.is_header(line) & ~log_format.is_record(line)


def diagnostic_columns(
    line: Column, log_format: LogFormat = TAB_SEPARATED
) -> list[Column]:
    """Return the `field_count`, `reason` and first `bad_field` of a malformed line."""
    fields = log_format.fields(line)
    has_expected_field_count = F.size(fields) == len(LOG_SCHEMA)
    return [
        F.size(fields).alias("field_count"),
        F.when(has_expected_field_count, "bad_value")
        .otherwise("field_count")
        .alias("reason"),
        F.when(has_expected_field_count, first_invalid_field(fields)).alias(
            "bad_field"
        ),
    ]


def find_rejected_lines(
    lines: DataFrame, log_format: LogFormat = TAB_SEPARATED
) -> DataFrame:
    """Return every malformed line in the log files, with its line number and diagnostics."""
    text = F.col("line_text")
    file_keys = ["delivery", "file_path"]
    # Valid lines are only needed for numbering, so null out their text to reduce shuffle size.
    malformed_text = F.when(is_malformed(text, log_format), text)
    pruned_df = filter_log_file_lines(lines).withColumn("line_text", malformed_text)
    numbered_df = with_window_columns(
        pruned_df, file_keys, ["line_id"], lines_before=agg_preceding(F.sum, F.lit(1))
    )
    line_no = (F.zeroifnull("lines_before") + 1).alias("line_no")
    rejected_df = numbered_df.where(text.isNotNull())
    return rejected_df.select(
        "line_id", *file_keys, line_no, *diagnostic_columns(text, log_format), text
    )

"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers.silver import read_silver
from touchledger.quality import audits, profiles, rejects
from touchledger.sources import filesystem
from touchledger.sources.scratch import materialize, create_scratch_folder
from touchledger.sources.sinks import publish
from touchledger.sources.tables import read_input


def bronze_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None, save: bool = True
) -> DataFrame:
    """Compute bronze violation counts and volumes, and optionally save them as JSON."""
    report_df = profiles.quality_report(read_input(spark, data_dir, "impressions"))
    if save:
        report_df = materialize(report_df)
        path = output or filesystem.join(
            create_scratch_folder(spark, "quality"), "report.json"
        )
        profiles.save_quality_report(report_df, path)
    return report_df


def bronze_cpo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span of bronze and its cost per order with and without attribution."""
    return profiles.cpo_profile(read_input(spark, data_dir, "impressions"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each id and context column using HyperLogLog sketches."""
    return profiles.estimate_cardinalities(read_input(spark, data_dir, "impressions"))


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with a null user id or inconsistent flags."""
    return profiles.flag_checks(read_silver(spark, data_dir))


def silver_drop_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning keeps or drops per day, and the conversions lost as a result."""
    return profiles.daily_drop_report(read_input(spark, data_dir, "impressions"))


def conversion_id_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions whose impressions are inconsistent."""
    return audits.find_inconsistent_conversions(
        read_input(spark, data_dir, "impressions")
    )


def conversion_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions whose conversion label does not match the advertisers' orders."""
    return audits.find_mislabelled_conversions(
        read_input(spark, data_dir, "impressions"),
        read_input(spark, data_dir, "conversion_orders"),
    )


def click_context_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged click positions, counts and intervals that differ from recomputed values."""
    return audits.find_click_context_mismatches(
        read_input(spark, data_dir, "impressions")
    )


def raw_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed log lines, each with its line number and rejection reason."""
    rejected_df = rejects.find_rejected_lines(read_input(spark, data_dir, "raw_lines"))
    return publish(rejected_df, output, "quarantine")

"""Entry points that run the multi-stage jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers.silver import read_silver
from touchledger.plans import corrections, summary
from touchledger.plans.warehouse import Warehouse
from touchledger.sources import filesystem
from touchledger.sources.scratch import create_scratch_folder
from touchledger.sources.sinks import read_json_report, write_json_report
from touchledger.sources.tables import read_input


def eda_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the EDA summary as a JSON document and return one row per metric."""
    path = output or filesystem.join(
        create_scratch_folder(spark, "summary"), "eda_summary.json"
    )
    write_json_report(spark, path, summary.summarize(read_silver(spark, data_dir)))
    return summary.summary_to_metrics(spark, read_json_report(spark, path))


def silver_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver table, then upsert the correction batches into it in order."""
    silver_table = _build_silver_warehouse(spark, data_dir, output).table("silver")
    corrections.merge_updates_by_batch(
        silver_table, read_input(spark, data_dir, "impression_updates")
    )
    silver_table.compact()
    return silver_table.read_with_revision()


def user_journeys_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the user journeys, then incrementally refresh those affected by corrections."""
    return _build_and_refresh_layer(spark, data_dir, output, "user_journeys")


def campaign_touchpoints_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the touchpoints, then incrementally refresh them for users affected by corrections."""
    return _build_and_refresh_layer(spark, data_dir, output, "campaign_touchpoints")


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    warehouse.store("silver", read_silver(spark, data_dir))
    return warehouse


def _build_and_refresh_layer(
    spark: SparkSession, data_dir: str, output: str | None, layer: str
) -> DataFrame:
    warehouse = _build_silver_warehouse(spark, data_dir, output)
    warehouse.build_gold([layer])
    corrections.correct(
        warehouse, read_input(spark, data_dir, "impression_updates"), [layer]
    )
    return warehouse.read(layer)

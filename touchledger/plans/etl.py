"""End-to-end ETL from raw log files to the quality report, silver and both gold tables.

Each stage reads the persisted output of the previous one, so an interrupted run can be resumed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.clock import Bucketing
from touchledger.functions.measures import sum_or_zero
from touchledger.layers.bronze import ingest
from touchledger.layers.silver import clean
from touchledger.operators.reports import full_outer_join
from touchledger.plans.warehouse import DEFAULT_GOLD_LAYERS, Warehouse
from touchledger.quality import profiles
from touchledger.session import run_concurrently
from touchledger.sources import filesystem, sinks


class CorrectionLossError(RuntimeError):
    """Raised when rebuilding silver from bronze would discard the corrections applied to it."""


@dataclass(frozen=True)
class EtlRun:
    """Result of an ETL run: its layers, the subset it rebuilt, and the quality report.

    `ingestion` holds the `source` and `logs` that bronze was read from, plus counts of ingested
    `rows` and skipped `malformed_lines`. It is empty if bronze was written some other way.
    """

    warehouse: Warehouse
    layers: tuple[str, ...]
    rebuilt: tuple[str, ...]
    report: dict[str, Any]
    ingestion: dict[str, Any]

    @property
    def locations(self) -> dict[str, str]:
        """The Parquet directory of each layer and the path of the quality report."""
        paths = {layer: self.warehouse.path(layer) for layer in self.layers}
        return {**paths, "quality_report": self.warehouse.report_path}


def run_etl(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gold: Sequence[str] = DEFAULT_GOLD_LAYERS,
    bucketing: Bucketing = "nearest",
    **ingest_options: Any,
) -> EtlRun:
    """Build the layers under `output` from the deliveries in `source`, overwriting existing ones.

    Row ids are reassigned, so earlier corrections are discarded. Extra options, such as
    `single_delivery`, are passed to `ingest`.
    """
    warehouse = Warehouse(spark, output)
    ingest_result = ingest(spark, source, warehouse.path("bronze"), **ingest_options)
    ingest_stats = {
        name: value for name, value in vars(ingest_result).items() if name != "table"
    }
    sinks.write_json_report(
        spark, warehouse.ingestion_path, {"source": source, **ingest_stats}
    )
    run = resume_etl(spark, output, gold=gold, bucketing=bucketing)
    return replace(run, rebuilt=("bronze", *run.rebuilt))


def resume_etl(
    spark: SparkSession,
    output: str,
    *,
    gold: Sequence[str] = DEFAULT_GOLD_LAYERS,
    bucketing: Bucketing | None = None,
) -> EtlRun:
    """Resume a build or correction run whose bronze layer has already been written.

    The quality report runs concurrently; neither its findings nor its failure block the layers.
    """
    warehouse = Warehouse(spark, output)
    report_df = profiles.quality_report(warehouse.read("bronze"))
    rebuilt, metrics = run_concurrently(
        spark,
        partial(build_layers, warehouse, gold, bucketing),
        partial(profiles.save_quality_report, report_df, warehouse.report_path),
    )
    was_ingested = filesystem.exists(spark, warehouse.ingestion_path)
    ingestion = (
        sinks.read_json_report(spark, warehouse.ingestion_path) if was_ingested else {}
    )
    return EtlRun(warehouse, ("bronze", "silver", *gold), rebuilt, metrics, ingestion)


def build_layers(
    warehouse: Warehouse,
    gold: Sequence[str] = DEFAULT_GOLD_LAYERS,
    bucketing: Bucketing | None = None,
) -> tuple[str, ...]:
    """Rebuild silver and the `gold` layers if incomplete or stale; return the rebuilt layer names.

    `bucketing` defaults to that of the existing silver layer. Raises `CorrectionLossError` if
    silver has corrections and would have to be rebuilt from the same bronze.
    """
    bucketing = bucketing or warehouse.bucketing()
    build_config = {"bronze": warehouse.build_id("bronze"), "bucketing": bucketing}
    rebuilt = ()
    if not warehouse.is_made_by("silver", build_config):
        _check_corrections_preserved(warehouse)
        warehouse.store(
            "silver", clean(warehouse.read("bronze"), bucketing), build_config
        )
        rebuilt = ("silver",)
    rebuilt += warehouse.build_gold(gold)
    warehouse.compact(gold)
    return rebuilt


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row with the saved quality report and totals of the persisted silver and gold."""
    return full_outer_join(
        [],
        profiles.read_quality_report(warehouse.spark, warehouse.report_path),
        warehouse.read("silver").agg(
            F.count("*").alias("silver_rows"), F.sum("cost").alias("silver_cost")
        ),
        warehouse.read("user_journeys").agg(
            F.count("*").alias("journey_rows"),
            F.count_if("converted").alias("converted_journeys"),
        ),
        warehouse.read("campaign_touchpoints").agg(
            F.count("*").alias("touchpoint_rows"),
            F.count_if("cross_channel_flag").alias("cross_channel_touches"),
        ),
    )


def reconcile(run: EtlRun) -> DataFrame:
    """Return the row count, impressions covered and total spend of each persisted layer.

    Impressions and spend must match across all layers downstream of bronze.
    """

    def aggregate_layer(layer: str) -> DataFrame:
        df = run.warehouse.read(layer)
        is_aggregated = "total_impressions" in df.columns
        return df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            sum_or_zero("total_impressions" if is_aggregated else F.lit(1)).alias(
                "impressions_covered"
            ),
            sum_or_zero("total_cost" if is_aggregated else "cost").alias("total_cost"),
            F.lit(layer in run.rebuilt).alias("rebuilt"),
        )

    return reduce(DataFrame.unionByName, map(aggregate_layer, run.layers))


def _check_corrections_preserved(warehouse: Warehouse) -> None:
    bronze_build_id = warehouse.build_id("bronze")
    silver_exists = (
        sinks.current_version(warehouse.spark, warehouse.path("silver")) is not None
    )
    has_same_source = (
        warehouse.recipe("silver").get("bronze", bronze_build_id) == bronze_build_id
    )
    if (
        silver_exists
        and has_same_source
        and warehouse.table("silver").change_mark() is not None
    ):
        raise CorrectionLossError(
            "Silver is damaged or has other time buckets, but rebuilding it would drop its "
            "corrections. Build the warehouse anew and apply them again."
        )
